"""Inputs of the jobs and reports: the raw trips and weather of a folder, and the published warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators.cleaning import normalized_trips
from meterlake.operators.warehouse import Warehouse
from meterlake.schemas import FLEETS
from meterlake.sources.payloads import parse_weather
from meterlake.sources.raw import RawSource, raw_trips

# Folder of the trip cube beside the warehouse tables.
CUBE = "trip_cube"


def normalized_from(spark: SparkSession, src: RawSource, keep=()) -> DataFrame:
    """Both fleets' raw trips, normalised and unioned."""
    with_source = "source_file" in keep
    raw = raw_trips(spark, src, FLEETS, with_source=with_source)
    norm = normalized_trips(raw, keep)
    if norm is None:
        raise FileNotFoundError(f"no trip input under {src.root}")
    return norm


def raw_weather(spark: SparkSession, src: RawSource) -> DataFrame:
    return parse_weather(src.table(spark, "weather_payloads"))


def load_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The published warehouse tables under ``root``."""
    root = root.rstrip("/")
    fact = spark.read.parquet(f"{root}/fact_trips")
    cols = [c for c in fact.columns if c not in ("taxi_type", "trip_year")]
    # Partition columns come last on read; restore the fact's column order.
    order = cols[:6] + ["taxi_type"] + cols[6:] + ["trip_year"]
    layout = fact.select(*[F.col(c) for c in order])
    return Warehouse(
        fact_trips=layout.drop("trip_year"),
        fact_layout=layout,
        dim_location=spark.read.parquet(f"{root}/dim_location"),
        dim_time=spark.read.parquet(f"{root}/dim_time"),
        dim_weather=spark.read.parquet(f"{root}/dim_weather"),
        dim_taxi_type=spark.read.parquet(f"{root}/dim_taxi_type"),
        cube=spark.read.parquet(f"{root}/{CUBE}"),
    )
