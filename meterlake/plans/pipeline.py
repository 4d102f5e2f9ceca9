"""The batch jobs that land, clean and model the data, and publish the warehouse.

Folder layout under a workspace root::

    raw/trips/<fleet>/year=Y/month=M   landed trip months (ten columns)
    raw/weather, raw/holidays          flattened payloads
    clean/trips/<fleet>                clean trips, one table per fleet
    clean/weather, clean/holidays
    warehouse/<table>                  the star schema; the fact partitioned
                                       by taxi_type and trip_year; trip_cube
    zone_coords                        centroid CSV

Each job reads its inputs from storage and replaces its outputs, so jobs can
be re-run independently and every job boundary cuts the lineage.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators.cleaning import (
    FAIL_COL,
    MEDIAN_COL,
    kept_trips,
    normalize_trips,
)
from meterlake.operators.geo import zone_centroids
from meterlake.operators.quality import assert_valid, funnel_cells, join_coverage, validate_trips
from meterlake.operators.warehouse import (
    Warehouse,
    clean_weather,
    dim_location,
    dim_taxi_type,
    dim_time,
    dim_weather,
    fact_trips,
    trip_dates,
)
from meterlake.plans.inputs import CUBE, load_warehouse
from meterlake.plans.measures import trip_cube
from meterlake.rules import DEFAULT_RULES, STEP_NAMES, Rules
from meterlake.schemas import FLEETS
from meterlake.sources.files import path_exists, read_zone_coords, write_table, write_zone_coords
from meterlake.sources.landing import file_months, land_trip_months, months_of, read_landed
from meterlake.sources.payloads import clean_holidays, parse_holidays, parse_weather

log = logging.getLogger(__name__)

WAREHOUSE_TABLES = ("fact_trips", "dim_location", "dim_time", "dim_weather", "dim_taxi_type")


class MissingInputError(FileNotFoundError):
    """One or more inputs of a job do not exist."""


@dataclass(frozen=True)
class Workspace:
    """Paths of every zone under one root."""

    root: str

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def landed(self) -> str:
        return self._p("raw", "trips")

    @property
    def raw_weather(self) -> str:
        return self._p("raw", "weather")

    @property
    def raw_holidays(self) -> str:
        return self._p("raw", "holidays")

    def clean_trips(self, fleet: str) -> str:
        return self._p("clean", "trips", fleet)

    @property
    def clean_funnel(self) -> str:
        return self._p("clean", "funnel")

    @property
    def clean_weather(self) -> str:
        return self._p("clean", "weather")

    @property
    def clean_holidays(self) -> str:
        return self._p("clean", "holidays")

    def warehouse(self, table: str = "") -> str:
        return self._p("warehouse", table) if table else self._p("warehouse")

    @property
    def zone_coords(self) -> str:
        return self._p("zone_coords")


# ---------------------------------------------------------------- landing


def land_trips(spark: SparkSession, raw_by_fleet: dict[str, DataFrame], ws: Workspace, fleets=FLEETS, months=None) -> DataFrame:
    """Land wanted fleet months into the workspace; see ``land_trip_months``."""
    return land_trip_months(spark, raw_by_fleet, ws.landed, fleets, months)


def land_delivered(spark: SparkSession, raw_by_fleet: dict[str, DataFrame], ws: Workspace) -> None:
    """Land every month that the delivered files name, so that no delivered row is left behind."""
    files = {fleet: file_months(raw) for fleet, raw in raw_by_fleet.items()}
    months = {fleet: months_of(fleet, found) for fleet, found in files.items()}
    for fleet in files:
        if months[fleet]:
            land_trip_months(spark, raw_by_fleet, ws.landed, [fleet], months[fleet], files)


def land_weather(spark: SparkSession, payloads: DataFrame, ws: Workspace) -> DataFrame:
    """Flatten weather payloads and replace the raw weather table."""
    write_table(parse_weather(payloads), ws.raw_weather)
    return spark.read.parquet(ws.raw_weather)


def load_holidays(spark: SparkSession, payloads: DataFrame, ws: Workspace) -> DataFrame:
    """Flatten holiday payloads into the raw table, then clean it into the clean table."""
    write_table(parse_holidays(payloads), ws.raw_holidays)
    if not path_exists(spark, ws.raw_holidays):
        raise MissingInputError(ws.raw_holidays)
    write_table(clean_holidays(spark.read.parquet(ws.raw_holidays)), ws.clean_holidays)
    return spark.read.parquet(ws.clean_holidays)


def clean_weather_job(spark: SparkSession, ws: Workspace, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Read raw weather (an error when missing), fill gaps, add flags, replace the clean table."""
    if not path_exists(spark, ws.raw_weather):
        raise MissingInputError(ws.raw_weather)
    write_table(clean_weather(spark.read.parquet(ws.raw_weather), rules), ws.clean_weather)
    return spark.read.parquet(ws.clean_weather)


# ---------------------------------------------------------------- cleaning


def clean_fleet(
    spark: SparkSession, raw: DataFrame, fleet: str, dest: str, rules: Rules = DEFAULT_RULES
) -> list[tuple[int, str, int, int]]:
    """Clean one fleet's raw rows into ``dest`` (replacing it); returns the per-step funnel.

    One pass counts rows per rule outcome and passenger count, which gives the
    funnel and the passenger median; a second one writes the clean rows.
    """
    trips = normalize_trips(raw, fleet)
    cells = funnel_cells(trips, rules).groupBy(FAIL_COL, MEDIAN_COL).agg(F.sum("_n").alias("n")).collect()
    medians = spark.createDataFrame([(fleet, r[MEDIAN_COL]) for r in cells[:1]], f"taxi_type string, {MEDIAN_COL} int")
    write_table(kept_trips(trips, medians, rules), dest)
    entering = [sum(r["n"] for r in cells if r[FAIL_COL] >= step) for step in range(1, len(STEP_NAMES) + 2)]
    funnel = [(i + 1, rule, entering[i], entering[i + 1]) for i, rule in enumerate(STEP_NAMES)]
    for step, rule, before, after in funnel:
        log.info("clean %s step %d %s: %d -> %d (removed %d)", fleet, step, rule, before, after, before - after)
    return funnel


def clean_trips_job(
    spark: SparkSession, ws: Workspace, rules: Rules = DEFAULT_RULES, fleets=FLEETS
) -> DataFrame | None:
    """Clean each landed fleet into its own table, validate what was written, return the clean rows.

    A fleet without landed input gives no table. The eight checks run on the
    tables as read back from storage; a failure fails the job.
    """
    written = []
    funnel_rows = []
    for fleet in fleets:
        raw = read_landed(spark, ws.landed, fleet)
        if raw is None:
            log.info("no landed input for %s; no clean table", fleet)
            continue
        for step, rule, before, after in clean_fleet(spark, raw, fleet, ws.clean_trips(fleet), rules):
            pct = 100.0 * (before - after) / before if before else 0.0
            funnel_rows.append((fleet, step, rule, before, after, before - after, pct))
        written.append(spark.read.parquet(ws.clean_trips(fleet)))
    if not written:
        return None
    # The audit of this run: removals per fleet and step, kept beside the clean tables.
    schema = "taxi_type string, step int, rule string, rows_before bigint, rows_after bigint, removed bigint, pct_removed double"
    write_table(spark.createDataFrame(funnel_rows, schema).coalesce(1), ws.clean_funnel)
    clean = written[0]
    for df in written[1:]:
        clean = clean.unionByName(df)
    assert_valid(validate_trips(clean, rules))
    return clean


def read_clean_trips(spark: SparkSession, ws: Workspace, fleets=FLEETS) -> DataFrame | None:
    parts = [spark.read.parquet(ws.clean_trips(f)) for f in fleets if path_exists(spark, ws.clean_trips(f))]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- warehouse


def build_warehouse_job(
    spark: SparkSession, ws: Workspace, zones: DataFrame | None, fleets=FLEETS
) -> Warehouse:
    """Build and publish the star schema from the clean zone; returns the published tables.

    All missing clean inputs are reported together before anything is
    written; a fleet without clean trips is left out. Trip ids are assigned over the clean tables as read from storage,
    so numbering is repeatable if a task is retried. The fact is written
    partitioned by fleet and pickup year, which slices prune. The trip cube is
    written first; the calendar, the coverage counts and most reports read it
    instead of the trips.
    """
    needed = {"clean weather": ws.clean_weather, "clean holidays": ws.clean_holidays}
    missing = [f"{k}: {p}" for k, p in needed.items() if not path_exists(spark, p)]
    if not any(path_exists(spark, ws.clean_trips(f)) for f in fleets):
        missing += [f"clean trips ({f}): {ws.clean_trips(f)}" for f in fleets]
    if missing:
        raise MissingInputError("missing clean inputs: " + "; ".join(missing))
    clean = read_clean_trips(spark, ws, fleets)
    weather = spark.read.parquet(ws.clean_weather)
    holidays = spark.read.parquet(ws.clean_holidays)
    write_table(dim_location(spark, zones), ws.warehouse("dim_location"))
    write_table(trip_cube(clean), ws.warehouse(CUBE))
    cube = spark.read.parquet(ws.warehouse(CUBE))
    write_table(dim_time(trip_dates(cube), holidays), ws.warehouse("dim_time"))
    write_table(dim_weather(weather), ws.warehouse("dim_weather"))
    write_table(dim_taxi_type(spark), ws.warehouse("dim_taxi_type"))
    fact = fact_trips(clean).withColumn("trip_year", F.year("trip_date"))
    write_table(fact, ws.warehouse("fact_trips"), partition_by=["taxi_type", "trip_year"])
    wh = published_warehouse(spark, ws)
    for r in join_coverage(wh.sums(), wh.tables()).collect():
        log.info(
            "coverage %s: fact %d, joined %d, matched %d",
            r["dimension"], r["fact_rows"], r["joined_rows"], r["matched_fact_rows"],
        )
    return wh


def published_warehouse(spark: SparkSession, ws: Workspace) -> Warehouse:
    """The published tables; the fact keeps ``trip_year`` so slices prune partitions."""
    return load_warehouse(spark, ws.warehouse())


def build_zone_coords(spark: SparkSession, vertices: DataFrame, ws: Workspace) -> DataFrame:
    """Zone centroids, written as a CSV with a header and read back."""
    write_zone_coords(zone_centroids(vertices), ws.zone_coords)
    return read_zone_coords(spark, ws.zone_coords)
