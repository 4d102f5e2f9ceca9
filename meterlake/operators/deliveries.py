"""Trips as the fleets deliver them: what cleaning drops and why, and what was delivered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators.cleaning import FAIL_COL, KEPT_STEP, clean_columns, normalized_trips, tag_failures, union_all
from meterlake.rules import DEFAULT_RULES, STEP_NAMES, Rules
from meterlake.schemas import time_prefix

MEASURES = ["PULocationID", "DOLocationID", "trip_distance", "fare_amount", "tip_amount", "total_amount", "payment_type", "passenger_count"]
DELIVERED = ["pickup_datetime", "dropoff_datetime", *MEASURES]


def delivered_columns(fleet: str) -> list[Column]:
    """The ten columns of a fleet's raw trips under common names, values untouched."""
    times = [F.col(f"{time_prefix(fleet)}_{end}_datetime").alias(f"{end}_datetime") for end in ("pickup", "dropoff")]
    return [*times, *map(F.col, MEASURES)]


def delivered_trips(raw: dict[str, DataFrame]) -> DataFrame | None:
    """All fleets' raw rows as one table; None without any fleet."""
    return union_all(df.select(F.lit(fleet).alias("taxi_type"), "source_file", *delivered_columns(fleet)) for fleet, df in raw.items())


def tagged_deliveries(raw: dict[str, DataFrame], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Normalised trips with the first rule they fail, and the row as ``delivered``."""
    whole = {fleet: df.withColumn("delivered", F.struct(*delivered_columns(fleet))) for fleet, df in raw.items()}
    return tag_failures(normalized_trips(whole, keep=("source_file", "delivered")), rules)


def parted_trips(tagged: DataFrame) -> DataFrame:
    """One row per tagged trip: ``clean`` if every rule passes, else ``delivered`` with the failed ``step`` and ``rule``.

    ``is_clean`` tells which.
    """
    kept = F.col(FAIL_COL) == KEPT_STEP
    rule = F.element_at(F.array(*map(F.lit, STEP_NAMES)), F.least(FAIL_COL, F.lit(len(STEP_NAMES))))
    return tagged.select(
        kept.alias("is_clean"),
        "taxi_type",
        "source_file",
        F.when(~kept, F.col(FAIL_COL)).alias("step"),
        F.when(~kept, rule).alias("rule"),
        F.when(~kept, F.col("delivered")).alias("delivered"),
        F.when(kept, F.struct(*clean_columns())).alias("clean"),
    )


def repeated_trips(tagged: DataFrame) -> DataFrame:
    """Records delivered twice or more, with the revenue that the repeats add to the clean trips.

    Rows are counted before they are shuffled, so a record repeated a million times is one row per task.
    """
    found = tagged.select("taxi_type", "source_file", "delivered.*", (F.col(FAIL_COL) == KEPT_STEP).alias("kept"))
    by_file = found.groupBy("taxi_type", *DELIVERED, "source_file").agg(F.count("*").alias("copies"), F.first("kept").alias("is_kept"))
    records = by_file.groupBy("taxi_type", *DELIVERED).agg(F.sum("copies").alias("copies"), F.count("source_file").alias("files"), F.first("is_kept").alias("is_kept"))
    extra = F.when(F.col("is_kept"), (F.col("copies") - 1) * F.col("total_amount")).otherwise(0.0)
    return records.where("copies > 1").withColumn("extra_revenue", extra)
