"""Registering the warehouse and its views for SQL."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators.warehouse import Warehouse
from meterlake.plans.views import views

log = logging.getLogger(__name__)


def register_views(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Make the five tables and five views queryable by name; report each name's size.

    Views are registered as temporary views of lazy plans, so nothing is
    materialised. The returned table has one row per name with its kind, row
    count, emptiness and number of columns. An empty name is logged as a
    warning, never an error.
    """
    named: list[tuple[str, str, DataFrame]] = []
    for name, df in wh.tables().items():
        df.createOrReplaceTempView(name)
        named.append((name, "table", df))
    for name, df in views(wh).items():
        df.createOrReplaceTempView(name)
        named.append((name, "view", df))
    parts = []
    for name, kind, _ in named:
        registered = spark.table(name)
        parts.append(
            registered.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                F.lit(name).alias("name"),
                F.lit(kind).alias("kind"),
                "row_count",
                (F.col("row_count") == 0).alias("is_empty"),
                F.lit(len(registered.columns)).cast("int").alias("n_columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warn_empty(rows: list) -> list[str]:
    """Log a warning for every registered name without rows (given the collected summary)."""
    empty = [r["name"] for r in rows if r["is_empty"]]
    for name in empty:
        log.warning("%s returns no rows", name)
    return empty
