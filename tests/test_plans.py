"""Physical plans: dimensions broadcast, no Python UDFs, columns pruned at the scan."""

import re

import pytest
from pyspark.sql import functions as F

from meterlake.functions import to_units
from meterlake.operators.cleaning import kept_trips, normalize_trips, tag_failures
from meterlake.plans import jobs
from meterlake.plans.measures import trip_cube

REPORTS = ["agg_revenue_daily", "agg_revenue_by_zone", "agg_weather_vs_trips", "borough_revenue", "top_zones_by_demand", "star_trips"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def generated(spark, df) -> str:
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    return debug.codegenString(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan(spark, small_dir, name):
    p = plan(getattr(jobs, name)(spark, small_dir))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "SortMergeJoin" not in p
    assert "PythonUDF" not in p and "EvalPython" not in p


def test_cleaning_plan_has_no_python(spark, small_dir):
    p = plan(jobs.cleaning_funnel(spark, small_dir))
    assert "EvalPython" not in p
    assert "BroadcastHashJoin" in p


def test_scan_reads_only_needed_columns(spark, small_dir):
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan(jobs.kpi_summary(spark, small_dir)))
    assert schemas
    assert all("fare_amount" not in s and "PULocationID" not in s for s in schemas)


def test_cleaning_is_compiled_by_the_jvm(spark, small_dir):
    """The JVM interprets generated methods of more than 8,000 bytes, several times slower."""
    trips = normalize_trips(spark.read.parquet(f"{small_dir}/yellow_trips.parquet"), "yellow")
    medians = spark.createDataFrame([("yellow", 1)], "taxi_type string, passenger_median int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for df in (kept_trips(trips, medians), tag_failures(trips, medians=medians)):
            code = generated(spark, df)
            assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000
            assert "Join" not in df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_trips_are_summed_without_decimal_text(spark, small_dir):
    """``round`` makes a BigDecimal of each double, which took about half of the trip cube's time."""
    trips = kept_trips(
        normalize_trips(spark.read.parquet(f"{small_dir}/yellow_trips.parquet"), "yellow"),
        spark.createDataFrame([("yellow", 1)], "taxi_type string, passenger_median int"),
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        code = generated(spark, trip_cube(trips))
        assert "Math.rint" in code and "BigDecimal" not in code
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_units_round_as_round_does(spark):
    halves = [n + 0.5 for n in range(-4, 4)]
    odd = [0.49999999999999994, -0.49999999999999994, 123456789012.5, 123456789012.505, 0.0, -0.0, None]
    values = spark.createDataFrame([(v,) for v in halves + odd], "v double").union(spark.range(20_000).select(F.randn(7) * 100))
    for units in (2, 100, 10_000):
        rounded = F.round(F.col("v") * F.lit(float(units))).cast("long")
        assert values.where(~to_units(F.col("v"), units).eqNullSafe(rounded)).count() == 0
    assert values.where(~to_units(F.col("v"), 1).eqNullSafe(F.round("v").cast("long"))).count() == 0
