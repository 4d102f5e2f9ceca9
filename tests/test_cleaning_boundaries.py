"""Hand-made trips at every rule boundary, through normalisation, tagging and cleaning."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterlake.functions import minute_boundaries
from meterlake.operators.cleaning import FAIL_COL, clean_normalized, normalize_trips, tag_failures
from meterlake.operators.quality import cleaning_funnel, cleaning_totals
from meterlake.schemas import landed_trip_schema

BASE = dict(
    pu=dt.datetime(2025, 3, 3, 10, 0, 0),
    do=dt.datetime(2025, 3, 3, 10, 15, 0),
    pul=10,
    dol=20,
    dist=2.5,
    fare=12.0,
    tip=2.0,
    total=15.5,
    pay=1,
    pc=1.0,
)


def trip(**kw):
    r = {**BASE, **kw}
    return (r["pu"], r["do"], r["pul"], r["dol"], r["dist"], r["fare"], r["tip"], r["total"], r["pay"], r["pc"])


def tagged(spark, rows, fleet="yellow"):
    raw = spark.createDataFrame(rows, landed_trip_schema(fleet))
    return tag_failures(normalize_trips(raw, fleet))


def first_fail(spark, **kw):
    return tagged(spark, [trip(**kw)]).select(FAIL_COL).collect()[0][0]


T = dt.datetime


@pytest.mark.parametrize(
    "change,step",
    [
        ({}, 11),
        ({"do": T(2025, 3, 3, 10, 0, 0)}, 1),
        ({"pu": T(2025, 1, 1, 0, 0, 0), "do": T(2025, 1, 1, 0, 15, 0)}, 11),
        ({"pu": T(2026, 1, 1, 0, 0, 0), "do": T(2026, 1, 1, 0, 15, 0)}, 2),
        ({"pu": T(2024, 12, 31, 23, 59, 59), "do": T(2025, 1, 1, 0, 15, 0)}, 2),
        ({"fare": 2.99}, 3),
        ({"fare": None}, 3),
        ({"fare": float("nan")}, 3),
        ({"fare": 3.0}, 11),
        ({"fare": 500.0}, 11),
        ({"fare": 500.01}, 4),
        ({"total": 0.0}, 5),
        ({"total": float("nan")}, 5),
        ({"dist": 0.0}, 6),
        ({"dist": float("nan")}, 6),
        ({"dist": 100.0}, 11),
        ({"dist": 100.01}, 7),
        ({"pul": 0}, 8),
        ({"dol": 264}, 8),
        ({"pul": 1, "dol": 263}, 11),
        ({"pc": 0.0}, 9),
        ({"pc": 7.0}, 9),
        ({"pc": 6.0}, 11),
        ({"pu": T(2025, 3, 3, 10, 0, 59), "do": T(2025, 3, 3, 10, 1, 1)}, 11),
        ({"pu": T(2025, 3, 3, 10, 0, 1), "do": T(2025, 3, 3, 10, 0, 59)}, 10),
        ({"do": T(2025, 3, 3, 18, 0, 59)}, 11),
        ({"do": T(2025, 3, 3, 18, 1, 0)}, 10),
    ],
)
def test_first_failed_step(spark, change, step):
    assert first_fail(spark, **change) == step


def test_duration_ignores_clock_change(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = tagged(spark, [trip(pu=T(2025, 3, 9, 1, 50, 10), do=T(2025, 3, 9, 2, 30, 5))]).collect()[0]
        assert row["duration_minutes"] == 40
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_passengers_round_half_to_even(spark):
    rows = tagged(spark, [trip(pc=2.5), trip(pc=3.5), trip(pc=None)]).select("passenger_count").collect()
    assert [r[0] for r in rows] == [2, 4, None]


@pytest.mark.parametrize(
    "counts,median,kept",
    [
        ([1.0, 2.0, None], 1, 3),
        ([0.0, 0.0, 3.0, None], 0, 1),
        ([None, None], 1, 2),
    ],
)
def test_passenger_median_imputation(spark, counts, median, kept):
    rows = [trip(pc=c) for c in counts]
    totals = cleaning_totals(normalize_trips(spark.createDataFrame(rows, landed_trip_schema("green")), "green")).collect()[0]
    assert totals["passenger_median"] == median
    assert totals["kept_rows"] == kept


def test_median_ignores_rows_failing_earlier_rules(spark):
    # Two passengers on rows that fail the fare rule must not move the median.
    rows = [trip(pc=1.0), trip(pc=None), trip(pc=5.0, fare=1.0), trip(pc=5.0, fare=1.0)]
    med = cleaning_totals(normalize_trips(spark.createDataFrame(rows, landed_trip_schema("yellow")), "yellow"))
    assert med.collect()[0]["passenger_median"] == 1


def test_tips_clamped_total_kept(spark):
    raw = spark.createDataFrame([trip(tip=-1.0), trip(tip=None), trip(tip=2.0)], landed_trip_schema("yellow"))
    rows = clean_normalized(normalize_trips(raw, "yellow")).select("tip_amount", "total_amount").collect()
    assert sorted(r[0] for r in rows) == [0.0, 0.0, 2.0]
    assert {r[1] for r in rows} == {15.5}


def test_repeated_rows_stay(spark):
    raw = spark.createDataFrame([trip(), trip()], landed_trip_schema("yellow"))
    assert clean_normalized(normalize_trips(raw, "yellow")).count() == 2


def test_funnel_laws(spark):
    rows = [trip(), trip(fare=1.0), trip(dist=0.0), trip(pc=9.0), trip(do=T(2025, 3, 3, 9, 0, 0)), trip(), trip(pul=300)]
    norm = normalize_trips(spark.createDataFrame(rows, landed_trip_schema("yellow")), "yellow")
    f = cleaning_funnel(norm).orderBy("step").collect()
    assert f[0]["rows_before"] == len(rows)
    assert f[-1]["rows_after"] == 2
    assert sum(r["removed"] for r in f) == len(rows) - 2
    for a, b in zip(f, f[1:]):
        assert a["rows_after"] == b["rows_before"]
    assert all(r["pct_removed"] == 0.0 for r in f if r["removed"] == 0)


def test_sunday_is_zero(spark):
    row = tagged(spark, [trip(pu=T(2025, 3, 2, 10, 0), do=T(2025, 3, 2, 10, 20))]).select("day_of_week").collect()[0]
    assert row[0] == 0


def test_clean_output_schema(spark):
    raw = spark.createDataFrame([trip()], landed_trip_schema("green"))
    df = clean_normalized(normalize_trips(raw, "green"))
    types = dict(df.dtypes)
    assert types["payment_type"] == "int"
    assert types["passenger_count"] == "int"
    assert types["duration_minutes"] == "bigint"
    assert types["pickup_datetime"] == "timestamp_ntz"
    assert df.select(F.col("taxi_type")).collect()[0][0] == "green"


def test_minutes_of_early_and_fractional_times(spark):
    """Minute boundaries count alike before and after 1970, with fractions of seconds and where clocks change."""
    pairs = [("1969-12-31 23:58:59.5", "1969-12-31 23:59:59.5", 1), ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00", 1), ("2025-03-09 01:59:59", "2025-03-09 03:00:00", 61)]
    times = spark.createDataFrame(pairs, "a string, b string, want int").select(*[F.col(c).cast("timestamp_ntz").alias(c) for c in "ab"], "want")
    assert all(r["got"] == r["want"] for r in times.select(minute_boundaries(F.col("a"), F.col("b")).alias("got"), "want").collect())
