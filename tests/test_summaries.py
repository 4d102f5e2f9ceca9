"""Queries without reference SQL, checked by brute force or by their laws."""

import math

import pandas as pd

from meterlake.plans import jobs
from meterlake.streaming import trips as streams


def test_approx_medians_within_one_percent_rank(spark, small_dir):
    approx = jobs.approx_trip_summary(spark, small_dir).toPandas()
    clean = jobs.clean_trips(spark, small_dir).toPandas()
    clean["year"] = pd.to_datetime(clean["trip_date"]).dt.year
    clean["month"] = pd.to_datetime(clean["trip_date"]).dt.month
    for _, row in approx.iterrows():
        g = clean[(clean.taxi_type == row.taxi_type) & (clean.year == row.year) & (clean.month == row.month)]
        n = len(g)
        assert row.trips == n
        tol = math.ceil(0.01 * n)
        for col, med in (("fare_amount", row.fare_median), ("duration_minutes", row.duration_median)):
            values = sorted(g[col].tolist())
            assert med in values
            lo = values.index(med) + 1
            hi = len(values) - values[::-1].index(med)
            middle = (n + 1) / 2
            assert lo - tol <= middle <= hi + tol


def test_stream_clean_matches_batch_in_one_batch(spark, small_dir):
    batch = jobs.clean_trips(spark, small_dir)
    streamed = streams.stream_clean_trips(spark, small_dir)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_stream_daily_revenue_law(spark, small_dir):
    daily = streams.stream_daily_revenue(spark, small_dir).groupBy("trip_date").sum("trips").toPandas()
    view = jobs.agg_revenue_daily(spark, small_dir).select("trip_date", "total_trips").toPandas()
    merged = daily.merge(view, on="trip_date")
    assert len(merged) == len(view)
    assert (merged["sum(trips)"] == merged["total_trips"]).all()


def test_registered_names_answer_sql(spark, small_dir):
    summary = {r["name"]: r for r in jobs.publish_report_views(spark, small_dir).collect()}
    assert len(summary) == 10
    assert summary["fact_trips"]["n_columns"] == 14
    n = spark.sql("SELECT sum(total_trips) FROM agg_revenue_daily").collect()[0][0]
    assert n == summary["fact_trips"]["row_count"]


def test_feature_sample_reproducible(spark, small_dir):
    a = jobs.fare_features(spark, small_dir, n=500, seed=3)
    b = jobs.fare_features(spark, small_dir, n=500, seed=3)
    assert a.count() == 500
    assert a.exceptAll(b).count() == 0
    c = jobs.fare_features(spark, small_dir, n=500, seed=4)
    assert a.select("trip_id").intersect(c.select("trip_id")).count() < 400


def test_holdout_about_a_fifth(spark, small_dir):
    marks = jobs.holdout_split(spark, small_dir, "daily").toPandas()
    share = marks.is_test.mean()
    assert 0.1 < share < 0.3
    assert (marks.task == "daily").all()
