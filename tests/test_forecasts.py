"""Saved models, forecasts and their scores, with small ensembles, against plain Python over the same rows."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from meterlake.plans import demand, jobs, models

# Small ensembles keep the tests fast; the production settings live in CANDIDATES.
SMALL = [
    ("random_forest", "rf", {"numTrees": 5, "maxDepth": 4}),
    ("gbt", "gbt", {"maxIter": 3, "maxDepth": 3}),
    ("subsampled_gbt", "gbt", {"maxIter": 3, "maxDepth": 3, "subsamplingRate": 0.8}),
]


@pytest.fixture(autouse=True)
def small_ensembles(monkeypatch):
    for task in ("daily", "fare"):
        monkeypatch.setitem(models.CANDIDATES, task, SMALL)


def test_backtest_splits_by_time(spark, small_dir):
    days = jobs.daily_features(spark, small_dir).collect()
    first = dt.date(2025, 11, 1)
    train = [r["total_revenue"] for r in days if r["trip_date"] < first]
    test = [r["total_revenue"] for r in days if r["trip_date"] >= first]
    mean = sum(train) / len(train)
    rows = jobs.daily_revenue_backtest(spark, small_dir).collect()
    assert [(r["model"], r["position"], r["train_rows"], r["test_rows"]) for r in rows] == [(c[0], i, len(train), len(test)) for i, c in enumerate(SMALL, 1)]
    for r in rows:
        assert r["baseline_mae"] == pytest.approx(sum(abs(y - mean) for y in test) / len(test)) and r["mae"] > 0


@pytest.mark.parametrize("first", [dt.date(2024, 1, 1), dt.date(2027, 1, 1)])
def test_a_backtest_needs_both_sides(spark, small_dir, first):
    with pytest.raises(models.EmptySideError):
        jobs.daily_revenue_backtest(spark, small_dir, first)


def test_models_are_published_once(spark, small_dir, scratch, monkeypatch):
    rows = jobs.publish_models(spark, small_dir, scratch).collect()
    assert [(r["task"], r["fleets"]) for r in rows] == [("daily", "both"), ("fare", "yellow"), ("fare", "green"), ("fare", "both")]
    assert rows[0]["feature_rows"] == jobs.daily_features(spark, small_dir).count()
    assert rows[2]["feature_rows"] == jobs.fare_features(spark, small_dir, ["green"]).count()
    monkeypatch.setattr("meterlake.plans.model_store.fit_candidates", None)
    assert jobs.publish_models(spark, small_dir, scratch).collect() == rows


def test_coming_days_have_a_revenue(spark, small_dir):
    rows = jobs.forecast_daily_revenue(spark, small_dir).collect()
    last, most = jobs.agg_revenue_daily(spark, small_dir).agg(F.max("trip_date"), F.max("total_revenue")).first()
    weather = defaultdict(list)
    fetched = {r["payload_id"]: r["fetched_at"] for r in spark.read.parquet(f"{small_dir}/weather_payloads.parquet").collect()}
    for r in jobs.clean_weather(spark, small_dir).collect():
        weather[r["date"]].append((fetched[r["payload_id"]], r["payload_id"], r))
    holidays = {r["date"] for r in jobs.load_holidays(spark, small_dir).collect()}
    assert {r["date"] for r in rows} == {d for d in weather if d > last} and len(rows) == len({r["date"] for r in rows}) > 0
    for r in rows:
        day, seen = r["date"], max(weather[r["date"]], key=lambda w: w[:2])[2]
        sunday = day.isoweekday() % 7
        want = [f(2 * math.pi * x / n) for x, n in ((day.month, 12), (sunday, 7)) for f in (math.sin, math.cos)]
        want += [int(sunday in (0, 6)), int(day in holidays), seen["temp_mean_c"], seen["precipitation_mm"], seen["is_rainy"], seen["is_snowy"]]
        assert list(r[1:11]) == pytest.approx(want) and 0 <= r["predicted_revenue"] <= 2 * most


def test_every_trip_has_a_price(spark, small_dir):
    rows = jobs.score_trip_prices(spark, small_dir).collect()
    fact = jobs.published_warehouse(spark, small_dir).fact_trips
    assert Counter(r["trip_id"] for r in rows) == Counter(r[0] for r in fact.select("trip_id").collect())
    prices = defaultdict(set)
    for r in rows:
        prices[tuple(r[c] for c in ("trip_distance", "duration_minutes", "temp_mean_c", "is_rainy", "is_snowy", "is_holiday", "is_weekend"))].add(r["predicted_price"])
        assert r["price_gap"] == pytest.approx(r["total_amount"] - r["predicted_price"]) and r["is_weekend"] == (r["trip_date"].weekday() > 4)
        if r["trip_date"] == dt.date(2025, 8, 14):
            assert (r["temp_mean_c"], r["is_rainy"], r["is_snowy"]) == (0, 0, 0)
    assert max(map(len, prices.values())) == 1


@pytest.mark.parametrize("fleets", [(), ("green",)])
def test_zone_demand_of_coming_days(spark, small_dir, fleets):
    rows = jobs.forecast_zone_demand(spark, small_dir, fleets).collect()
    trips = [r for r in jobs.clean_trips(spark, small_dir).collect() if not fleets or r["taxi_type"] in fleets]
    first, last = min(r["trip_date"] for r in trips), max(r["trip_date"] for r in trips)
    dates = Counter((first + dt.timedelta(i)).weekday() for i in range((last - first).days + 1))
    seen = Counter((r["PULocationID"], r["pickup_hour"], r["trip_date"].weekday()) for r in trips)
    coming = {r["date"] for r in jobs.clean_weather(spark, small_dir).collect() if r["date"] > last}
    zones = {r["PULocationID"] for r in trips}
    assert {(r["location_id"], r["date"], r["pickup_hour"]) for r in rows} == {(z, d, h) for z in zones for d in coming for h in range(24)}
    assert len(rows) == len(zones) * len(coming) * 24
    for r in rows:
        day = r["date"].weekday()
        assert r["usual_trips"] == pytest.approx(seen[r["location_id"], r["pickup_hour"], day] / dates[day]) and r["predicted_trips"] >= 0
    usual = sum(r["usual_trips"] for r in rows)
    assert usual / 2 <= sum(r["predicted_trips"] for r in rows) <= 2 * usual


def test_demand_follows_holidays(spark):
    # Made up for the test: two zones, half as many trips on holidays, none at night.
    start, free = dt.date(2025, 1, 1), {dt.date(2025, 1, 1) + dt.timedelta(i) for i in range(0, 280, 9)}
    days = [start + dt.timedelta(i) for i in range(280)]
    rows = [(zone, day, hour, zone * (5 if day in free else 10)) for zone in (1, 2) for day in days for hour in range(8, 20)]
    counts = spark.createDataFrame(rows, "location_id int, date date, pickup_hour int, trips long")
    holidays = spark.createDataFrame([(d,) for d in [*free, dt.date(2025, 10, 9)]], "date date")
    weather = spark.createDataFrame([(d, 0, 0, 10.0) for d in days], "date date, is_rainy int, is_snowy int, temp_mean_c double")
    coming = spark.createDataFrame([(dt.date(2025, 10, 8),), (dt.date(2025, 10, 9),)], "date date")
    found = {(r["location_id"], r["date"].day, r["pickup_hour"]): r["predicted_trips"] for r in demand.forecast(counts, weather, holidays, coming).collect()}
    assert found[1, 8, 12] == pytest.approx(10, rel=0.1) and found[2, 8, 12] == pytest.approx(20, rel=0.1)
    assert found[2, 9, 12] < 0.75 * found[2, 8, 12] and found[1, 8, 3] == 0
    error = demand.latest_month_error(counts, weather, holidays).first()
    assert error["month"] == dt.date(2025, 10, 1) and error["forecast_error"] < 2
    assert demand.latest_month_error(counts.where("date < '2025-02-01'"), weather, holidays) is None


def test_zone_prices_are_the_winners_for_the_typical_trip(spark, small_dir):
    rows = jobs.zone_prices(spark, small_dir).collect()
    profile = {(r["taxi_type"], r["location_id"]): r for r in jobs.zone_trip_profile(spark, small_dir).collect()}
    model = jobs._train(spark, small_dir, "fare").best_model
    some = rows[:: max(1, len(rows) // 40)]
    flags = lambda r: (int(r["condition"] == "rain"), int(r["condition"] == "snow"), int(r["day_type"] == "holiday"), int(r["day_type"] == "weekend"))
    typical = [(i, profile[r["taxi_type"], r["location_id"]]["avg_distance"], profile[r["taxi_type"], r["location_id"]]["avg_duration"], r["temp_mean_c"], *flags(r)) for i, r in enumerate(some)]
    schema = "i int, trip_distance double, duration_minutes double, temp_mean_c double, is_rainy int, is_snowy int, is_holiday int, is_weekend int"
    want = {r["i"]: r["prediction"] for r in model.transform(spark.createDataFrame(typical, schema)).collect()}
    assert [r["predicted_price"] for r in some] == pytest.approx([want[i] for i in range(len(some))])
