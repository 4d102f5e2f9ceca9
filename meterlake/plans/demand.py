"""Forecast of trips per pickup zone and hour for days whose weather is known in advance.

What is usual for a zone, hour and weekday comes from the history, hours without
trips included. How far a day departs from the usual (holiday, rain, snow,
temperature) is learned by a Poisson regression whose offset is the usual count.
Zones differ only in that offset, so their rows can be added up per date and hour
before the fit, which changes neither the likelihood nor the result: the training
table has 24 rows per day however many zones and trips there are.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators.joins import small_side

DAY_FEATURES = ["is_holiday", "is_rainy", "is_snowy", "temp_mean_c"]
# No day counts as quieter or busier than this against the usual, whatever the regression extrapolates.
QUIETEST, BUSIEST = 0.6, 1.7
# Penalty that keeps effects of rare days (a snowy holiday) near none.
PENALTY = 0.01


def hourly_counts(clean: DataFrame) -> DataFrame:
    """Trips per pickup zone, date and hour; absent where there are none."""
    return clean.groupBy(F.col("PULocationID").alias("location_id"), F.col("trip_date").alias("date"), "pickup_hour").agg(F.count("*").alias("trips"))


def history_days(counts: DataFrame) -> DataFrame:
    """Every date from the first to the last with a trip."""
    ends = counts.agg(F.min("date").alias("a"), F.max("date").alias("b")).where("a IS NOT NULL")
    return ends.select(F.explode(F.sequence("a", "b")).alias("date"))


def usual(counts: DataFrame, days: DataFrame) -> DataFrame:
    """Per zone, weekday and hour: ``usual_trips`` and the ``rate`` expected on an average such day.

    ``usual_trips`` is the plain mean over the history's dates of that weekday,
    NULL if there are none. ``rate`` also counts the zone's mean at that hour
    over all days as one more date, so that it exists for every weekday and an
    hour without a trip so far is rare, not impossible.
    """
    dates = days.groupBy(F.weekday("date").alias("weekday")).agg(F.count("*").alias("dates"))
    week = F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday")
    hours = counts.select("location_id").distinct().select("location_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("pickup_hour"))
    cells = hours.select("*", week).join(small_side(dates), "weekday", "left")
    seen = counts.groupBy("location_id", "pickup_hour", F.weekday("date").alias("weekday")).agg(F.sum("trips").alias("trips"))
    every = counts.groupBy("location_id", "pickup_hour").agg(F.sum("trips").alias("all_trips"))
    total = days.agg(F.count("*")).scalar()
    keys = ["location_id", "pickup_hour"]
    found = cells.join(seen, [*keys, "weekday"], "left").join(every, keys, "left").fillna(0, ["trips", "all_trips"])
    rate = (F.col("trips") + F.col("all_trips") / total) / (F.coalesce("dates", F.lit(0)) + 1)
    return found.select(*keys, "weekday", (F.col("trips") / F.col("dates")).alias("usual_trips"), rate.alias("rate"))


def day_features(days: DataFrame, weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """``days`` with holiday flag and weather; a date without weather is dry and as warm as the mean date.

    ``weather`` has one row per date.
    """
    off = small_side(holidays.select("date", F.lit(1).alias("is_holiday")).distinct())
    known = small_side(weather.select("date", "is_rainy", "is_snowy", "temp_mean_c"))
    mean = weather.agg(F.coalesce(F.avg("temp_mean_c"), F.lit(0.0))).scalar()
    filled = days.join(off, "date", "left").join(known, "date", "left")
    return filled.fillna(0, DAY_FEATURES[:3]).withColumn("temp_mean_c", F.coalesce("temp_mean_c", mean))


def fit_departures(counts: DataFrame, days: DataFrame, rates: DataFrame, features: DataFrame) -> PipelineModel:
    """Learn how holiday and weather move a date's trips away from the usual."""
    hours = days.select("date", F.weekday("date").alias("weekday"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("pickup_hour"))
    seen = counts.groupBy("date", "pickup_hour").agg(F.sum("trips").alias("trips"))
    expected = rates.groupBy("weekday", "pickup_hour").agg(F.log(F.sum("rate")).alias("expected")).where("expected IS NOT NULL")
    rows = hours.join(seen, ["date", "pickup_hour"], "left").fillna(0, ["trips"]).join(expected, ["weekday", "pickup_hour"]).join(features, "date")
    columns = VectorAssembler(inputCols=DAY_FEATURES, outputCol="features")
    model = GeneralizedLinearRegression(family="poisson", link="log", labelCol="trips", offsetCol="expected", predictionCol="factor", regParam=PENALTY)
    return Pipeline(stages=[columns, model]).fit(rows)


def predict(rates: DataFrame, features: DataFrame, model: PipelineModel) -> DataFrame:
    """``location_id, date, pickup_hour, usual_trips, predicted_trips`` for every zone, hour and date of ``features``."""
    factors = model.transform(features.withColumn("expected", F.lit(0.0))).select("date", "factor")
    factors = factors.withColumn("weekday", F.weekday("date"))
    bounded = F.least(F.greatest("factor", F.lit(QUIETEST)), F.lit(BUSIEST))
    return rates.join(small_side(factors), "weekday").select("location_id", "date", "pickup_hour", "usual_trips", (F.col("rate") * bounded).alias("predicted_trips"))


def forecast(counts: DataFrame, weather: DataFrame, holidays: DataFrame, days: DataFrame, before: Column | None = None) -> DataFrame:
    """Forecast the dates ``days`` from hourly ``counts``, of which only dates earlier than ``before`` are used, if given."""
    history = counts if before is None else counts.where(F.col("date") < before)
    dates = history_days(history)
    rates = usual(history, dates)
    model = fit_departures(history, dates, rates, day_features(dates, weather, holidays))
    return predict(rates, day_features(days, weather, holidays), model)


def latest_month_error(counts: DataFrame, weather: DataFrame, holidays: DataFrame) -> DataFrame | None:
    """Mean absolute error per zone and hour on the latest month, forecast from earlier months only; None if there are none.

    One row: the month, the compared hours, the forecast's error and that of the usual trips.
    """
    first, last = counts.agg(F.min("date"), F.trunc(F.max("date"), "month")).first()
    if last is None or first >= last:
        return None
    month = history_days(counts).where(F.col("date") >= F.lit(last))
    guess = forecast(counts, weather, holidays, month, F.lit(last))
    both = guess.join(counts, ["location_id", "date", "pickup_hour"], "left").fillna(0, ["trips", "usual_trips"])
    return both.agg(
        F.lit(last).alias("month"),
        F.count("*").alias("hours"),
        F.avg(F.abs(F.col("predicted_trips") - F.col("trips"))).alias("forecast_error"),
        F.avg(F.abs(F.col("usual_trips") - F.col("trips"))).alias("usual_error"),
    )
