"""Feature tables of the two models: daily revenue and trip price."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterlake.functions import day_of_week_sunday0
from meterlake.operators.sampling import sample_n
from meterlake.operators.joins import small_side
from meterlake.operators.warehouse import Warehouse
from meterlake.plans.views import agg_revenue_daily

DAILY_FEATURES = [
    "month_sin",
    "month_cos",
    "day_of_week_sin",
    "day_of_week_cos",
    "is_weekend",
    "is_holiday",
    "temp_mean_c",
    "precipitation",
    "is_rainy",
    "is_snowy",
]
DAILY_LABEL = "total_revenue"

FARE_FEATURES = [
    "trip_distance",
    "duration_minutes",
    "temp_mean_c",
    "is_rainy",
    "is_snowy",
    "is_holiday",
    "is_weekend",
]
FARE_LABEL = "total_amount"


def cyclical(c: Column, period: float) -> tuple[Column, Column]:
    """sin and cos of 2 pi x / period, so that the period's end meets its start."""
    angle = F.lit(2.0 * math.pi) * c.cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def daily_features(wh: Warehouse) -> DataFrame:
    """One row per trip day (per weather row of that day) with the revenue target and ten features.

    Days without a mean temperature drop out; a day with two weather rows gives two rows.
    """
    daily = agg_revenue_daily(wh).select("trip_date", "total_revenue", "month", "is_weekend", "is_holiday")
    cal = small_side(wh.dim_time.select(F.col("date").alias("_d"), "day_of_week"))
    wx = small_side(
        wh.dim_weather.select(F.col("date").alias("_w"), "temp_mean_c", "precipitation", "is_rainy", "is_snowy")
    )
    j = daily.join(cal, daily["trip_date"] == cal["_d"], "inner").join(wx, daily["trip_date"] == wx["_w"], "left")
    j = j.filter(F.col("temp_mean_c").isNotNull())
    ms, mc = cyclical(F.col("month"), 12)
    ds, dc = cyclical(F.col("day_of_week"), 7)
    return j.select(
        "trip_date",
        F.col("total_revenue").cast("double"),
        ms.alias("month_sin"),
        mc.alias("month_cos"),
        ds.alias("day_of_week_sin"),
        dc.alias("day_of_week_cos"),
        F.col("is_weekend").cast("int").alias("is_weekend"),
        F.col("is_holiday").cast("int").alias("is_holiday"),
        "temp_mean_c",
        "precipitation",
        F.col("is_rainy").cast("int").alias("is_rainy"),
        F.col("is_snowy").cast("int").alias("is_snowy"),
    )


def fare_candidates(wh: Warehouse, fleets=None, years=None, max_minutes: int = 120) -> DataFrame:
    """Ordinary trips of the slice with weather and calendar flags, before sampling.

    A trip on a date with several weather rows gives one row for each; ``_copy``
    numbers those rows.

    Ordinary: revenue above 0, distance above 0, 1 to ``max_minutes`` minutes.
    NULL features become 0.
    """
    s = wh.slice(fleets, years).filter(
        (F.col("total_amount") > 0) & (F.col("trip_distance") > 0) & F.col("duration_minutes").between(1, max_minutes)
    )
    same_day = Window.partitionBy("date").orderBy("temp_mean_c", "is_rainy", "is_snowy")
    weather = wh.dim_weather.withColumn("_copy", F.row_number().over(same_day))
    wx = small_side(weather.select(F.col("date").alias("_w"), "temp_mean_c", "is_rainy", "is_snowy", "_copy"))
    cal = small_side(wh.dim_time.select(F.col("date").alias("_d"), "is_holiday", "is_weekend"))
    j = s.join(wx, s["trip_date"] == wx["_w"], "inner").join(cal, s["trip_date"] == cal["_d"], "inner")
    out = j.select(
        "trip_id",
        F.col("total_amount").cast("double"),
        F.col("trip_distance").cast("double"),
        F.col("duration_minutes").cast("double"),
        F.col("temp_mean_c").cast("double"),
        F.col("is_rainy").cast("int").alias("is_rainy"),
        F.col("is_snowy").cast("int").alias("is_snowy"),
        F.col("is_holiday").cast("int").alias("is_holiday"),
        F.col("is_weekend").cast("int").alias("is_weekend"),
        "_copy",
    )
    return out.fillna(0, subset=FARE_FEATURES)


def fare_features(wh: Warehouse, fleets=None, years=None, n: int = 100_000, seed: int = 42) -> DataFrame:
    """A uniform sample of ``min(n, qualifying)`` ordinary trips with seven features and the price."""
    return sample_n(fare_candidates(wh, fleets, years), n, seed, copy="_copy")


def coming_days(weather: DataFrame, holidays: DataFrame, after: Column) -> DataFrame:
    """The ten daily features of every weather date later than ``after``, taken from the date and its weather.

    ``weather`` has one row per date. Such a day has no trips, so its calendar
    attributes come from the date itself.
    """
    off = holidays.select(F.col("date").alias("_off")).distinct()
    days = weather.where(F.col("date") > after).join(small_side(off), F.col("date") == F.col("_off"), "left")
    weekday = day_of_week_sunday0(F.col("date"))
    ms, mc = cyclical(F.month("date"), 12)
    ds, dc = cyclical(weekday, 7)
    return days.select(
        "date",
        ms.alias("month_sin"),
        mc.alias("month_cos"),
        ds.alias("day_of_week_sin"),
        dc.alias("day_of_week_cos"),
        weekday.isin(0, 6).cast("int").alias("is_weekend"),
        F.col("_off").isNotNull().cast("int").alias("is_holiday"),
        "temp_mean_c",
        F.col("precipitation_mm").alias("precipitation"),
        "is_rainy",
        "is_snowy",
    )


def trip_price_features(wh: Warehouse, weather: DataFrame) -> DataFrame:
    """Every trip of the fact with the seven price features; on dates without weather these are 0.

    ``weather`` has one row per date, so trips are neither lost nor repeated.
    """
    wx = small_side(weather.select(F.col("date").alias("_w"), "temp_mean_c", "is_rainy", "is_snowy"))
    cal = small_side(wh.dim_time.select(F.col("date").alias("_d"), F.col("is_holiday").cast("int"), F.col("is_weekend").cast("int")))
    trips = wh.fact_trips.join(cal, F.col("trip_date") == F.col("_d"), "left").join(wx, F.col("trip_date") == F.col("_w"), "left")
    keep = ["trip_id", "taxi_type", "trip_date", "PULocationID", "DOLocationID", "trip_distance", "duration_minutes", "total_amount"]
    return trips.select(*keep, "temp_mean_c", "is_rainy", "is_snowy", "is_holiday", "is_weekend").fillna(0, subset=FARE_FEATURES)
