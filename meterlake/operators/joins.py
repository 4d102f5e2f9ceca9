"""Fact-to-dimension joins.

Every dimension is bounded by a small domain (dates of the cleaning period,
zone ids, fleets), so each join normally broadcasts the dimension and streams
the fact through a hash probe in the same stage as the scan: no shuffle of fact
rows. The broadcast is requested only after the optimizer's size estimate of
the dimension is checked (``small_side``); a dimension beyond the limit is left
to Spark's join selection, which falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size of a side that is broadcast on request.
BROADCAST_LIMIT_BYTES = 64 << 20


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (file sizes for scans, upper bounds above them)."""
    v = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return v if isinstance(v, int) else int(v.toString())


def small_side(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its estimated size is within ``limit``; otherwise unchanged."""
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def with_calendar(fact: DataFrame, dim_time: DataFrame, cols=None) -> DataFrame:
    """Inner join on ``trip_date = date``; ``cols`` picks calendar columns (default all but the key)."""
    keep = cols or [c for c in dim_time.columns if c not in ("date", "day_of_week")]
    d = dim_time.select(F.col("date").alias("_cal_date"), *keep)
    return fact.join(small_side(d), fact["trip_date"] == d["_cal_date"], "inner").drop("_cal_date")


def with_zone(fact: DataFrame, dim_location: DataFrame, key: str = "PULocationID", cols=None) -> DataFrame:
    """Inner join of the pickup zone with the zone dimension; unknown zones vanish."""
    keep = cols or [c for c in dim_location.columns if c != "location_id"]
    d = dim_location.select(F.col("location_id").alias("_loc_id"), *keep)
    return fact.join(small_side(d), fact[key] == d["_loc_id"], "inner").drop("_loc_id")


def with_weather(fact: DataFrame, dim_weather: DataFrame, cols=None, how: str = "inner") -> DataFrame:
    """Join on the date; a date with two weather rows gives two rows per trip."""
    keep = cols or [c for c in dim_weather.columns if c != "date"]
    d = dim_weather.select(F.col("date").alias("_wx_date"), *keep)
    return fact.join(small_side(d), fact["trip_date"] == d["_wx_date"], how).drop("_wx_date")


def with_coords(zones: DataFrame, coords: DataFrame, key: str = "location_id") -> DataFrame:
    """Add ``lat, lon``; zones without coordinates are dropped."""
    c = coords.select(F.col("location_id").alias("_c_id"), "lat", "lon")
    return zones.join(small_side(c), zones[key] == c["_c_id"], "inner").drop("_c_id")


def star_trips(fact: DataFrame, dim_time: DataFrame, dim_location: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """The fact with calendar, pickup-zone and weather attributes (three inner broadcast joins)."""
    out = with_calendar(fact, dim_time, ["year", "month", "day_name", "is_weekend", "is_holiday"])
    out = with_zone(out, dim_location, cols=["borough", "zone_name", "service_zone"])
    return with_weather(
        out,
        dim_weather,
        ["temp_mean_c", "precipitation", "weathercode", "is_rainy", "is_snowy", "weather_category"],
    )
