"""The five aggregate views of the warehouse.

Each view is a lazy DataFrame over the warehouse tables: the fact is reduced
to exact partials per date (or zone, or date and hour), the small dimension is
broadcast-joined to those partials, and the partials are rolled up. Only
partial aggregates cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions import round_ratio
from meterlake.operators.joins import small_side
from meterlake.operators.warehouse import Warehouse
from meterlake.plans.measures import fleet_revenue, fleet_trips, mean, partials, rollup, total

VIEW_NAMES = (
    "agg_revenue_daily",
    "agg_revenue_by_zone",
    "agg_heatmap_hour_day",
    "agg_weather_vs_trips",
    "agg_holiday_comparison",
)


def _by_date(wh: Warehouse, extra_keys=(), measures=None) -> DataFrame:
    """Fact partials per date (and ``extra_keys``) joined inner with the calendar."""
    keys = ["trip_date", *extra_keys]
    p = partials(wh.sums(), keys, **({} if measures is None else {"measures": measures}))
    cal = wh.dim_time.select(
        F.col("date").alias("_d"), "year", "month", "day_name", "is_weekend", "is_holiday", F.col("day_of_week").alias("_dow")
    )
    return p.join(small_side(cal), p["trip_date"] == cal["_d"], "inner").drop("_d")


def agg_revenue_daily(wh: Warehouse) -> DataFrame:
    """Trips, revenue, fare and tips per date with calendar attributes and a per-fleet split."""
    d = _by_date(wh, measures=["revenue", "fare", "tip"])
    out = d.select(
        "trip_date",
        "year",
        "month",
        "day_name",
        "is_weekend",
        "is_holiday",
        F.col("n").cast("long").alias("total_trips"),
        total("revenue").alias("total_revenue"),
        mean("revenue").alias("avg_revenue_per_trip"),
        total("fare").alias("total_fare"),
        total("tip").alias("total_tip"),
        mean("tip").alias("avg_tip"),
        fleet_trips("yellow").alias("yellow_trips"),
        fleet_revenue("yellow").alias("yellow_revenue"),
        fleet_trips("green").alias("green_trips"),
        fleet_revenue("green").alias("green_revenue"),
    )
    return out.orderBy("trip_date")


def agg_revenue_by_zone(wh: Warehouse) -> DataFrame:
    """Trips, revenue, distance and duration per pickup zone with zone attributes and a fleet split."""
    p = partials(wh.sums(), ["PULocationID"], measures=["revenue", "fare", "tip", "distance", "duration"])
    z = wh.dim_location
    j = p.join(small_side(z), p["PULocationID"] == z["location_id"], "inner")
    out = j.select(
        "location_id",
        "borough",
        "zone_name",
        "service_zone",
        F.col("n").cast("long").alias("total_trips"),
        total("revenue").alias("total_revenue"),
        mean("revenue").alias("avg_revenue_per_trip"),
        total("fare").alias("total_fare"),
        total("tip").alias("total_tip"),
        mean("distance").alias("avg_distance_miles"),
        mean("duration").alias("avg_duration_min"),
        fleet_trips("yellow").alias("yellow_trips"),
        fleet_trips("green").alias("green_trips"),
        fleet_revenue("yellow").alias("yellow_revenue"),
        fleet_revenue("green").alias("green_revenue"),
    )
    return out.orderBy(F.desc("total_revenue"), "location_id")


def agg_heatmap_hour_day(wh: Warehouse) -> DataFrame:
    """Trips, revenue, distance and duration per pickup hour and weekday (at most 168 rows)."""
    d = _by_date(wh, ["pickup_hour"], measures=["revenue", "distance", "duration"])
    r = rollup(d, ["pickup_hour", "_dow", "day_name", "is_weekend"])
    out = r.select(
        "pickup_hour",
        F.col("_dow").alias("day_of_week"),
        "day_name",
        "is_weekend",
        F.col("n").cast("long").alias("total_trips"),
        total("revenue").alias("total_revenue"),
        mean("revenue").alias("avg_revenue_per_trip"),
        mean("distance").alias("avg_distance_miles"),
        mean("duration").alias("avg_duration_min"),
        fleet_trips("yellow").alias("yellow_trips"),
        fleet_trips("green").alias("green_trips"),
    )
    return out.orderBy("day_of_week", "pickup_hour")


WEATHER_KEYS = ["date", "weather_category", "is_rainy", "is_snowy", "temp_mean_c", "precipitation", "weathercode"]


def agg_weather_vs_trips(wh: Warehouse) -> DataFrame:
    """Trip measures for every weather day, days without trips included.

    The fact is aggregated per date first and the weather rows are left-joined
    to those partials; grouping by all seven weather columns then merges two
    identical weather rows (counting each trip twice) and keeps differing ones apart.
    """
    p = partials(wh.sums(), ["trip_date"], measures=["revenue", "distance", "duration", "passengers", "tip"])
    w = wh.dim_weather
    j = w.join(p, w["date"] == p["trip_date"], "left")
    r = rollup(j.drop("trip_date"), WEATHER_KEYS)
    out = r.select(
        "date",
        "weather_category",
        "is_rainy",
        "is_snowy",
        "temp_mean_c",
        "precipitation",
        "weathercode",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("total_trips"),
        total("revenue").alias("total_revenue"),
        mean("revenue").alias("avg_revenue_per_trip"),
        mean("distance").alias("avg_distance_miles"),
        mean("duration").alias("avg_duration_min"),
        mean("passengers").alias("avg_passengers"),
        mean("tip").alias("avg_tip"),
        fleet_trips("yellow").alias("yellow_trips"),
        fleet_trips("green").alias("green_trips"),
    )
    return out.orderBy("date", "weather_category", "temp_mean_c", "precipitation", "weathercode")


DAY_TYPES = ("Holiday", "Weekend", "Weekday")


def day_type() -> F.Column:
    """'Holiday' wins over 'Weekend'; every other day is a 'Weekday'."""
    return F.when(F.col("is_holiday"), "Holiday").when(F.col("is_weekend"), "Weekend").otherwise("Weekday")


def agg_holiday_comparison(wh: Warehouse) -> DataFrame:
    """Holidays, weekends and weekdays: distinct days, trips per day, revenue per day, trip averages."""
    d = _by_date(wh).withColumn("day_type", day_type())
    r = rollup(d, ["day_type"], [F.count(F.lit(1)).alias("days")])
    out = r.select(
        "day_type",
        F.col("days").cast("long").alias("total_days"),
        F.col("n").cast("long").alias("total_trips"),
        _ratio("n", "days", 0).alias("avg_trips_per_day"),
        total("revenue").alias("total_revenue"),
        mean("revenue").alias("avg_revenue_per_trip"),
        _ratio("s_revenue", "days", 2, 100).alias("avg_daily_revenue"),
        mean("fare").alias("avg_fare"),
        mean("tip").alias("avg_tip"),
        mean("distance").alias("avg_distance_miles"),
        mean("duration").alias("avg_duration_min"),
        mean("passengers").alias("avg_passengers"),
        fleet_trips("yellow").alias("yellow_trips"),
        fleet_trips("green").alias("green_trips"),
        fleet_revenue("yellow").alias("yellow_revenue"),
        fleet_revenue("green").alias("green_revenue"),
    )
    rank = F.when(F.col("day_type") == "Holiday", 0).when(F.col("day_type") == "Weekend", 1).otherwise(2)
    return out.orderBy(rank)


def _ratio(num: str, den: str, places: int, den_units: int = 1) -> F.Column:
    return round_ratio(F.col(num), F.col(den) * F.lit(den_units), places)


def views(wh: Warehouse) -> dict[str, DataFrame]:
    """The five views by name."""
    return {
        "agg_revenue_daily": agg_revenue_daily(wh),
        "agg_revenue_by_zone": agg_revenue_by_zone(wh),
        "agg_heatmap_hour_day": agg_heatmap_hour_day(wh),
        "agg_weather_vs_trips": agg_weather_vs_trips(wh),
        "agg_holiday_comparison": agg_holiday_comparison(wh),
    }


def view_order(name: str) -> list:
    """The order a view is shown in, as sort expressions."""
    orders = {
        "agg_revenue_daily": ["trip_date"],
        "agg_revenue_by_zone": [F.desc("total_revenue"), "location_id"],
        "agg_heatmap_hour_day": ["day_of_week", "pickup_hour"],
        "agg_weather_vs_trips": ["date", "weather_category", "temp_mean_c"],
        "agg_holiday_comparison": [
            F.when(F.col("day_type") == "Holiday", 0).when(F.col("day_type") == "Weekend", 1).otherwise(2)
        ],
    }
    return orders[name]


def preview(view: DataFrame, name: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of a view in that view's own order."""
    return view.orderBy(*view_order(name)).limit(n)

