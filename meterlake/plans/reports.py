"""Report queries over the warehouse, each for a slice of fleets and pickup years.

Every report applies ``slice_trips`` first, so on a published fact partitioned
by fleet and year the slice prunes partitions before any row is read. Reports
then reduce the fact to partials per small key (date, zone, hour), join the
broadcast dimension to the partials, and roll up. Sorts happen only on final,
small results; top-k reports keep their limit because the limit is the report.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from meterlake.functions import CENT, DISTANCE_UNITS, day_name, day_of_week_sunday0, to_units, year_month_label
from meterlake.operators.joins import with_coords
from meterlake.operators.joins import small_side
from meterlake.operators.warehouse import Warehouse
from meterlake.plans.measures import fleet_trips, mean, partials
from meterlake.schemas import FLEET_DISPLAY_NAME, FLEETS
from meterlake.sources.landing import source_year_month


def chosen_fleets(fleets: Iterable[str] | None) -> list[str]:
    """The fleet list of a slice; empty means every fleet."""
    fl = list(fleets or [])
    return fl or list(FLEETS)


def display_name(col: str = "taxi_type") -> Column:
    expr = None
    for code, label in FLEET_DISPLAY_NAME.items():
        cond = F.col(col) == F.lit(code)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def _dollars(c: Column) -> Column:
    return c.cast("double") / F.lit(float(CENT))


def _calendar(wh: Warehouse) -> DataFrame:
    return small_side(wh.dim_time.select(F.col("date").alias("_d"), "year", "month", "is_holiday"))


def _daily(trips: DataFrame, wh: Warehouse, measures: Sequence[str] = (), keys: Sequence[str] = (), fleets=()) -> DataFrame:
    """Partials per trip date (and ``keys``) joined inner with the calendar."""
    p = partials(trips, ["trip_date", *keys], measures, fleets)
    cal = _calendar(wh)
    return p.join(cal, p["trip_date"] == cal["_d"], "inner").drop("_d")


# ---------------------------------------------------------------- overview


def kpi_summary(wh: Warehouse, fleets=None, years=None) -> DataFrame:
    """One row: trips, revenue, tips and revenue per trip of the slice; all 0 when it is empty.

    Revenue and tips are sums of each day's exact per-fleet sums, a fleet
    missing on a day counting 0.
    """
    d = _daily(wh.sums(fleets, years), wh, ["revenue", "tip"])
    g = d.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_trips"),
        _dollars(F.coalesce(F.sum("s_revenue"), F.lit(0))).alias("total_revenue"),
        _dollars(F.coalesce(F.sum("s_tip"), F.lit(0))).alias("total_tips"),
    )
    rpt = F.when(F.col("total_trips") > 0, F.col("total_revenue") / F.col("total_trips")).otherwise(F.lit(0.0))
    return g.select("total_trips", "total_revenue", "total_tips", rpt.alias("revenue_per_trip"))


def fleet_table(spark: SparkSession, fleets=None) -> DataFrame:
    """One row per chosen fleet (a parameter table of at most a few rows)."""
    schema = StructType([StructField("taxi_type", StringType()), StructField("_pos", IntegerType())])
    return spark.createDataFrame([(f, i) for i, f in enumerate(chosen_fleets(fleets))], schema)


def market_share(spark: SparkSession, wh: Warehouse, fleets=None, years=None) -> DataFrame:
    """Trips, revenue and revenue share of each chosen fleet; a fleet without trips has 0 and NULL."""
    d = _daily(wh.sums(fleets, years), wh, ["revenue"], ["taxi_type"])
    per_fleet = d.groupBy("taxi_type").agg(F.sum("n").alias("n"), F.sum("s_revenue").alias("rev"))
    ft = fleet_table(spark, fleets)
    j = ft.join(per_fleet, "taxi_type", "left")
    revenue = _dollars(F.col("rev"))
    total = F.sum(revenue).over(Window.partitionBy())
    share = F.when(revenue.isNotNull() & (total != 0), revenue / total)
    out = j.select(
        "taxi_type",
        display_name().alias("display_name"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("trips"),
        revenue.alias("revenue"),
        share.alias("revenue_share"),
        "_pos",
    )
    return out.orderBy("_pos").drop("_pos")


def monthly_revenue(wh: Warehouse, fleets=None, years=None) -> DataFrame:
    """Revenue of the chosen fleets per year and month that has any trip day; missing fleets add 0."""
    fl = chosen_fleets(fleets)
    d = _daily(wh.sums(None, years), wh, ["revenue"], ["taxi_type"])
    chosen = F.when(F.col("taxi_type").isin(fl), F.col("s_revenue"))
    g = d.groupBy("year", "month").agg(F.coalesce(F.sum(chosen), F.lit(0)).alias("rev"))
    return g.select(
        "year", "month", year_month_label(F.col("year"), F.col("month")).alias("period"), _dollars(F.col("rev")).alias("revenue")
    ).orderBy("year", "month")


def monthly_trips(wh: Warehouse, fleets=None, years=None) -> DataFrame:
    """Trips per year and month of the slice, in total and per fleet."""
    d = _daily(wh.sums(fleets, years), wh, ["revenue"], fleets=FLEETS)
    g = d.groupBy("year", "month").agg(*[F.sum(c).alias(c) for c in ["n"] + [f"n_{fl}" for fl in FLEETS]])
    return g.select(
        "year",
        "month",
        year_month_label(F.col("year"), F.col("month")).alias("period"),
        F.col("n").cast("long").alias("total_trips"),
        *[fleet_trips(fl).alias(f"{fl}_trips") for fl in FLEETS],
    ).orderBy("year", "month")


# ---------------------------------------------------------------- regions


def _zone_partials(trips: DataFrame, wh: Warehouse, zone_cols: Sequence[str]) -> DataFrame:
    p = partials(trips, ["PULocationID"], ["revenue"], fleets=())
    z = small_side(wh.dim_location.select(F.col("location_id").alias("_loc"), *zone_cols))
    return p.join(z, p["PULocationID"] == z["_loc"], "inner").drop("_loc")


def borough_revenue(wh: Warehouse, fleets=None, years=None) -> DataFrame:
    """Unrounded revenue per pickup borough, highest first; a NULL borough is its own row."""
    j = _zone_partials(wh.sums(fleets, years), wh, ["borough"])
    g = j.groupBy("borough").agg(_dollars(F.sum("s_revenue")).alias("total_revenue"))
    return g.orderBy(F.desc("total_revenue"), F.asc_nulls_first("borough"))


def pickup_density(wh: Warehouse, coords: DataFrame, fleets=None, years=None) -> DataFrame:
    """Trips per pickup zone placed at its centroid; names from the zone dimension when known."""
    zones = partials(wh.sums(fleets, years), ["PULocationID"], (), fleets=())
    counts = zones.select(F.col("PULocationID").alias("location_id"), F.col("n").cast("long").alias("total_trips"))
    placed = with_coords(counts, coords)
    names = small_side(wh.dim_location.select(F.col("location_id").alias("_loc"), "zone_name", "borough"))
    j = placed.join(names, placed["location_id"] == names["_loc"], "left").drop("_loc")
    return j.select("location_id", "total_trips", "lat", "lon", "zone_name", "borough")


def fleet_comparison(wh: Warehouse, fleets=None, years=None) -> DataFrame:
    """Exact average revenue and distance per trip for each fleet with trips, rounded to cents."""
    g = partials(wh.sums(fleets, years), ["taxi_type"], ["revenue", "distance"], fleets=())
    return g.select(
        "taxi_type",
        display_name().alias("display_name"),
        mean("revenue").alias("avg_revenue_per_trip"),
        mean("distance").alias("avg_distance"),
    ).orderBy("taxi_type")


def top_zones_by_revenue(wh: Warehouse, fleets=None, years=None, k: int = 10) -> DataFrame:
    """The ``k`` (zone name, borough) groups with the highest revenue; ids sharing a name merge."""
    j = _zone_partials(wh.sums(fleets, years), wh, ["zone_name", "borough"])
    g = j.groupBy("zone_name", "borough").agg(
        _dollars(F.sum("s_revenue")).alias("total_revenue"), F.sum("n").cast("long").alias("total_trips")
    )
    return g.orderBy(F.desc("total_revenue"), F.asc_nulls_first("zone_name"), F.asc_nulls_first("borough")).limit(k)


def top_zones_by_demand(wh: Warehouse, k: int = 5) -> DataFrame:
    """The ``k`` busiest (zone name, borough) groups over all trips, with revenue mean and spread."""
    z = small_side(wh.dim_location.select(F.col("location_id").alias("_loc"), "zone_name", "borough"))
    f = wh.fact_trips
    j = f.join(z, f["PULocationID"] == z["_loc"], "inner")
    g = j.groupBy("zone_name", "borough").agg(
        F.count(F.lit(1)).cast("long").alias("total_trips"),
        F.avg("total_amount").alias("avg_revenue_per_trip"),
        F.stddev_samp("total_amount").alias("std_revenue_per_trip"),
    )
    return g.orderBy(F.desc("total_trips"), F.asc_nulls_first("zone_name"), F.asc_nulls_first("borough")).limit(k)


def zone_trip_profile(wh: Warehouse, coords: DataFrame, fleets=None, years=None, max_minutes: int = 120) -> DataFrame:
    """Mean distance and duration per fleet and pickup zone over ordinary trips, with name and centroid.

    Ordinary: distance above 0 and 1 to ``max_minutes`` minutes.
    """
    s = wh.slice(fleets, years).filter(
        (F.col("trip_distance") > 0) & F.col("duration_minutes").between(1, max_minutes)
    )
    p = s.groupBy("taxi_type", "PULocationID").agg(
        F.count("trip_distance").alias("n_dist"),
        F.sum(to_units(F.col("trip_distance"), DISTANCE_UNITS)).alias("s_dist"),
        F.count("duration_minutes").alias("n_dur"),
        F.sum(F.col("duration_minutes").cast("long")).alias("s_dur"),
    )
    z = small_side(wh.dim_location.select(F.col("location_id").alias("location_id"), "zone_name", "borough"))
    j = p.join(z, p["PULocationID"] == z["location_id"], "inner")
    j = with_coords(j, coords)
    return j.select(
        "taxi_type",
        "location_id",
        "zone_name",
        "borough",
        (F.col("s_dist").cast("double") / (F.col("n_dist") * F.lit(float(DISTANCE_UNITS)))).alias("avg_distance"),
        (F.col("s_dur").cast("double") / F.col("n_dur")).alias("avg_duration"),
        "lat",
        "lon",
    )


# ---------------------------------------------------------------- time and weather


def hour_day_counts(wh: Warehouse, fleets=None, years=None) -> DataFrame:
    """Trips per weekday (Sunday 0) and pickup hour; empty combinations are absent."""
    hours = partials(wh.sums(fleets, years), ["trip_date", "pickup_hour"], (), fleets=())
    return (
        hours.groupBy(day_of_week_sunday0(F.col("trip_date")).alias("day_of_week"), "pickup_hour")
        .agg(F.sum("n").cast("long").alias("total_trips"))
        .orderBy("day_of_week", "pickup_hour")
    )


# Weekday numbers (Sunday 0) in display order, Monday first.
WEEK_ORDER = (1, 2, 3, 4, 5, 6, 0)


def hour_day_pivot(spark: SparkSession, wh: Warehouse, fleets=None, years=None) -> DataFrame:
    """Seven rows, Monday first, with one trip-count column per hour; empty cells are NULL."""
    counts = hour_day_counts(wh, fleets, years)
    piv = counts.groupBy("day_of_week").pivot("pickup_hour", list(range(24))).agg(F.first("total_trips"))
    days = spark.createDataFrame(
        [(d, i) for i, d in enumerate(WEEK_ORDER)],
        StructType([StructField("day_of_week", IntegerType()), StructField("_pos", IntegerType())]),
    )
    # Any fixed date with a known weekday gives the name: 2025-01-05 was a Sunday.
    name = day_name(F.date_add(F.lit("2025-01-05").cast("date"), F.col("day_of_week")))
    j = days.join(piv, "day_of_week", "left")
    hours = [F.col(f"`{h}`").cast("long").alias(f"hour_{h}") for h in range(24)]
    return j.select("day_of_week", name.alias("day_name"), *hours, "_pos").orderBy("_pos").drop("_pos")


def temperature_demand(wh: Warehouse, fleets=None, years=None) -> DataFrame:
    """Trips per (mean temperature, weather category); a date with two weather rows counts twice."""
    p = partials(wh.sums(fleets, years), ["trip_date"], (), fleets=())
    w = small_side(wh.dim_weather.select(F.col("date").alias("_d"), "temp_mean_c", "weather_category"))
    j = p.join(w, p["trip_date"] == w["_d"], "inner")
    return j.groupBy("temp_mean_c", "weather_category").agg(F.sum("n").cast("long").alias("total_trips"))


def holiday_volume(wh: Warehouse, fleets=None, years=None) -> DataFrame:
    """Total trips on holidays and on all other days (weekends count as ordinary)."""
    d = _daily(wh.sums(fleets, years), wh)
    return d.groupBy("is_holiday").agg(F.sum("n").cast("long").alias("total_trips")).orderBy(F.desc("is_holiday"))


# ---------------------------------------------------------------- statistics


def describe_measure(df: DataFrame, col: str) -> DataFrame:
    """Rows, mean, sample standard deviation, minimum and maximum of one column; NULLs skipped."""
    c = F.col(col)
    return df.agg(
        F.count(c).cast("long").alias("rows"),
        F.avg(c).cast("double").alias("mean"),
        F.stddev_samp(c).cast("double").alias("std"),
        F.min(c).cast("double").alias("min"),
        F.max(c).cast("double").alias("max"),
    )


def fare_stats(wh: Warehouse) -> DataFrame:
    """Mean, sample deviation, min and max of revenue over all positive-revenue trips."""
    pos = wh.fact_trips.filter(F.col("total_amount") > 0)
    return pos.agg(
        F.avg("total_amount").alias("mean_fare"),
        F.stddev_samp("total_amount").alias("std_fare"),
        F.min("total_amount").alias("min_fare"),
        F.max("total_amount").alias("max_fare"),
    )


# ---------------------------------------------------------------- flows and key sizes


def zone_flows(wh: Warehouse, fleets=None, years=None) -> DataFrame:
    """Trips and revenue from each pickup zone to each drop-off zone, and the share of the pickup zone's trips.

    The fact is reduced to at most one row per pair of zones before anything is joined.
    """
    pairs = wh.slice(fleets, years).groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("duration_minutes").alias("avg_duration"),
    )
    from_zone = F.sum("total_trips").over(Window.partitionBy("PULocationID"))
    out = pairs.withColumn("pickup_share", F.col("total_trips") / from_zone)
    for key, end in (("PULocationID", "pickup"), ("DOLocationID", "dropoff")):
        z = wh.dim_location.select(
            F.col("location_id").alias(f"_{end}"), F.col("zone_name").alias(f"{end}_zone"), F.col("borough").alias(f"{end}_borough")
        )
        out = out.join(small_side(z), F.col(key) == F.col(f"_{end}"), "left")
    names = ["pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough"]
    return out.select("PULocationID", "DOLocationID", *names, "total_trips", "total_revenue", "avg_distance", "avg_duration", "pickup_share")


def fleet_month_skew(raw_by_fleet: dict[str, DataFrame]) -> DataFrame:
    """Raw rows per fleet, source month and pickup zone, with their share of all rows and of the month's.

    Shows before a run which keys hold most rows. Files that name no month count under NULL.
    """
    parts = []
    for fleet, raw in raw_by_fleet.items():
        year, month = source_year_month(F.col("source_file"))
        keyed = raw.select(F.lit(fleet).alias("taxi_type"), year.alias("year"), month.alias("month"), F.col("PULocationID").cast("int"))
        parts.append(keyed.groupBy("taxi_type", "year", "month", "PULocationID").agg(F.count(F.lit(1)).alias("row_count")))
    counts = reduce(DataFrame.unionByName, parts)
    # At most one row per fleet, month and zone is left here.
    total = F.sum("row_count").over(Window.partitionBy(F.lit(0)))
    partition = F.sum("row_count").over(Window.partitionBy("taxi_type", "year", "month"))
    out = counts.withColumns({"partition_rows": partition, "_all": total})
    return out.select(
        "taxi_type",
        "year",
        "month",
        "PULocationID",
        "row_count",
        (F.col("row_count") / F.col("_all")).alias("share"),
        "partition_rows",
        (F.col("row_count") / F.col("partition_rows")).alias("partition_share"),
    ).orderBy(F.desc("row_count"))


def zone_hour_balance(clean: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Pickups and drop-offs per zone, date and hour, their difference, and its running sum over the day."""
    ends = F.array(
        F.struct(F.col("PULocationID").alias("location_id"), F.col("pickup_datetime").alias("at"), F.lit(1).alias("pickup")),
        F.struct(F.col("DOLocationID").alias("location_id"), F.col("dropoff_datetime").alias("at"), F.lit(0).alias("pickup")),
    )
    keys = ["location_id", F.to_date("at").alias("date"), F.hour("at").alias("hour")]
    counts = clean.select(F.inline(ends)).groupBy(*keys).agg(F.sum("pickup").alias("pickups"), F.sum(1 - F.col("pickup")).alias("dropoffs"))
    net = counts.withColumn("net", F.col("dropoffs") - F.col("pickups"))
    # A zone's day has at most 24 rows.
    day = Window.partitionBy("location_id", "date").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    names = small_side(dim_location.select("location_id", "zone_name", "borough"))
    out = net.withColumn("day_balance", F.sum("net").over(day)).join(names, "location_id", "left")
    return out.select("location_id", "date", "hour", "zone_name", "borough", "pickups", "dropoffs", "net", "day_balance")
