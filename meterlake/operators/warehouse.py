"""Star-schema modelling: weather cleaning, the four dimensions and the trip fact.

Dimensions are small by construction (zones, dates of the cleaning period,
weather days, fleets) and are broadcast into every join with the fact. The
fact is the union of the clean fleets; dense trip ids come from per-partition
row counts, so numbering needs no shuffle and no single-task window over the
fact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions import day_name, day_of_week_sunday0
from meterlake.operators.cleaning import slice_trips, union_all
from meterlake.operators.joins import small_side
from meterlake.rules import CLOUD_CODES, DEFAULT_RULES, SNOW_CODES, Rules
from meterlake.schemas import DIM_TAXI_TYPE, FACT_TRIPS, ZONE_LOOKUP

# Text that marks a missing value in the zone lookup file.
LOOKUP_NULL = "N/A"

# The fleet dimension: code, display name and coverage area.
FLEET_ROWS = [
    ("yellow", "Yellow Cab", "Manhattan & all boroughs"),
    ("green", "Green Cab", "Outer boroughs & upper Manhattan"),
]

# Above this many input partitions the offset table of trip ids is not broadcast.
MAX_BROADCAST_OFFSETS = 4_000_000


# ---------------------------------------------------------------- weather


def clean_weather(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fill gaps and add flags: NULL precipitation is 0, NULL mean temperature the exact median.

    The median is over all non-NULL means of the raw rows (repeated dates
    count each time); it is a scalar subquery, computed once and used as a
    constant, so no join is involved.
    """
    med = raw.agg(F.median("temp_mean_c")).scalar()
    precip = F.coalesce(F.col("precipitation_mm"), F.lit(0.0))
    return raw.select(
        "payload_id",
        "date",
        F.coalesce(F.col("temp_mean_c"), med).alias("temp_mean_c"),
        "temp_max_c",
        "temp_min_c",
        precip.alias("precipitation_mm"),
        "weathercode",
        (precip > F.lit(rules.rain_mm)).cast("int").alias("is_rainy"),
        F.coalesce(F.col("weathercode").isin(list(SNOW_CODES)), F.lit(False)).cast("int").alias("is_snowy"),
    )


def weather_category() -> F.Column:
    """'Snowy', 'Rainy', 'Cloudy' or 'Clear'; the first match wins and a NULL code is 'Clear'."""
    return (
        F.when(F.col("is_snowy") == 1, "Snowy")
        .when(F.col("is_rainy") == 1, "Rainy")
        .when(F.col("weathercode").isin(list(CLOUD_CODES)), "Cloudy")
        .otherwise("Clear")
    )


def dim_weather(clean: DataFrame) -> DataFrame:
    """One row per clean weather row with boolean flags and a category; a re-fetched date keeps both."""
    return clean.select(
        "date",
        "temp_mean_c",
        F.col("precipitation_mm").alias("precipitation"),
        "weathercode",
        (F.col("is_rainy") == 1).alias("is_rainy"),
        (F.col("is_snowy") == 1).alias("is_snowy"),
        weather_category().alias("weather_category"),
    )


# ---------------------------------------------------------------- zones


def dim_location(spark: SparkSession, lookup: DataFrame | None = None, max_id: int = 263) -> DataFrame:
    """The zone dimension from a lookup whose four columns are taken by position.

    The exact text 'N/A' is a missing value; all other text is kept as is.
    Only when no lookup is given: ids 1..``max_id`` named 'Zone <id>' with
    borough and service zone 'Unknown'.
    """
    if lookup is None:
        ids = spark.range(1, max_id + 1)
        return ids.select(
            F.col("id").cast("int").alias("location_id"),
            F.lit("Unknown").alias("borough"),
            F.concat(F.lit("Zone "), F.col("id").cast("string")).alias("zone_name"),
            F.lit("Unknown").alias("service_zone"),
        )
    src = lookup.columns[:4]
    out = []
    for field, name in zip(ZONE_LOOKUP.fields, src):
        c = F.col(f"`{name}`")
        if field.name != "location_id":
            c = F.when(c.cast("string") == F.lit(LOOKUP_NULL), F.lit(None)).otherwise(c.cast("string"))
        out.append(c.cast(field.dataType).alias(field.name))
    return lookup.select(*out)


# ---------------------------------------------------------------- calendar


def trip_dates(clean: DataFrame) -> DataFrame:
    """Distinct trip dates of the clean trips (a UNION of the fleets' dates)."""
    return clean.select(F.col("trip_date").alias("date")).distinct()


def dim_time(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Calendar rows for the given dates; ``is_holiday`` when the date is in any holiday row.

    Holidays are reduced to distinct dates first, so a date listed twice adds no
    rows (a semi-join written as a left join to a small, broadcast key set).
    """
    hdays = holidays.select(F.col("date").alias("_hday")).where(F.col("_hday").isNotNull()).distinct()
    joined = dates.join(small_side(hdays), dates["date"] == hdays["_hday"], "left")
    dow = day_of_week_sunday0(F.col("date"))
    return joined.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        dow.alias("day_of_week"),
        day_name(F.col("date")).alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
        F.col("_hday").isNotNull().alias("is_holiday"),
        F.lit(None).cast("int").alias("hour"),
    )


def dim_taxi_type(spark: SparkSession) -> DataFrame:
    """The two fleets with description and coverage area."""
    return spark.createDataFrame(FLEET_ROWS, DIM_TAXI_TYPE)


# ---------------------------------------------------------------- fact


def assign_trip_id(df: DataFrame, col: str = "trip_id") -> DataFrame:
    """Add dense ids 1..N in no fixed order, without a shuffle of the rows.

    Each row's position inside its partition comes from
    ``monotonically_increasing_id`` (partition index in the upper bits). A small
    aggregate counts rows per partition, a running sum over that table gives
    each partition's offset, and the offsets (one row per partition) are
    broadcast back. ``df`` must recompute to the same partitions in the same
    order, as a scan of written files or a narrow transformation of one does;
    the warehouse job therefore numbers the clean tables as read back from
    storage.
    """
    mask = (1 << 33) - 1
    tagged = df.withColumn("_mid", F.monotonically_increasing_id())
    pid = F.shiftrightunsigned(F.col("_mid"), 33)
    counts = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    if df.rdd.getNumPartitions() <= MAX_BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)
    joined = tagged.join(offsets, pid == offsets["_pid"], "inner")
    trip_id = (F.col("_off") + F.col("_mid").bitwiseAND(F.lit(mask)) + F.lit(1)).cast("long")
    return joined.select(trip_id.alias(col), *[F.col(f"`{c}`") for c in df.columns])


def fact_columns(with_id: bool = True) -> list:
    out = []
    for f in FACT_TRIPS.fields:
        if f.name == "trip_id":
            if with_id:
                out.append(F.col("trip_id"))
            continue
        if f.name in ("duration_minutes", "passenger_count"):
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "payment_type":
            out.append(F.col("payment_type").cast("int").cast("string").alias("payment_type"))
        else:
            out.append(F.col(f.name))
    return out


def fact_trips(*clean: DataFrame, with_id: bool = True) -> DataFrame:
    """UNION ALL of the clean fleets as the 14 fact columns; times dropped, payment as text."""
    union = union_all(clean)
    if union is None:
        raise ValueError("fact_trips needs at least one clean table")
    if not with_id:
        return union.select(*fact_columns(with_id=False))
    return assign_trip_id(union).select(*fact_columns())


@dataclass
class Warehouse:
    """The five warehouse tables.

    ``fact_layout`` is the fact as stored, with its ``trip_year`` partition
    column; slices filter it so that fleet and year predicates prune
    partitions. ``fact_trips`` is the fact with its 14 columns. ``cube``, if
    published, holds the fact's sums per fleet, date, hour and pickup zone.
    """

    fact_trips: DataFrame
    dim_location: DataFrame
    dim_time: DataFrame
    dim_weather: DataFrame
    dim_taxi_type: DataFrame
    fact_layout: DataFrame | None = None
    cube: DataFrame | None = None

    def slice(self, fleets=None, years=None) -> DataFrame:
        """The fact rows of the chosen fleets and pickup years (see ``slice_trips``)."""
        base = self.fact_layout if self.fact_layout is not None else self.fact_trips
        return slice_trips(base, fleets, years)

    def sums(self, fleets=None, years=None) -> DataFrame:
        """The slice for reports that only add up trips: rows of the cube, or the trips where there is none."""
        return self.slice(fleets, years) if self.cube is None else slice_trips(self.cube, fleets, years)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "fact_trips": self.fact_trips,
            "dim_location": self.dim_location,
            "dim_time": self.dim_time,
            "dim_weather": self.dim_weather,
            "dim_taxi_type": self.dim_taxi_type,
        }

    @property
    def fact(self) -> DataFrame:
        return self.fact_trips


def latest_weather(clean: DataFrame, payloads: DataFrame) -> DataFrame:
    """One clean weather row per date: that of the payload fetched last, of equal ones that with the highest id."""
    fetched = payloads.select(F.col("payload_id").cast("long").alias("payload_id"), "fetched_at")
    newest = Window.partitionBy("date").orderBy(F.desc("fetched_at"), F.desc("payload_id"))
    ranked = clean.join(small_side(fetched), "payload_id").withColumn("_rank", F.row_number().over(newest))
    return ranked.where("_rank = 1").drop("_rank", "fetched_at")
