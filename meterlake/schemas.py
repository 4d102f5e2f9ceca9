"""Declared schemas of every table the jobs read or write.

Inputs are cast to these types at the boundary so that later steps never
depend on types inferred from a particular file.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FLEETS = ("yellow", "green")

# Column prefix of the meter start and stop times in each fleet's files.
TIME_PREFIX = {"yellow": "tpep", "green": "lpep"}

# Display names of the fleets.
FLEET_DISPLAY_NAME = {"yellow": "Yellow Cab", "green": "Green Cab"}


def time_prefix(fleet: str) -> str:
    """Prefix of the pickup and drop-off columns: yellow uses tpep, every other fleet lpep."""
    return TIME_PREFIX.get(fleet, "lpep")


def landed_trip_schema(fleet: str) -> StructType:
    """The ten trip columns kept from a fleet's monthly files, in landed order."""
    p = time_prefix(fleet)
    return StructType(
        [
            StructField(f"{p}_pickup_datetime", TimestampNTZType()),
            StructField(f"{p}_dropoff_datetime", TimestampNTZType()),
            StructField("PULocationID", IntegerType()),
            StructField("DOLocationID", IntegerType()),
            StructField("trip_distance", DoubleType()),
            StructField("fare_amount", DoubleType()),
            StructField("tip_amount", DoubleType()),
            StructField("total_amount", DoubleType()),
            StructField("payment_type", LongType()),
            StructField("passenger_count", DoubleType()),
        ]
    )


NORMALIZED_TRIPS = StructType(
    [
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("dropoff_datetime", TimestampNTZType()),
        StructField("PULocationID", IntegerType()),
        StructField("DOLocationID", IntegerType()),
        StructField("trip_distance", DoubleType()),
        StructField("fare_amount", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("payment_type", LongType()),
        StructField("passenger_count", IntegerType()),
        StructField("trip_date", DateType()),
        StructField("pickup_hour", IntegerType()),
        StructField("day_of_week", IntegerType()),
        StructField("duration_minutes", LongType()),
        StructField("taxi_type", StringType()),
    ]
)

CLEAN_TRIPS = StructType(
    [
        f if f.name != "payment_type" else StructField("payment_type", IntegerType())
        for f in NORMALIZED_TRIPS.fields
    ]
)

FACT_TRIPS = StructType(
    [
        StructField("trip_id", LongType()),
        StructField("trip_date", DateType()),
        StructField("pickup_hour", IntegerType()),
        StructField("day_of_week", IntegerType()),
        StructField("PULocationID", IntegerType()),
        StructField("DOLocationID", IntegerType()),
        StructField("taxi_type", StringType()),
        StructField("fare_amount", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("trip_distance", DoubleType()),
        StructField("duration_minutes", DoubleType()),
        StructField("payment_type", StringType()),
        StructField("passenger_count", IntegerType()),
    ]
)

# The daily object of a weather API response: parallel arrays, one entry per day.
WEATHER_DAILY = StructType(
    [
        StructField("time", ArrayType(StringType())),
        StructField("temperature_2m_mean", ArrayType(DoubleType())),
        StructField("temperature_2m_max", ArrayType(DoubleType())),
        StructField("temperature_2m_min", ArrayType(DoubleType())),
        StructField("precipitation_sum", ArrayType(DoubleType())),
        StructField("weathercode", ArrayType(IntegerType())),
    ]
)
WEATHER_BODY = StructType([StructField("daily", WEATHER_DAILY)])

RAW_WEATHER = StructType(
    [
        StructField("payload_id", LongType()),
        StructField("date", DateType()),
        StructField("temp_mean_c", DoubleType()),
        StructField("temp_max_c", DoubleType()),
        StructField("temp_min_c", DoubleType()),
        StructField("precipitation_mm", DoubleType()),
        StructField("weathercode", IntegerType()),
    ]
)

CLEAN_WEATHER = StructType(
    RAW_WEATHER.fields
    + [StructField("is_rainy", IntegerType()), StructField("is_snowy", IntegerType())]
)

# A holiday API response: an array of holiday objects.
HOLIDAY_BODY = ArrayType(
    StructType([StructField("date", StringType()), StructField("name", StringType())])
)

HOLIDAYS = StructType(
    [
        StructField("date", DateType()),
        StructField("name", StringType()),
        StructField("year", IntegerType()),
    ]
)

ZONE_LOOKUP = StructType(
    [
        StructField("location_id", IntegerType()),
        StructField("borough", StringType()),
        StructField("zone_name", StringType()),
        StructField("service_zone", StringType()),
    ]
)

ZONE_VERTICES = StructType(
    [
        StructField("location_id", IntegerType()),
        StructField("part", IntegerType()),
        StructField("ring", IntegerType()),
        StructField("seq", IntegerType()),
        StructField("lon", DoubleType()),
        StructField("lat", DoubleType()),
    ]
)

ZONE_COORDS = StructType(
    [
        StructField("location_id", IntegerType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
    ]
)

DIM_TIME = StructType(
    [
        StructField("date", DateType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
        StructField("day_of_week", IntegerType()),
        StructField("day_name", StringType()),
        StructField("is_weekend", BooleanType()),
        StructField("is_holiday", BooleanType()),
        StructField("hour", IntegerType()),
    ]
)

DIM_WEATHER = StructType(
    [
        StructField("date", DateType()),
        StructField("temp_mean_c", DoubleType()),
        StructField("precipitation", DoubleType()),
        StructField("weathercode", IntegerType()),
        StructField("is_rainy", BooleanType()),
        StructField("is_snowy", BooleanType()),
        StructField("weather_category", StringType()),
    ]
)

DIM_TAXI_TYPE = StructType(
    [
        StructField("taxi_type", StringType()),
        StructField("description", StringType()),
        StructField("coverage_area", StringType()),
    ]
)
