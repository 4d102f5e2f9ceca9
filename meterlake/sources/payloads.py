"""Weather and holiday API payloads, flattened with Spark's JSON functions.

The payloads arrive as JSON text in a table (one response per row). Parsing is
``from_json`` with a declared schema, and flattening is a generator
(``inline`` over zipped arrays, ``explode`` over an array of objects), so it runs
on the executors however many responses there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.schemas import HOLIDAY_BODY, WEATHER_BODY


def parse_weather(payloads: DataFrame) -> DataFrame:
    """One row per payload and day of the ``daily`` arrays; JSON null gives NULL.

    Nothing is merged or dropped: a date in two payloads gives two rows and a
    missing day stays missing.
    """
    daily = F.from_json(F.col("body"), WEATHER_BODY)["daily"]
    zipped = F.arrays_zip(
        daily["time"].alias("time"),
        daily["temperature_2m_mean"].alias("temp_mean_c"),
        daily["temperature_2m_max"].alias("temp_max_c"),
        daily["temperature_2m_min"].alias("temp_min_c"),
        daily["precipitation_sum"].alias("precipitation_mm"),
        daily["weathercode"].alias("weathercode"),
    )
    flat = payloads.select(F.col("payload_id").cast("long").alias("payload_id"), F.inline(zipped))
    return flat.select(
        "payload_id",
        F.to_date("time").alias("date"),
        F.col("temp_mean_c").cast("double"),
        F.col("temp_max_c").cast("double"),
        F.col("temp_min_c").cast("double"),
        F.col("precipitation_mm").cast("double"),
        F.col("weathercode").cast("int"),
    )


def parse_holidays(payloads: DataFrame) -> DataFrame:
    """One row per holiday object: its date, its name exactly as given, and the requested year.

    Repeated objects and dates with two names stay separate rows.
    """
    items = payloads.select(
        F.col("request_year").cast("int").alias("year"),
        F.explode(F.from_json(F.col("body"), HOLIDAY_BODY)).alias("h"),
    )
    return items.select(F.to_date(F.col("h.date")).alias("date"), F.col("h.name").alias("name"), "year")


def clean_holidays(raw: DataFrame) -> DataFrame:
    """Cleaning only parses the date; every row is kept."""
    return raw.select(F.to_date("date").alias("date"), "name", F.col("year").cast("int"))
