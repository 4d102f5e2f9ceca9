"""Batch scoring with the winning fare model: standard trips and per-zone price maps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

SCENARIO_SCHEMA = StructType(
    [
        StructField("scenario", StringType()),
        StructField("trip_distance", DoubleType()),
        StructField("duration_minutes", DoubleType()),
        StructField("temp_mean_c", DoubleType()),
        StructField("is_rainy", IntegerType()),
        StructField("is_snowy", IntegerType()),
        StructField("is_holiday", IntegerType()),
        StructField("is_weekend", IntegerType()),
    ]
)

# Five standard trips of 5 miles and 20 minutes: name, temperature (C), rainy, snowy, holiday, weekend.
STANDARD_SCENARIOS = [
    ("weekday_clear", 25.0, 0, 0, 0, 0),
    ("weekday_rain", 20.0, 1, 0, 0, 0),
    ("weekday_snow", -2.0, 0, 1, 0, 0),
    ("holiday", 25.0, 0, 0, 1, 0),
    ("weekend", 25.0, 0, 0, 0, 1),
]


def standard_scenarios(spark: SparkSession, miles: float = 5.0, minutes: float = 20.0) -> DataFrame:
    rows = [(n, miles, minutes, t, r, s, h, w) for n, t, r, s, h, w in STANDARD_SCENARIOS]
    return spark.createDataFrame(rows, SCENARIO_SCHEMA)


def score_scenarios(model: PipelineModel, scenarios: DataFrame) -> DataFrame:
    """The model's predicted price for each scenario row."""
    out = model.transform(scenarios)
    return out.select(*SCENARIO_SCHEMA.fieldNames(), F.col("prediction").alias("predicted_price"))


@dataclass(frozen=True)
class Scenario:
    day_type: str
    condition: str
    temp_mean_c: float

    @property
    def flags(self) -> tuple[int, int, int, int]:
        """(is_rainy, is_snowy, is_holiday, is_weekend)."""
        return (
            int(self.condition == "rain"),
            int(self.condition == "snow"),
            int(self.day_type == "holiday"),
            int(self.day_type == "weekend"),
        )


DAY_TYPES = ("weekday", "weekend", "holiday")
CONDITIONS = ("clear", "rain", "snow")


def scenario_grid(
    day_types: Sequence[str] = ("weekday",), conditions: Sequence[str] = ("clear",), temps: Sequence[float] = (18.0,)
) -> list[Scenario]:
    """Every combination of day type, weather condition and temperature (the full grid is 459)."""
    return [Scenario(d, c, float(t)) for d in day_types for c in conditions for t in temps]


def full_scenario_grid() -> list[Scenario]:
    return scenario_grid(DAY_TYPES, CONDITIONS, range(-10, 41))


def zone_prices(model: PipelineModel, profile: DataFrame, scenarios: Sequence[Scenario]) -> DataFrame:
    """Predicted price of each profiled zone's typical trip under each scenario.

    Scenarios are parameters, so they enter as a literal array exploded on each
    profile row (a generator, not a join); the model then scores the expanded
    rows in one pass.
    """
    arr = F.array(
        *[
            F.struct(
                F.lit(s.day_type).alias("day_type"),
                F.lit(s.condition).alias("condition"),
                F.lit(s.temp_mean_c).cast("double").alias("temp_mean_c"),
                F.lit(s.flags[0]).alias("is_rainy"),
                F.lit(s.flags[1]).alias("is_snowy"),
                F.lit(s.flags[2]).alias("is_holiday"),
                F.lit(s.flags[3]).alias("is_weekend"),
            )
            for s in scenarios
        ]
    )
    expanded = profile.select(
        "taxi_type",
        "location_id",
        "zone_name",
        "borough",
        "lat",
        "lon",
        F.col("avg_distance").cast("double").alias("trip_distance"),
        F.col("avg_duration").cast("double").alias("duration_minutes"),
        F.inline(arr),
    )
    scored = model.transform(expanded)
    return scored.select(
        "taxi_type",
        "location_id",
        "day_type",
        "condition",
        "temp_mean_c",
        "zone_name",
        "borough",
        "lat",
        "lon",
        F.col("trip_distance").alias("avg_distance"),
        F.col("duration_minutes").alias("avg_duration"),
        F.col("prediction").alias("predicted_price"),
    )


SCENARIO_KEY = ["day_type", "condition", "temp_mean_c"]


def with_scaled_price(prices: DataFrame) -> DataFrame:
    """Add ``price_scaled``: prices scaled to [0, 1) within each scenario across all fleets: (p - lo) / (hi - lo + 1e-9).

    lo and hi are an aggregate per scenario joined back by broadcast (one row per scenario).
    """
    bounds = prices.groupBy(*SCENARIO_KEY).agg(F.min("predicted_price").alias("_lo"), F.max("predicted_price").alias("_hi"))
    j = prices.join(F.broadcast(bounds), SCENARIO_KEY)
    scaled = (F.col("predicted_price") - F.col("_lo")) / (F.col("_hi") - F.col("_lo") + F.lit(1e-9))
    return j.select(*prices.columns, scaled.alias("price_scaled"))


def scaled_zone_prices(prices: DataFrame) -> DataFrame:
    """Zone, scenario, price and scaled price only; see ``with_scaled_price``."""
    return with_scaled_price(prices).select("taxi_type", "location_id", *SCENARIO_KEY, "predicted_price", "price_scaled")


def price_summary(prices: DataFrame) -> DataFrame:
    """Per scenario: zones, cheapest, plain mean and dearest predicted price."""
    return prices.groupBy(*SCENARIO_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("zones"),
        F.min("predicted_price").alias("cheapest"),
        F.avg("predicted_price").alias("mean_price"),
        F.max("predicted_price").alias("dearest"),
    )
