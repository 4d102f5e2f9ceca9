"""Cleaning thresholds.

One frozen dataclass holds every threshold; the defaults are the values the
cleaning job has always used. The ordered rule list built from it drives the
cleaning itself, the per-step funnel and the cleaning totals, so the three can
never disagree.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    fare_min: float = 3.0
    fare_max: float = 500.0
    duration_min: int = 1
    duration_max: int = 480
    location_min: int = 1
    location_max: int = 263
    passengers_max: int = 6
    distance_max: float = 100.0
    period_start: dt.date = dt.date(2025, 1, 1)
    period_end: dt.date = dt.date(2026, 1, 1)
    # Rain flag: precipitation strictly above this many millimetres.
    rain_mm: float = 1.0

    @property
    def start_ts(self) -> dt.datetime:
        return dt.datetime.combine(self.period_start, dt.time())

    @property
    def end_ts(self) -> dt.datetime:
        return dt.datetime.combine(self.period_end, dt.time())


DEFAULT_RULES = Rules()

# Names of the ten cleaning steps, in the order they are applied.
STEP_NAMES = (
    "dropoff_after_pickup",
    "pickup_in_period",
    "fare_min",
    "fare_max",
    "total_positive",
    "distance_positive",
    "distance_max",
    "zones_in_range",
    "passengers_in_range",
    "duration_in_range",
)

# Step number of the passenger rule, the only one that reads an imputed value.
PASSENGER_STEP = 9

# WMO weather codes that mean snow.
SNOW_CODES = (71, 73, 75, 77, 85, 86)

# WMO weather codes reported as cloudy.
CLOUD_CODES = (1, 2, 3, 45, 48)
