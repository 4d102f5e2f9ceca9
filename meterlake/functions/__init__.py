"""Column expressions shared by the jobs; all are built-in Spark SQL functions."""

from meterlake.functions.calendar import (
    day_name,
    day_of_week_sunday0,
    minute_boundaries,
    year_month_label,
)
from meterlake.functions.numeric import (
    CENT,
    DISTANCE_UNITS,
    cents,
    exact_mean,
    nan_to_null,
    round_half_away,
    round_ratio,
    sum_cents,
    to_units,
    units_sum,
)

__all__ = [
    "CENT",
    "DISTANCE_UNITS",
    "cents",
    "day_name",
    "day_of_week_sunday0",
    "exact_mean",
    "minute_boundaries",
    "nan_to_null",
    "round_half_away",
    "round_ratio",
    "sum_cents",
    "to_units",
    "units_sum",
    "year_month_label",
]
