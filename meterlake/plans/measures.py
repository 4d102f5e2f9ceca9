"""Additive partial aggregates of the trip fact.

Reports group the fact by small keys (a date, a zone, an hour). Each report
first reduces the fact to exact integer partials per fine key (sums in fixed
units and non-NULL counts), which Spark combines map-side before the shuffle,
and then joins the small dimension and rolls the partials up. Because partials
are integers, the roll-up is exact and independent of partitioning, and
averages are rounded once at the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import CENT, DISTANCE_UNITS, round_ratio, to_units
from meterlake.schemas import FLEETS

# Measure name -> (fact column, integer units per value).
MEASURES = {
    "revenue": ("total_amount", CENT),
    "fare": ("fare_amount", CENT),
    "tip": ("tip_amount", CENT),
    "distance": ("trip_distance", DISTANCE_UNITS),
    "duration": ("duration_minutes", 1),
    "passengers": ("passenger_count", 1),
}


def _units(col: str, units: int) -> Column:
    c = F.col(col)
    return c.cast("long") if units == 1 else to_units(c, units)


# The finest keys that reports group trips by.
CUBE_KEYS = ["taxi_type", "trip_date", "pickup_hour", "PULocationID"]


def trip_cube(trips: DataFrame) -> DataFrame:
    """Partials per fleet, date, hour and pickup zone, from which ``partials`` makes those of any coarser keys."""
    return partials(trips, CUBE_KEYS, fleets=())


def partials(fact: DataFrame, keys: Sequence[str], measures: Iterable[str] = MEASURES, fleets=FLEETS) -> DataFrame:
    """Per key: trip count, per-measure unit sums and counts, per-fleet trips and revenue.

    ``fact`` holds trips, or the rows of a trip cube, whose sums are added up.
    """
    measures = list(measures)
    if "n" in fact.columns:
        sums = [F.sum(c).alias(c) for c in ["n", *[f"{kind}_{m}" for m in measures for kind in "sn"]]]
        for fl in fleets:
            sums += [F.sum(F.when(F.col("taxi_type") == fl, F.col(c))).alias(f"{c}_{fl}") for c in ("n", "s_revenue")]
        return fact.groupBy(*keys).agg(*sums)
    aggs = [F.count(F.lit(1)).alias("n")]
    for m in measures:
        col, units = MEASURES[m]
        aggs.append(F.sum(_units(col, units)).alias(f"s_{m}"))
        aggs.append(F.count(col).alias(f"n_{m}"))
    rev = _units("total_amount", CENT)
    for fl in fleets:
        is_fl = F.col("taxi_type") == F.lit(fl)
        aggs.append(F.count_if(is_fl).alias(f"n_{fl}"))
        aggs.append(F.sum(F.when(is_fl, rev)).alias(f"s_revenue_{fl}"))
    return fact.groupBy(*keys).agg(*aggs)


def rollup(parts: DataFrame, keys: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Sum partials to coarser ``keys``; NULL partial sums stay NULL only if all are NULL."""
    sums = [F.sum(c).alias(c) for c in parts.columns if c == "n" or c.startswith(("s_", "n_"))]
    return parts.groupBy(*keys).agg(*sums, *extra)


def total(m: str) -> Column:
    """The exact sum of measure ``m`` in its own unit (dollars, miles, minutes)."""
    units = MEASURES[m][1]
    return (F.col(f"s_{m}").cast("double") / F.lit(float(units))).alias(m)


def mean(m: str, places: int = 2) -> Column:
    """The mean of measure ``m``, rounded half away from zero exactly."""
    units = MEASURES[m][1]
    return round_ratio(F.col(f"s_{m}"), F.col(f"n_{m}") * F.lit(units), places)


def fleet_trips(fl: str) -> Column:
    return F.coalesce(F.col(f"n_{fl}"), F.lit(0)).cast("long")


def fleet_revenue(fl: str) -> Column:
    return F.col(f"s_revenue_{fl}").cast("double") / F.lit(float(CENT))
