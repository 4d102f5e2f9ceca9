"""Trip cleaning: normalisation, the ordered rule list, passenger imputation.

Fleets are rows, not code paths: each fleet's raw trips are normalised to
common names, the fleets are unioned, and one ordered list of named rules
cleans them with a per-fleet passenger median. Each row is tagged with the
number of the first rule it fails (``first_failed_step``; ``len(rules) + 1``
when it passes), which drives the clean table, the funnel and the totals from
the same expressions.

The passenger median is the only cross-row input. It is an aggregate with one
row per fleet, looked up by each trip as a constant map, so no value ever comes
back to the Python driver and no join is involved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import day_of_week_sunday0, minute_boundaries, nan_to_null
from meterlake.rules import DEFAULT_RULES, PASSENGER_STEP, STEP_NAMES, Rules
from meterlake.schemas import NORMALIZED_TRIPS, time_prefix

FAIL_COL = "first_failed_step"
KEPT_STEP = len(STEP_NAMES) + 1
# First failure among the rules before imputation (steps 1..8); 9 means none.
PRE_FAIL_COL = "_pre_failed_step"
IMPUTED_COL = "_passengers_imputed"
MEDIAN_COL = "passenger_median"


def normalize_trips(raw: DataFrame, fleet: str, keep: Iterable[str] = ()) -> DataFrame:
    """Common names and derived time fields for one fleet's raw trips; nothing is filtered.

    ``tpep_`` (yellow) or ``lpep_`` (other fleets) times become
    ``pickup_datetime`` and ``dropoff_datetime``; NaN amounts and distances
    become NULL; passengers are rounded half to even to an integer; the date,
    hour, Sunday-based weekday and wall-clock minute count are added along with
    ``taxi_type``. Columns named in ``keep`` (such as ``source_file``) follow.
    """
    p = time_prefix(fleet)
    pickup = F.col(f"{p}_pickup_datetime").cast("timestamp_ntz")
    dropoff = F.col(f"{p}_dropoff_datetime").cast("timestamp_ntz")
    pc = nan_to_null(F.col("passenger_count").cast("double"))
    cols = [
        pickup.alias("pickup_datetime"),
        dropoff.alias("dropoff_datetime"),
        F.col("PULocationID").cast("int").alias("PULocationID"),
        F.col("DOLocationID").cast("int").alias("DOLocationID"),
        nan_to_null(F.col("trip_distance").cast("double")).alias("trip_distance"),
        nan_to_null(F.col("fare_amount").cast("double")).alias("fare_amount"),
        nan_to_null(F.col("tip_amount").cast("double")).alias("tip_amount"),
        nan_to_null(F.col("total_amount").cast("double")).alias("total_amount"),
        F.col("payment_type").cast("long").alias("payment_type"),
        # rint rounds half to even; out-of-range values are clamped so they still fail the rule.
        F.when(pc.isNotNull(), F.least(F.greatest(F.rint(pc), F.lit(-2147483648.0)), F.lit(2147483647.0)))
        .cast("int")
        .alias("passenger_count"),
        F.to_date(pickup).alias("trip_date"),
        F.hour(pickup).cast("int").alias("pickup_hour"),
        day_of_week_sunday0(F.to_date(pickup)).alias("day_of_week"),
        minute_boundaries(pickup, dropoff).alias("duration_minutes"),
        F.lit(fleet).alias("taxi_type"),
    ]
    return raw.select(*cols, *[F.col(k) for k in keep])


def union_all(frames: Iterable[DataFrame]) -> DataFrame | None:
    """UNION ALL by column name; ``None`` for no frames."""
    out = None
    for df in frames:
        out = df if out is None else out.unionByName(df)
    return out


def normalized_trips(raw_by_fleet: dict[str, DataFrame], keep: Iterable[str] = ()) -> DataFrame | None:
    """All fleets normalised and unioned, repeated rows included."""
    return union_all(normalize_trips(df, fleet, keep) for fleet, df in raw_by_fleet.items())


# ---------------------------------------------------------------- rules


@dataclass(frozen=True)
class Rule:
    step: int
    name: str
    test: Callable[[Rules], Column]


def _ok(c: Column) -> Column:
    """A rule passes only when its test is true; NULL fails."""
    return F.coalesce(c, F.lit(False))


def rule_list(passengers: Column | None = None) -> list[Rule]:
    """The ten cleaning rules in order; ``passengers`` is the imputed count tested at step 9."""
    pc = passengers if passengers is not None else F.col(IMPUTED_COL)
    t = [
        lambda r: F.col("dropoff_datetime") > F.col("pickup_datetime"),
        lambda r: (F.col("pickup_datetime") >= ntz_literal(r.start_ts))
        & (F.col("pickup_datetime") < ntz_literal(r.end_ts)),
        lambda r: F.col("fare_amount") >= F.lit(r.fare_min),
        lambda r: F.col("fare_amount") <= F.lit(r.fare_max),
        lambda r: F.col("total_amount") > F.lit(0.0),
        lambda r: F.col("trip_distance") > F.lit(0.0),
        lambda r: F.col("trip_distance") <= F.lit(r.distance_max),
        lambda r: F.col("PULocationID").between(r.location_min, r.location_max)
        & F.col("DOLocationID").between(r.location_min, r.location_max),
        lambda r: pc.between(1, r.passengers_max),
        lambda r: F.col("duration_minutes").between(r.duration_min, r.duration_max),
    ]
    return [Rule(i + 1, STEP_NAMES[i], t[i]) for i in range(len(t))]


def ntz_literal(ts) -> Column:
    """A wall-clock timestamp literal, independent of the session and Python time zones."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def first_failure(rules: list[Rule], r: Rules, otherwise: int) -> Column:
    expr = None
    for rule in rules:
        cond = ~_ok(rule.test(r))
        expr = F.when(cond, F.lit(rule.step)) if expr is None else expr.when(cond, F.lit(rule.step))
    return expr.otherwise(F.lit(otherwise))


def passenger_medians(trips: DataFrame, rules: Rules = DEFAULT_RULES, by=("taxi_type",)) -> DataFrame:
    """Per fleet: the passenger count that fills NULLs.

    The exact median of non-NULL passenger counts over rows passing steps 1-8,
    truncated to an integer, or 1 when there is none. One row per fleet, so it
    is safe to broadcast. ``percentile`` keeps a count per distinct value and
    combines partially on the map side, so a hot fleet costs no more than a
    small one.
    """
    pre = rule_list()[: PASSENGER_STEP - 1]
    passing = first_failure(pre, rules, PASSENGER_STEP) == PASSENGER_STEP
    m = F.median(F.when(passing, F.col("passenger_count")))
    return trips.groupBy(*by).agg(F.coalesce(F.floor(m).cast("int"), F.lit(1)).alias(MEDIAN_COL))


def with_medians(trips: DataFrame, medians: DataFrame) -> DataFrame:
    """Trips of the fleets in ``medians`` (one row per fleet), with their fleet's median."""
    by_fleet = medians.agg(F.map_from_entries(F.collect_list(F.struct("taxi_type", MEDIAN_COL)))).scalar()
    return trips.withColumn(MEDIAN_COL, F.try_element_at(by_fleet, F.col("taxi_type"))).where(F.col(MEDIAN_COL).isNotNull())


def tag_failures(trips: DataFrame, rules: Rules = DEFAULT_RULES, medians: DataFrame | None = None) -> DataFrame:
    """Add ``first_failed_step`` (1..10, or 11 when kept), the fleet's median and the imputed count."""
    if medians is None:
        medians = passenger_medians(trips, rules)
    all_rules = rule_list()
    pre = all_rules[: PASSENGER_STEP - 1]
    post = all_rules[PASSENGER_STEP - 1 :]
    tagged = with_medians(trips, medians).withColumns(
        {
            PRE_FAIL_COL: first_failure(pre, rules, PASSENGER_STEP),
            IMPUTED_COL: F.coalesce(F.col("passenger_count"), F.col(MEDIAN_COL)),
        }
    )
    return tagged.withColumn(
        FAIL_COL,
        F.when(F.col(PRE_FAIL_COL) < PASSENGER_STEP, F.col(PRE_FAIL_COL)).otherwise(
            first_failure(post, rules, KEPT_STEP)
        ),
    )


def clamp_tip(c: Column) -> Column:
    """Negative and NULL tips become 0."""
    return F.when(c.isNull() | (c < 0), F.lit(0.0)).otherwise(c)


def clean_columns() -> list[Column]:
    """Projection of a tagged trip row to the 15 clean columns."""
    out = []
    for f in NORMALIZED_TRIPS.fields:
        if f.name == "passenger_count":
            out.append(F.col(IMPUTED_COL).cast("int").alias("passenger_count"))
        elif f.name == "tip_amount":
            out.append(clamp_tip(F.col("tip_amount")).alias("tip_amount"))
        elif f.name == "payment_type":
            out.append(F.col("payment_type").cast("int").alias("payment_type"))
        else:
            out.append(F.col(f.name))
    return out


def clean_normalized(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows of normalised trips passing every rule, in the clean schema; repeats stay."""
    return kept_trips(trips, passenger_medians(trips, rules), rules)


def kept_trips(trips: DataFrame, medians: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The clean rows, given each fleet's median.

    Each rule is a filter of its own. A filter on ``first_failed_step`` would repeat the list with its
    derived fields in one generated method, which grows too long for the JVM to compile.
    """
    kept = with_medians(trips, medians).withColumn(IMPUTED_COL, F.coalesce("passenger_count", MEDIAN_COL))
    for rule in rule_list():
        kept = kept.where(rule.test(rules))
    return kept.select(*clean_columns())


def clean_trips(raw_by_fleet: dict[str, DataFrame], rules: Rules = DEFAULT_RULES) -> DataFrame | None:
    """Clean all fleets' raw trips; ``None`` when no fleet has input."""
    norm = normalized_trips(raw_by_fleet)
    return None if norm is None else clean_normalized(norm, rules)


def slice_trips(fact: DataFrame, fleets: Iterable[str] | None = None, years: Iterable[int] | None = None) -> DataFrame:
    """Keep the chosen fleets and pickup years; an empty fleet list or no years means all.

    On a fact written partitioned by ``taxi_type`` and ``trip_year`` both
    predicates prune partitions; otherwise the year comes from ``trip_date``.
    """
    fleets = list(fleets or [])
    years = list(years) if years is not None else []
    out = fact
    if fleets:
        out = out.filter(F.col("taxi_type").isin(fleets))
    if years:
        year = F.col("trip_year") if "trip_year" in fact.columns else F.year("trip_date")
        out = out.filter(year.isin([int(y) for y in years]))
    if "trip_year" in out.columns:
        out = out.drop("trip_year")
    return out
