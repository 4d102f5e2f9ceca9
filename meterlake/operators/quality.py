"""Data-quality tables: the cleaning funnel and totals, invariants, summaries, coverage.

Every figure is an aggregate computed on the executors in one pass over the
tagged trips; only the final handful of rows (fleets x steps) is ever small
enough to look at on the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import nan_to_null
from meterlake.operators.cleaning import FAIL_COL, KEPT_STEP, MEDIAN_COL, first_failure, rule_list
from meterlake.rules import DEFAULT_RULES, PASSENGER_STEP, STEP_NAMES, Rules

log = logging.getLogger(__name__)


class ValidationError(RuntimeError):
    """A clean table broke at least one invariant."""


def funnel_cells(trips: DataFrame, rules: Rules = DEFAULT_RULES, keys: Sequence[str] = ("taxi_type",)) -> DataFrame:
    """Row counts per key and rule outcome, from one pass over the trips.

    Each row is reduced to the first of steps 1-8 it fails (9 when none), its
    raw passenger count, whether it passes the duration rule and whether its
    tip is negative. Counting rows per such cell combines map-side into a small
    table, from which the passenger median (``percentile`` weighted by the
    counts) and every funnel and total figure follow without a second scan.
    """
    rl = rule_list()
    pre = first_failure(rl[: PASSENGER_STEP - 1], rules, PASSENGER_STEP)
    dur_ok = F.coalesce(rl[-1].test(rules), F.lit(False))
    cells = trips.groupBy(
        *keys,
        pre.alias("_pre"),
        F.col("passenger_count").alias("_pc"),
        dur_ok.alias("_dur_ok"),
        F.coalesce(F.col("tip_amount") < 0, F.lit(False)).alias("_tip_neg"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    med = cells.groupBy("taxi_type").agg(
        F.coalesce(
            F.floor(F.percentile(F.when(F.col("_pre") == PASSENGER_STEP, F.col("_pc")), F.lit(0.5), F.col("_n"))).cast("int"),
            F.lit(1),
        ).alias(MEDIAN_COL)
    )
    # One row per fleet: safe to broadcast.
    j = cells.join(F.broadcast(med), "taxi_type")
    imputed = F.coalesce(F.col("_pc"), F.col(MEDIAN_COL))
    pax_ok = F.coalesce(imputed.between(1, rules.passengers_max), F.lit(False))
    ff = (
        F.when(F.col("_pre") < PASSENGER_STEP, F.col("_pre"))
        .when(~pax_ok, F.lit(PASSENGER_STEP))
        .when(~F.col("_dur_ok"), F.lit(PASSENGER_STEP + 1))
        .otherwise(F.lit(KEPT_STEP))
    )
    return j.withColumn(FAIL_COL, ff)


def _funnel_from_cells(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    n = len(STEP_NAMES)
    passed = [F.sum(F.when(F.col(FAIL_COL) >= s, F.col("_n")).otherwise(0)).alias(f"_p{s}") for s in range(1, n + 2)]
    agg = cells.groupBy(*keys).agg(*passed)
    steps = F.array(
        *[
            F.struct(
                F.lit(s).alias("step"),
                F.lit(STEP_NAMES[s - 1]).alias("rule"),
                F.col(f"_p{s}").alias("rows_before"),
                F.col(f"_p{s + 1}").alias("rows_after"),
            )
            for s in range(1, n + 1)
        ]
    )
    out = agg.select(*keys, F.inline(steps))
    removed = F.col("rows_before") - F.col("rows_after")
    pct = F.when(F.col("rows_before") > 0, removed * 100.0 / F.col("rows_before")).otherwise(F.lit(0.0))
    return out.select(
        *keys,
        F.col("step").cast("int"),
        "rule",
        F.col("rows_before").cast("long"),
        F.col("rows_after").cast("long"),
        removed.cast("long").alias("removed"),
        pct.cast("double").alias("pct_removed"),
    )


def cleaning_funnel(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per fleet and step: rows entering, leaving and removed; a row is charged to its first failure."""
    return _funnel_from_cells(funnel_cells(trips, rules), ["taxi_type"])


def cleaning_funnel_by_file(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The funnel per fleet and monthly ``source_file``; the passenger median stays fleet-wide."""
    keys = ["taxi_type", "source_file"]
    return _funnel_from_cells(funnel_cells(trips, rules, keys), keys)


def cleaning_totals(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per fleet: raw rows, raw NULL passengers, negative tips after step 5, median, imputed, kept, dropped."""
    cells = funnel_cells(trips, rules)
    n = F.col("_n")
    ff = F.col(FAIL_COL)
    null_pc = F.col("_pc").isNull()

    def count(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0))

    agg = cells.groupBy("taxi_type").agg(
        F.sum(n).alias("raw_rows"),
        count(null_pc).alias("raw_null_passengers"),
        count((ff >= 6) & F.col("_tip_neg")).alias("negative_tips"),
        F.first(MEDIAN_COL).alias("passenger_median"),
        count((ff >= PASSENGER_STEP) & null_pc).alias("imputed_rows"),
        count(ff == KEPT_STEP).alias("kept_rows"),
    )
    return agg.select(
        "taxi_type",
        F.col("raw_rows").cast("long"),
        F.col("raw_null_passengers").cast("long"),
        F.col("negative_tips").cast("long"),
        F.col("passenger_median").cast("int"),
        F.col("imputed_rows").cast("long"),
        F.col("kept_rows").cast("long"),
        (F.col("raw_rows") - F.col("kept_rows")).cast("long").alias("dropped_rows"),
        (F.col("kept_rows") * 100.0 / F.col("raw_rows")).cast("double").alias("pct_kept"),
    )


def _checks(rules: Rules) -> list[tuple[str, Column]]:
    start = F.lit(rules.start_ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    end = F.lit(rules.end_ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return [
        ("fare_min", F.col("fare_amount") >= rules.fare_min),
        ("fare_max", F.col("fare_amount") <= rules.fare_max),
        ("total_positive", nan_to_null(F.col("total_amount")) > 0),
        ("tip_non_negative", nan_to_null(F.col("tip_amount")) >= 0),
        ("distance_positive", nan_to_null(F.col("trip_distance")) > 0),
        ("period", (F.col("pickup_datetime") >= start) & (F.col("pickup_datetime") < end)),
        ("duration", F.col("duration_minutes").between(rules.duration_min, rules.duration_max)),
        ("passengers", F.col("passenger_count").between(1, rules.passengers_max)),
    ]


def validate_trips(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Eight invariants per fleet, as (taxi_type, check, violations, passed); NULL is a violation.

    One aggregation over the clean table computes all eight counts.
    """
    checks = _checks(rules)
    agg = clean.groupBy("taxi_type").agg(
        *[F.count_if(~F.coalesce(c, F.lit(False))).alias(f"_v{i}") for i, (_, c) in enumerate(checks)]
    )
    rows = F.array(
        *[F.struct(F.lit(name).alias("check"), F.col(f"_v{i}").alias("violations")) for i, (name, _) in enumerate(checks)]
    )
    out = agg.select("taxi_type", F.inline(rows))
    return out.select(
        "taxi_type",
        "check",
        F.col("violations").cast("long"),
        (F.col("violations") == 0).alias("passed"),
    )


def assert_valid(checks: DataFrame) -> list:
    """Collect the (few) check rows, log them all, and raise if any check failed."""
    rows = checks.collect()
    failed = [r for r in rows if not r["passed"]]
    for r in rows:
        log.info("check %s/%s: %d violations", r["taxi_type"], r["check"], r["violations"])
    if failed:
        detail = ", ".join(f"{r['taxi_type']}.{r['check']}={r['violations']}" for r in failed)
        raise ValidationError(f"clean trips break {len(failed)} check(s): {detail}")
    return rows


def trip_summary(clean: DataFrame) -> DataFrame:
    """Per fleet: trips, date range, min/median/max of fare and duration; medians exact."""
    return clean.groupBy("taxi_type").agg(*_summary_aggs(exact=True))


def approx_trip_summary(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``trip_summary`` per fleet and pickup month with approximate medians.

    ``percentile_approx`` returns a value of the group whose rank is within
    ``n / accuracy`` of the middle rank and keeps a bounded sketch per group, so
    memory does not grow with the group; all other figures stay exact.
    """
    keyed = clean.withColumns({"year": F.year("trip_date"), "month": F.month("trip_date")})
    return keyed.groupBy("taxi_type", "year", "month").agg(*_summary_aggs(exact=False, accuracy=accuracy))


def _summary_aggs(exact: bool, accuracy: int = 10_000) -> list[Column]:
    def med(c: str) -> Column:
        if exact:
            return F.median(c)
        return F.percentile_approx(c, 0.5, accuracy)

    return [
        F.count(F.lit(1)).cast("long").alias("trips"),
        F.min("trip_date").alias("first_date"),
        F.max("trip_date").alias("last_date"),
        F.min("fare_amount").cast("double").alias("fare_min"),
        med("fare_amount").cast("double").alias("fare_median"),
        F.max("fare_amount").cast("double").alias("fare_max"),
        F.min("duration_minutes").cast("long").alias("duration_min"),
        med("duration_minutes").cast("double").alias("duration_median"),
        F.max("duration_minutes").cast("long").alias("duration_max"),
    ]


# Fact key and dimension key of each coverage check.
COVERAGE_KEYS = (
    ("dim_location", "PULocationID", "location_id"),
    ("dim_time", "trip_date", "date"),
    ("dim_weather", "trip_date", "date"),
    ("dim_taxi_type", "taxi_type", "taxi_type"),
)


def join_coverage(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: fact rows, rows of the inner join with it, and fact rows with a match.

    ``fact`` holds trips or the rows of a trip cube, which count ``n`` trips each.
    It is reduced in one scan to row counts per date, zone and fleet, a
    small table that all checks share, and each dimension to row counts per key. The join of two
    count tables then gives the inner-join size as sum(fact_n * dim_n) without
    materialising the join, so a dimension with repeated keys costs nothing.
    """
    fact_keys = sorted({fk for _, fk, _ in COVERAGE_KEYS})
    rows = F.sum("n") if "n" in fact.columns else F.count(F.lit(1))
    counts = fact.groupBy(*fact_keys).agg(rows.alias("fact_n"))
    parts = []
    for dim_name, fk, dk in COVERAGE_KEYS:
        dim = dims[dim_name]
        fk_counts = counts.groupBy(F.col(fk).cast("string").alias("_k")).agg(F.sum("fact_n").alias("fact_n"))
        dk_counts = dim.groupBy(F.col(dk).cast("string").alias("_k")).agg(F.count(F.lit(1)).alias("dim_n"))
        joined = fk_counts.join(dk_counts, on="_k", how="left")
        parts.append(
            joined.agg(
                F.coalesce(F.sum("fact_n"), F.lit(0)).cast("long").alias("fact_rows"),
                F.coalesce(F.sum(F.col("fact_n") * F.col("dim_n")), F.lit(0)).cast("long").alias("joined_rows"),
                F.coalesce(F.sum(F.when(F.col("dim_n").isNotNull(), F.col("fact_n"))), F.lit(0))
                .cast("long")
                .alias("matched_fact_rows"),
            ).select(F.lit(dim_name).alias("dimension"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_summary(tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Row count, column names and an is-empty flag per named table."""
    parts = []
    for name, df in tables:
        cols = F.array(*[F.lit(c) for c in df.columns]) if df.columns else F.array().cast("array<string>")
        parts.append(
            df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                cols.alias("column_names"),
                (F.col("row_count") == 0).alias("is_empty"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
