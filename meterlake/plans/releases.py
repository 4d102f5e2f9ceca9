"""A warehouse that grows by monthly deliveries and never shows readers a half-finished state.

Layout under one root folder; nothing is ever changed in place::

    deliveries/<run>/<fleet>/year=Y/month=M   landed rows of one monthly file
    tallies/<run>                             what cleaning does to each file, in counts
    fact/<run>/taxi_type=F/trip_month=YYYY-MM parts of the trip fact
    tables/<run>/<dimension>
    releases/<number>.json                    the folders that make up one state

A run writes new folders and, last, one release file that names new and kept
folders of all five tables. Readers open the newest release, so they see the old
or the new warehouse. A stopped run leaves folders that no release names; the next
run starts from the last release, and no trip is doubled or lost.

Tallies count the rows of each file that pass the rules before passenger
imputation, by pickup date and passenger count, with a checksum. They are small,
and tell the passenger median over all files, which parts of the fact a delivery
changes, and how many rows each part has, without reading old trips again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.operators.cleaning import (
    FAIL_COL,
    KEPT_STEP,
    MEDIAN_COL,
    clean_columns,
    first_failure,
    normalized_trips,
    rule_list,
    tag_failures,
)
from meterlake.operators.quality import assert_valid, validate_trips
from meterlake.operators.warehouse import Warehouse, clean_weather, dim_location, dim_taxi_type, dim_time, dim_weather, fact_columns
from meterlake.rules import DEFAULT_RULES, PASSENGER_STEP, Rules
from meterlake.schemas import FACT_TRIPS, landed_trip_schema
from meterlake.sources.files import file_names, publish_text, read_text, write_table
from meterlake.sources.landing import delivered_months, land_trip_months
from meterlake.sources.payloads import clean_holidays, parse_holidays, parse_weather

DIMENSIONS = ("dim_location", "dim_time", "dim_weather", "dim_taxi_type")
Month = tuple[int, int]

_TALLY_KEYS = ["taxi_type", "file_year", "file_month", "trip_date", "passenger_count", "timely"]
_NOTHING = {"number": 0, "deliveries": [], "fact": [], "tallies": None, "tables": {}}


def current_release(spark: SparkSession, root: str) -> dict:
    """The newest release's folders; number 0 and none if nothing is published yet."""
    names = [n for n in file_names(spark, f"{root}/releases") if n.endswith(".json") and not n.startswith("_")]
    return json.loads(read_text(spark, f"{root}/releases/{names[-1]}")) if names else _NOTHING


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The five tables of the newest release.

    A trip's id is its number within its part plus the rows of all parts before,
    so ids stay dense although most parts are older than the release. Fleet and
    year are constants of each branch of the union, so slices read only their own.
    """
    release = current_release(spark, root)
    if not release["number"]:
        raise FileNotFoundError(f"no warehouse is published under {root}")
    first, branches = 0, {}
    for part in release["fact"]:
        year, month = map(int, part["trip_month"].split("-"))
        branches.setdefault((part["taxi_type"], year), []).append((month, first, part["path"]))
        first += part["rows"]
    names = [f.name for f in FACT_TRIPS.fields] + ["trip_year"]
    stored = ", ".join(["row bigint", *[f"{f.name} {f.dataType.simpleString()}" for f in FACT_TRIPS.fields if f.name not in ("trip_id", "taxi_type")]])
    layout = spark.createDataFrame([], FACT_TRIPS).withColumn("trip_year", F.lit(0)).limit(0)
    for i, ((fleet, year), parts) in enumerate(sorted(branches.items())):
        before = F.create_map(*[F.lit(x) for month, rows, _ in parts for x in (month, rows)])
        rows = spark.read.schema(stored).parquet(*[f"{root}/{path}" for _, _, path in parts])
        known = {"trip_id": F.col("row") + before[F.month("trip_date")], "taxi_type": F.lit(fleet), "trip_year": F.lit(year)}
        branch = rows.withColumns(known).select(*names)
        layout = branch if i == 0 else layout.unionByName(branch)
    tables = {name: spark.read.parquet(f"{root}/{release['tables'][name]}") for name in DIMENSIONS}
    return Warehouse(fact_trips=layout.drop("trip_year"), fact_layout=layout, **tables)


# ---------------------------------------------------------------- tallies


def tally(landed: dict[str, DataFrame], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows of landed files that pass the rules before imputation, per file month, pickup date and passenger count."""
    before, after = rule_list()[: PASSENGER_STEP - 1], rule_list()[PASSENGER_STEP:]
    trips = normalized_trips(landed, keep=("year", "month"))
    passing = trips.where(first_failure(before, rules, PASSENGER_STEP) == PASSENGER_STEP)
    timely = first_failure(after, rules, KEPT_STEP) == KEPT_STEP
    row = F.xxhash64(*[c for c in trips.columns if c not in ("year", "month")]).cast("decimal(38,0)")
    keyed = passing.withColumnsRenamed({"year": "file_year", "month": "file_month"}).withColumns({"timely": timely, "_row": row})
    return keyed.groupBy(*_TALLY_KEYS).agg(F.count("*").alias("n"), F.sum("_row").cast("decimal(38,0)").alias("checksum"))


def medians(tallies: DataFrame) -> DataFrame:
    """The passenger count that fills gaps, per fleet: the exact median, truncated, or 1."""
    middle = F.percentile("passenger_count", F.lit(0.5), F.col("n"))
    return tallies.groupBy("taxi_type").agg(F.coalesce(F.floor(middle).cast("int"), F.lit(1)).alias(MEDIAN_COL))


def with_kept(tallies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Tallies with ``kept``, the rows that reach the fact given the fleet's median over these tallies."""
    filled = F.coalesce("passenger_count", MEDIAN_COL)
    kept = F.when(F.col("timely") & filled.between(1, rules.passengers_max), F.col("n")).otherwise(0)
    return tallies.join(F.broadcast(medians(tallies)), "taxi_type").withColumn("kept", kept)


def fact_parts(tallies: DataFrame | None, rules: Rules = DEFAULT_RULES) -> dict[tuple[str, str], tuple[int, tuple]]:
    """Rows of each part of the fact (fleet and pickup month), and a state that differs when any of its rows does."""
    if tallies is None:
        return {}
    imputed = F.max(F.when(F.col("passenger_count").isNull(), F.col(MEDIAN_COL)))
    month = F.date_format("trip_date", "yyyy-MM").alias("trip_month")
    found = with_kept(tallies, rules).groupBy("taxi_type", month).agg(F.sum("kept").alias("kept"), F.sum("n"), F.sum("checksum"), imputed)
    return {(r["taxi_type"], r["trip_month"]): (r["kept"], tuple(r)) for r in found.collect()}


def _of_months(months: Iterable[Month]) -> F.Column:
    return F.format_string("%04d-%02d", "file_year", "file_month").isin([f"{y:04d}-{m:02d}" for y, m in months])


# ---------------------------------------------------------------- extending


def _land(spark: SparkSession, root: str, run: str, raw: dict[str, DataFrame], months: list[Month], delivered: dict[str, list[Month]]) -> list[dict]:
    """Land the wanted months that each fleet has; their folders."""
    found = []
    for fleet in raw:
        wanted = [m for m in delivered[fleet] if m in months]
        if wanted:
            land_trip_months(spark, raw, f"{root}/deliveries/{run}", [fleet], wanted)
        found += [{"taxi_type": fleet, "year": y, "month": m, "path": f"deliveries/{run}/{fleet}/year={y}/month={m}"} for y, m in wanted]
    return found


def _write_parts(spark: SparkSession, root: str, run: str, deliveries: list[dict], tallies: DataFrame, changed: set[tuple[str, str]], rules: Rules) -> list[dict]:
    """Clean the rows of the changed parts from the files that hold some, and write these parts anew."""
    part = F.concat_ws(" ", "taxi_type", F.date_format("trip_date", "yyyy-MM")).isin([" ".join(c) for c in changed])
    files = {tuple(r) for r in tallies.where(part).select("taxi_type", "file_year", "file_month").distinct().collect()}
    paths: dict[str, list[str]] = {}
    for d in deliveries:
        if (d["taxi_type"], d["year"], d["month"]) in files:
            paths.setdefault(d["taxi_type"], []).append(f"{root}/{d['path']}")
    if not paths:
        return []
    landed = {fleet: spark.read.schema(landed_trip_schema(fleet)).parquet(*p) for fleet, p in paths.items()}
    tagged = tag_failures(normalized_trips(landed).where(part), rules, medians(tallies))
    clean = tagged.where(F.col(FAIL_COL) == KEPT_STEP).select(*clean_columns(), F.date_format("trip_date", "yyyy-MM").alias("trip_month"))
    keys = ["taxi_type", "trip_month"]
    # Rows of one part lie together in each task, so its first position and count number them.
    placed = clean.sortWithinPartitions(*keys).withColumns({"_task": F.spark_partition_id(), "_at": F.monotonically_increasing_id()})
    write_table(placed, f"{root}/clean/{run}")
    placed = spark.read.schema(placed.schema).parquet(f"{root}/clean/{run}")
    assert_valid(validate_trips(placed, rules))
    counts = placed.groupBy(*keys, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_task")) - F.col("_n")
    numbered = placed.join(counts.withColumn("_shift", earlier - F.col("_first") + 1).drop("_first", "_n"), [*keys, "_task"])
    fact = numbered.select((F.col("_at") + F.col("_shift")).alias("row"), *fact_columns(with_id=False), "trip_month")
    write_table(fact, f"{root}/fact/{run}", partition_by=keys)
    rows = counts.groupBy(*keys).agg(F.sum("_n").alias("rows")).collect()
    return [r.asDict() | {"path": f"fact/{run}/taxi_type={r['taxi_type']}/trip_month={r['trip_month']}"} for r in rows]


def extend(
    spark: SparkSession,
    root: str,
    raw: dict[str, DataFrame],
    months: Iterable[Month],
    zones: DataFrame,
    weather_payloads: DataFrame,
    holiday_payloads: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish a release that also holds the raw rows of the file months ``months``.

    A month delivered before is replaced. Late trips join their pickup month, and
    a passenger median that moves changes earlier rows too; only parts of the fact
    that differ are written. Returns rows before and after per fleet and pickup
    month, "before" being without ``months``.
    """
    old, run, months = current_release(spark, root), uuid.uuid4().hex, list(months)
    new = _land(spark, root, run, raw, months, delivered_months(raw))
    replaced = {(d["taxi_type"], d["year"], d["month"]) for d in new}
    deliveries = [d for d in old["deliveries"] if (d["taxi_type"], d["year"], d["month"]) not in replaced] + new
    if not deliveries:
        raise FileNotFoundError("no trips were delivered for the wanted months")

    known = spark.read.parquet(f"{root}/{old['tallies']}") if old["tallies"] else None
    tallies = []
    if known is not None:
        again = F.concat_ws(" ", "taxi_type", "file_year", "file_month").isin([f"{f} {y} {m}" for f, y, m in replaced])
        tallies.append(known.where(~again))
    if new:
        tallies.append(tally({fleet: spark.read.parquet(f"{root}/deliveries/{run}/{fleet}") for fleet in {d["taxi_type"] for d in new}}, rules))
    all_tallies = tallies[0] if len(tallies) == 1 else tallies[0].unionByName(tallies[1])
    write_table(all_tallies.coalesce(1), f"{root}/tallies/{run}")
    all_tallies = spark.read.parquet(f"{root}/tallies/{run}")

    was, now = fact_parts(known, rules), fact_parts(all_tallies, rules)
    changed = {part for part in was.keys() | now.keys() if was.get(part) != now.get(part)}
    fact = [p for p in old["fact"] if (p["taxi_type"], p["trip_month"]) not in changed]
    if changed:
        fact += _write_parts(spark, root, run, deliveries, all_tallies, changed, rules)

    dates = with_kept(all_tallies, rules).where("kept > 0").select(F.col("trip_date").alias("date")).distinct()
    tables = {
        "dim_location": dim_location(spark, zones),
        "dim_time": dim_time(dates, clean_holidays(parse_holidays(holiday_payloads))),
        "dim_weather": dim_weather(clean_weather(parse_weather(weather_payloads), rules)),
        "dim_taxi_type": dim_taxi_type(spark),
    }
    for name, table in tables.items():
        write_table(table, f"{root}/tables/{run}/{name}")
    release = {
        "number": old["number"] + 1,
        "deliveries": deliveries,
        "fact": sorted(fact, key=lambda p: (p["taxi_type"], p["trip_month"])),
        "tallies": f"tallies/{run}",
        "tables": {name: f"tables/{run}/{name}" for name in tables},
    }
    publish_text(spark, f"{root}/releases/{release['number']:09d}.json", json.dumps(release, indent=1))

    before = fact_parts(all_tallies.where(~_of_months(months)), rules)
    rows = [(*part, before.get(part, (0,))[0], now.get(part, (0,))[0]) for part in before.keys() | now.keys()]
    report = spark.createDataFrame(rows, "taxi_type string, trip_month string, rows_before bigint, rows_after bigint")
    year, month = F.substring("trip_month", 1, 4).cast("int").alias("year"), F.substring("trip_month", 6, 2).cast("int").alias("month")
    return report.where("rows_before + rows_after > 0").select("taxi_type", year, month, "rows_before", "rows_after")
