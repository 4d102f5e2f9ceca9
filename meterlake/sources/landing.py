"""Landing raw trip months and listing what has landed.

The landed zone holds one Parquet dataset per fleet, partitioned by the year
and month of the file a row was delivered in (``<dest>/<fleet>/year=Y/month=M``),
with exactly the ten trip columns in declared types. Types are fixed here,
once, so every later reader sees one schema.

Landing writes with dynamic partition overwrite: Spark stages the new files
and moves each partition directory into place only when the whole write has
committed. A partition directory is therefore either absent or complete, a
second run finds every partition present and writes nothing, and a stopped
run, run again, lands exactly the partitions still missing.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from meterlake.schemas import FLEETS, landed_trip_schema
from meterlake.sources.files import open_partitions

log = logging.getLogger(__name__)

LANDING_REPORT = StructType(
    [
        StructField("taxi_type", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("status", StringType()),
        StructField("rows", LongType()),
    ]
)


class MissingSourceError(RuntimeError):
    """A wanted fleet and month has no source rows."""


def default_months(year: int = 2025) -> list[tuple[int, int]]:
    return [(year, m) for m in range(1, 13)]


def source_year_month(source_file: F.Column) -> tuple[F.Column, F.Column]:
    """Year and month named in a monthly file name such as ``yellow_tripdata_2025-03.parquet``."""
    ym = F.regexp_extract(source_file, r"(\d{4})-(\d{2})", 0)
    year = F.when(ym != "", F.substring(ym, 1, 4).cast("int"))
    month = F.when(ym != "", F.substring(ym, 6, 2).cast("int"))
    return year, month


def file_months(raw: DataFrame) -> list[Row]:
    """``source_file, year, month`` of every delivered file of a fleet; only its name is searched, not each row's."""
    names = [(r["source_file"],) for r in raw.select("source_file").distinct().collect()]
    return raw.sparkSession.createDataFrame(names, "source_file string").select("source_file", *_named_month()).collect()


def _named_month() -> list[F.Column]:
    year, month = source_year_month(F.col("source_file"))
    return [year.alias("year"), month.alias("month")]


def months_of(fleet: str, files: list[Row]) -> list[tuple[int, int]]:
    """Every year and month that a fleet's files name; rows of a file that names none are an error."""
    if any(r["year"] is None or r["month"] is None for r in files):
        raise MissingSourceError(f"{fleet}: some rows come from a file whose name has no year and month")
    return sorted({(r["year"], r["month"]) for r in files})


def delivered_months(raw_by_fleet: dict[str, DataFrame]) -> dict[str, list[tuple[int, int]]]:
    """The months of each fleet's files; see ``months_of``."""
    return {fleet: months_of(fleet, file_months(raw)) for fleet, raw in raw_by_fleet.items()}


def landed_columns(fleet: str) -> list[F.Column]:
    return [F.col(f.name).cast(f.dataType).alias(f.name) for f in landed_trip_schema(fleet).fields]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def landed_partitions(spark: SparkSession, fleet_root: str) -> set[tuple[int, int]]:
    """The (year, month) partitions present under one fleet's landed dataset.

    A driver-side directory listing, bounded by the number of partitions.
    """
    fs, root = _fs(spark, fleet_root)
    if not fs.exists(root):
        return set()
    found = set()
    for ys in fs.listStatus(root):
        name = ys.getPath().getName()
        if not (ys.isDirectory() and name.startswith("year=")):
            continue
        for ms in fs.listStatus(ys.getPath()):
            mname = ms.getPath().getName()
            if ms.isDirectory() and mname.startswith("month="):
                found.add((int(name[5:]), int(mname[6:])))
    return found


def _count_present(spark: SparkSession, fleet_root: str, parts: list[tuple[int, int]]) -> dict:
    if not parts:
        return {}
    df = spark.read.parquet(fleet_root)
    cond = F.lit(False)
    for y, m in parts:
        cond = cond | ((F.col("year") == y) & (F.col("month") == m))
    rows = df.filter(cond).groupBy("year", "month").count().collect()
    counts = {(r["year"], r["month"]): r["count"] for r in rows}
    return {p: counts.get(p, 0) for p in parts}


def land_trip_months(
    spark: SparkSession,
    raw_by_fleet: dict[str, DataFrame],
    dest: str,
    fleets: Iterable[str] = FLEETS,
    months: Iterable[tuple[int, int]] | None = None,
    files: dict[str, list[Row]] | None = None,
) -> DataFrame:
    """Land each wanted fleet and month not yet present; report each partition's outcome.

    ``raw_by_fleet`` holds each fleet's delivered rows with a ``source_file``
    column. Rows go to the partition named by ``source_file``, not by their
    pickup time. ``files`` holds each fleet's ``file_months``, if known. Row counts come from the committed
    partitions. A wanted partition without source rows fails the job after the
    others have landed.
    """
    months = sorted(set(months or default_months()))
    report: list[tuple] = []
    missing: list[str] = []
    for fleet in fleets:
        root = f"{dest.rstrip('/')}/{fleet}"
        present = landed_partitions(spark, root)
        skipped = [p for p in months if p in present]
        todo = [p for p in months if p not in present]
        for (y, m), n in _count_present(spark, root, skipped).items():
            report.append((fleet, y, m, "skipped", n))
        if not todo:
            continue
        raw = raw_by_fleet.get(fleet)
        if raw is None:
            missing.extend(f"{fleet} {y}-{m:02d}" for y, m in todo)
            continue
        found = files[fleet] if files else file_months(raw)
        wanted = spark.createDataFrame([r for r in found if (r["year"], r["month"]) in todo], "source_file string, year int, month int")
        rows = raw.select(*landed_columns(fleet), "source_file").join(F.broadcast(wanted), "source_file").drop("source_file")
        with open_partitions(spark):
            (
                rows.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("year", "month")
                .parquet(root)
            )
        written = _count_present(spark, root, [p for p in todo if p in landed_partitions(spark, root)])
        for y, m in todo:
            n = written.get((y, m), 0)
            if n == 0:
                missing.append(f"{fleet} {y}-{m:02d}")
            else:
                report.append((fleet, y, m, "landed", n))
                log.info("landed %s %d-%02d: %d rows", fleet, y, m, n)
    if missing:
        raise MissingSourceError("no source rows for: " + ", ".join(missing))
    return spark.createDataFrame(report, LANDING_REPORT)


def read_landed(spark: SparkSession, dest: str, fleet: str) -> DataFrame | None:
    """A fleet's landed rows (ten columns) with their ``source_file`` name rebuilt from the partition."""
    root = f"{dest.rstrip('/')}/{fleet}"
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    df = spark.read.parquet(root)
    src = F.format_string(f"{fleet}_tripdata_%04d-%02d.parquet", F.col("year"), F.col("month"))
    return df.select(*landed_columns(fleet), src.alias("source_file"))


def file_inventory(spark: SparkSession, dest: str, fleets: Iterable[str] = FLEETS) -> DataFrame:
    """Per fleet and month partition: file name, size in MiB, rows (every row) and column count.

    Sizes come from a distributed listing (``binaryFile`` with only path and
    length read) and rows from a count over the partition columns, so neither
    goes through the driver. A partition whose files hold no rows lists 0.
    """
    parts = []
    for fleet in fleets:
        root = f"{dest.rstrip('/')}/{fleet}"
        fs, p = _fs(spark, root)
        if not fs.exists(p):
            continue
        data = spark.read.parquet(root)
        n_cols = len([c for c in data.columns if c not in ("year", "month")])
        sizes = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.parquet")
            .load(root)
            .groupBy("year", "month")
            .agg(F.sum("length").alias("bytes"))
        )
        rows = data.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))
        j = sizes.join(rows, ["year", "month"], "left")
        parts.append(
            j.select(
                F.lit(fleet).alias("taxi_type"),
                F.format_string(f"{fleet}_tripdata_%04d-%02d.parquet", F.col("year"), F.col("month")).alias("file_name"),
                F.round(F.col("bytes") / F.lit(1048576.0), 2).alias("size_mib"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                F.lit(n_cols).cast("int").alias("n_columns"),
            )
        )
    if not parts:
        schema = "taxi_type string, file_name string, size_mib double, rows bigint, n_columns int"
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("taxi_type", "file_name")
