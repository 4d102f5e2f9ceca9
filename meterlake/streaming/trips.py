"""Structured Streaming jobs: landing, cleaning and the daily revenue roll-up.

All three read files as they arrive (the file source remembers what it has
read in its checkpoint) and write with exactly-once sinks:

- landing appends to the landed layout through the Parquet file sink, whose
  commit log makes each micro-batch visible once;
- cleaning writes each micro-batch to its own batch folder with overwrite, so
  a batch replayed after a restart replaces its earlier attempt;
- the daily roll-up keeps one state row per (date, fleet), a bounded state
  however late or out of order rows arrive, and writes the small complete
  result as a new version on each batch; readers take the last whole one.

Each job runs with ``availableNow`` by default: it processes what has arrived
and stops, and a later run continues from the checkpoint. Pass another trigger
to keep it running. The fleets' streams run side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterlake.operators.cleaning import (
    FAIL_COL,
    KEPT_STEP,
    MEDIAN_COL,
    clean_columns,
    normalize_trips,
    passenger_medians,
    tag_failures,
)
from meterlake.plans.inputs import normalized_from
from meterlake.plans.pipeline import Workspace, clean_trips_job, land_delivered
from meterlake.rules import DEFAULT_RULES, Rules
from meterlake.schemas import CLEAN_TRIPS, FLEETS
from meterlake.session import new_run_dir
from meterlake.sources.landing import landed_columns, source_year_month
from meterlake.sources.raw import RawSource, raw_trips


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A file stream of Parquet rows under ``path`` (a folder, or a single file name in a folder)."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return r.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return r.option("pathGlobFilter", name).parquet(folder)


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _finish(queries: list[StreamingQuery]) -> None:
    """Wait for streams that are all running already."""
    for q in queries:
        q.awaitTermination()


# ---------------------------------------------------------------- landing


def start_landing(
    spark: SparkSession, path: str, fleet: str, dest: str, checkpoint: str, trigger: dict | None = None, max_files=None
) -> StreamingQuery:
    """Start to append a fleet's arriving rows to ``<dest>/<fleet>/year=Y/month=M`` (month of the source file)."""
    schema = spark.read.parquet(path).schema
    s = read_stream(spark, path, schema, max_files)
    year, month = source_year_month(F.col("source_file"))
    rows = s.select(*landed_columns(fleet), year.alias("year"), month.alias("month"))
    w = (
        rows.writeStream.format("parquet")
        .option("path", f"{dest.rstrip('/')}/{fleet}")
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{fleet}")
        .partitionBy("year", "month")
        .outputMode("append")
    )
    return _start(w, trigger)


def land_stream(spark: SparkSession, path: str, fleet: str, dest: str, checkpoint: str, **options) -> None:
    """Land a fleet's rows as ``start_landing`` does and wait for the end."""
    _finish([start_landing(spark, path, fleet, dest, checkpoint, **options)])


def landed_counts(spark: SparkSession, dest: str, fleets=FLEETS) -> DataFrame:
    """Rows per fleet and month partition of a landed folder."""
    parts = []
    for fleet in fleets:
        root = f"{dest.rstrip('/')}/{fleet}"
        if not _is_dir(spark, root):
            continue
        df = spark.read.parquet(root)
        parts.append(
            df.groupBy("year", "month").agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
                F.lit(fleet).alias("taxi_type"), F.col("year").cast("int"), F.col("month").cast("int"), "rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("taxi_type", "year", "month")


def stream_land_trips(spark: SparkSession, source_dir: str, dest: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Land both fleets' rows as a stream; the result counts rows per fleet and month partition."""
    root = new_run_dir(spark, "stream_land_trips")
    dest = dest or f"{root}/landed"
    checkpoint = checkpoint or f"{root}/checkpoint"
    src = RawSource(source_dir)
    _finish([start_landing(spark, src.trips_path(fleet), fleet, dest, checkpoint) for fleet in src.fleets(spark)])
    return landed_counts(spark, dest)


# ---------------------------------------------------------------- cleaning


def clean_batch(
    batch: DataFrame, fleet: str, dest: str, batch_id: int, rules: Rules = DEFAULT_RULES, passengers: int | None = None
) -> None:
    """Clean one micro-batch of a fleet's raw rows into its own folder, replacing an earlier attempt.

    NULL passengers become ``passengers``, the fleet's known median. Without one
    they take the median of the batch's own rows that pass the first eight rules.
    """
    known = None
    if passengers is not None:
        known = batch.sparkSession.createDataFrame([(fleet, passengers)], f"taxi_type string, {MEDIAN_COL} int")
    tagged = tag_failures(normalize_trips(batch, fleet), rules, known)
    clean = tagged.filter(F.col(FAIL_COL) == KEPT_STEP).select(*clean_columns())
    clean.write.mode("overwrite").parquet(f"{dest.rstrip('/')}/{fleet}/batch={batch_id}")


def start_cleaning(
    spark: SparkSession,
    path: str,
    fleet: str,
    dest: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files=None,
    passengers: int | None = None,
) -> StreamingQuery:
    """Start to clean a fleet's arriving rows, batch by batch (see ``clean_batch``)."""
    schema = spark.read.parquet(path).schema
    s = read_stream(spark, path, schema, max_files)
    w = s.writeStream.foreachBatch(lambda df, bid: clean_batch(df, fleet, dest, bid, passengers=passengers)).option(
        "checkpointLocation", f"{checkpoint.rstrip('/')}/{fleet}"
    )
    return _start(w, trigger)


def read_stream_clean(spark: SparkSession, dest: str, fleets=FLEETS) -> DataFrame:
    parts = []
    for fleet in fleets:
        root = f"{dest.rstrip('/')}/{fleet}"
        if _is_dir(spark, root):
            parts.append(spark.read.schema(CLEAN_TRIPS).parquet(root).select(*CLEAN_TRIPS.fieldNames()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_clean_trips(spark: SparkSession, source_dir: str, dest: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Clean both fleets' arriving rows into per-batch folders; returns every clean row so far.

    Missing passenger counts take the fleet's median over all rows delivered when
    the job starts, so the result does not depend on how rows fall into batches.
    """
    root = new_run_dir(spark, "stream_clean_trips")
    dest = dest or f"{root}/clean"
    checkpoint = checkpoint or f"{root}/checkpoint"
    src = RawSource(source_dir)
    medians = {r["taxi_type"]: r[MEDIAN_COL] for r in passenger_medians(normalized_from(spark, src)).collect()}
    _finish([start_cleaning(spark, src.trips_path(f), f, dest, checkpoint, passengers=medians.get(f)) for f in src.fleets(spark)])
    return read_stream_clean(spark, dest)


# ---------------------------------------------------------------- daily revenue


def daily_revenue_stream(clean: DataFrame) -> DataFrame:
    """Per date and fleet: clean trips and exact revenue (cents summed, then rounded to cents)."""
    cents = F.round(F.col("total_amount") * F.lit(100.0)).cast("long")
    return clean.groupBy("trip_date", "taxi_type").agg(
        F.count(F.lit(1)).cast("long").alias("trips"), F.sum(cents).alias("_rev_c")
    )


def _write_version(df: DataFrame, dest: str, batch_id: int) -> None:
    out = df.select("trip_date", "taxi_type", "trips", (F.col("_rev_c").cast("double") / F.lit(100.0)).alias("revenue"))
    out.write.mode("overwrite").parquet(f"{dest.rstrip('/')}/version={batch_id}")


def read_daily_revenue(spark: SparkSession, dest: str) -> DataFrame:
    """The last version of the roll-up at ``dest`` that was written to its end."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{dest.rstrip('/')}/version=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    versions = [int(f.getPath().getParent().getName().partition("=")[2]) for f in found]
    if not versions:
        raise FileNotFoundError(f"no complete daily revenue under {dest}")
    return spark.read.parquet(f"{dest.rstrip('/')}/version={max(versions)}")


def run_daily_revenue(
    spark: SparkSession, clean_paths: list[str], dest: str, checkpoint: str, trigger: dict | None = None, max_files=None
) -> None:
    """Maintain the per-day, per-fleet roll-up of the clean tables at ``clean_paths`` into ``dest``.

    Each batch adds a version (see ``read_daily_revenue``), numbered by the
    checkpoint; so a new checkpoint needs a new ``dest``.
    """
    streams = [read_stream(spark, p, CLEAN_TRIPS, max_files) for p in clean_paths]
    s = streams[0]
    for other in streams[1:]:
        s = s.unionByName(other)
    agg = daily_revenue_stream(s)
    w = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(lambda df, bid: _write_version(df, dest, bid))
        .option("checkpointLocation", checkpoint)
    )
    _finish([_start(w, trigger)])


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the trips of every delivered month in batch, then roll the clean tables up per day and fleet as a stream."""
    root = new_run_dir(spark, "stream_daily_revenue")
    ws = Workspace(f"{root}/workspace")
    land_delivered(spark, raw_trips(spark, RawSource(source_dir), FLEETS, with_source=True), ws)
    clean_trips_job(spark, ws)
    paths = [ws.clean_trips(f) for f in FLEETS if _is_dir(spark, ws.clean_trips(f))]
    run_daily_revenue(spark, paths, f"{root}/daily_revenue", f"{root}/checkpoint")
    return read_daily_revenue(spark, f"{root}/daily_revenue").orderBy("trip_date", "taxi_type")
