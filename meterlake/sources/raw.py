"""The raw zone: trip files as the fleets deliver them, plus the zone tables and API payloads.

A raw folder holds one Parquet dataset per input, named after the input:
``yellow_trips``, ``green_trips`` (all columns of the monthly files plus
``source_file``), ``taxi_zones``, ``zone_vertices``, ``weather_payloads`` and
``holiday_payloads``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyarrow import parquet
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.schemas import FLEETS, landed_trip_schema

INPUTS = ("yellow_trips", "green_trips", "taxi_zones", "zone_vertices", "weather_payloads", "holiday_payloads")
TRIP_TABLE = {"yellow": "yellow_trips", "green": "green_trips"}


@dataclass(frozen=True)
class RawSource:
    """Paths of the raw inputs under one folder."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def trips_path(self, fleet: str) -> str:
        return self.path(TRIP_TABLE[fleet])

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))

    def fingerprint(self, spark: SparkSession) -> tuple:
        """Path, size and modification time of every input file; changes when an input does."""
        return tuple(sorted(f for name in INPUTS for f in _files(spark, self.path(name))))

    def fleets(self, spark: SparkSession) -> list[str]:
        """The fleets that have input; none at all is an error."""
        found = [fleet for fleet in FLEETS if _files(spark, self.trips_path(fleet))]
        if not found:
            raise FileNotFoundError(f"no trip input under {self.root}")
        return found

    def version(self, spark: SparkSession) -> str:
        """A short name of the inputs' present state, the same in every session."""
        return sha256(repr(self.fingerprint(spark)).encode()).hexdigest()[:16]


def _files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """The data files at or below ``path`` with size and modification time; none if it doesn't exist."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    # A folder's listing may not follow links, so each entry is resolved on its own.
    found, open_ = [], [fs.getFileStatus(p)]
    while open_:
        status = open_.pop()
        if status.isDirectory():
            open_.extend(s if s.isDirectory() else fs.getFileStatus(s.getPath()) for s in fs.listStatus(status.getPath()))
        elif not status.getPath().getName().startswith(("_", ".")):
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return found


def files_by_schema(spark: SparkSession, path: str) -> list[list[str]]:
    """The Parquet files at or below ``path``, those of equal column types together.

    The files' footers are read by the executors in one job. Stores that only
    Spark can open are asked file by file.
    """
    files = sorted(f for f, _, _ in _files(spark, path))
    if len(files) < 2:
        return [files] if files else []

    def footers(batches):
        for batch in batches:
            names = batch.column("file").to_pylist()
            yield pa.record_batch({"file": names, "types": [footer_types(f) for f in names]})

    try:
        FileSystem.from_uri(_uri(files[0]))
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
        found = [(f, spark.read.parquet(f).schema.simpleString()) for f in files]
    else:
        tasks = min(len(files), 4 * spark.sparkContext.defaultParallelism)
        listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(tasks)
        found = listed.mapInArrow(footers, "file string, types string").collect()
    groups = defaultdict(list)
    for f, types in sorted(found):
        groups[types].append(f)
    return list(groups.values())


def _uri(path: str) -> str:
    """``path`` with the two slashes that Hadoop leaves out of ``file:/``."""
    return re.sub(r"^file:/+", "file:///", path)


def footer_types(path: str) -> str:
    """A short name of a Parquet file's columns and their types, from its footer."""
    store, name = FileSystem.from_uri(_uri(path))
    with store.open_input_file(name) as file:
        schema = parquet.read_schema(file)
    return sha256(repr([(f.name, str(f.type)) for f in schema]).encode()).hexdigest()


def _cast_trip_columns(df: DataFrame, fleet: str, with_source: bool) -> DataFrame:
    """Select the ten trip columns of ``fleet`` in declared types; optionally keep the file name."""
    schema = landed_trip_schema(fleet)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    if with_source:
        src = F.col("source_file") if "source_file" in df.columns else F.col("_metadata.file_name")
        cols.append(src.alias("source_file"))
    return df.select(*cols)


def scan_trips(
    spark: SparkSession, paths: list[str | list[str]], fleet: str, with_source: bool = False
) -> DataFrame | None:
    """Read delivered trip files of one fleet as one table of the ten trip columns.

    Each path, or group of files of one schema, is read with the schema in its own footer and cast to the declared
    types before the union, so files whose column types drifted (int versus
    double, say) still combine. No paths gives ``None``, not an error. With
    ``with_source`` the monthly file a row came in is kept as ``source_file``.
    """
    parts = [_cast_trip_columns(spark.read.parquet(*([p] if isinstance(p, str) else p)), fleet, with_source) for p in paths]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_trips(
    spark: SparkSession, src: RawSource, fleets=FLEETS, with_source: bool = False
) -> dict[str, DataFrame]:
    """The raw trips of each fleet in ``src`` (ten columns, declared types).

    A fleet's input is a file or a folder of monthly files, whose column types
    may differ. A fleet without input is left out.
    """
    out = {}
    for fleet in fleets:
        df = scan_trips(spark, files_by_schema(spark, src.trips_path(fleet)), fleet, with_source)
        if df is not None:
            out[fleet] = df
    return out
