"""Plain table files: the zone lookup and coordinates as CSV, tables as Parquet."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meterlake.schemas import ZONE_COORDS, ZONE_LOOKUP


def scan_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup CSV (header, four columns by position); the text 'N/A' reads as NULL."""
    return spark.read.csv(path, header=True, schema=ZONE_LOOKUP, nullValue="N/A", enforceSchema=True)


def write_zone_coords(coords: DataFrame, path: str) -> None:
    """Write ``location_id, lat, lon`` as one CSV file with a header, replacing an earlier one."""
    coords.select("location_id", "lat", "lon").coalesce(1).write.mode("overwrite").csv(path, header=True)


def read_zone_coords(spark: SparkSession, path: str) -> DataFrame:
    """Read a coordinates CSV written by ``write_zone_coords``."""
    return spark.read.csv(path, header=True, schema=ZONE_COORDS)


# Partitions that a task may write side by side: more than a year's months.
OPEN_PARTITIONS = 16


@contextmanager
def open_partitions(spark: SparkSession) -> Iterator[None]:
    """Tables written meanwhile are parted as their rows come; a task sorts only what lies beyond ``OPEN_PARTITIONS`` partitions."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(OPEN_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_table(df: DataFrame, path: str, partition_by=None) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    w = df.write.mode("overwrite")
    if not partition_by:
        w.parquet(path)
        return
    with open_partitions(df.sparkSession):
        w.partitionBy(*partition_by).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (a metadata call on the driver)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder``; none if it doesn't exist."""
    fs, p = _file_system(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that readers see whole or not at all; an existing file is an error."""
    fs, target = _file_system(spark, path)
    _, draft = _file_system(spark, f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise FileExistsError(f"{path} was published by another job")


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    return spark.read.text(path, wholetext=True).first()[0]
