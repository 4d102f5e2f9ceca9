"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.session import new_run_dir

# One in so many documents is held out from every fit, chosen by a checksum of its id.
HOLDOUT_FOLDS = 5
# Spark's setting to delete a query's shuffle files when it ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a source folder."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """True for the documents that no model may learn from; a null id is not held out."""
    fold = F.pmod(F.crc32(F.col(key).cast("string")), F.lit(HOLDOUT_FOLDS))
    return F.coalesce(fold == 0, F.lit(False))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and read back.

    Later steps then start from files that every executor reaches, whatever
    executors were lost in between, and see one fixed version of the rows. The
    shuffle files of the write are of no more use and are deleted with its end.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, job)
    before = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """Text and label of about ``size`` labelled documents that are not held out.

    At most ``size`` ids are drawn by a hash of the id (a repeated id counts
    once, with its smaller label), so the drawn id list is a bounded table and
    is broadcast. Rows without a label or an id take no part.
    """
    ids = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(size)
    )
    picked = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    return picked.select("text", F.col("_label").alias("label"))
