"""Prepares a training corpus: filters, removes near duplicates, mixes sources and tokenises.

``STAGES`` lists the steps in order. Each takes a session, the documents its
predecessor kept and the folder of the source tables; its result is written to
the shared checkpoint folder before the next one starts, so a lost executor
never costs more than the current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import byte_pairs, language_id, mixing, near_duplicates, quality_model
from meterlake.llm.tables import stored, table


def good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; null and empty texts are scored like blanks."""
    model = quality_model.fit(docs, table(spark, source_dir, "labels"))
    return docs.where(model.score("text") >= quality_model.KEEP_SCORE)


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in an identifiable language; a missing ``lang`` is filled in. Texts without letters go."""
    found = docs.withColumn("_found", language_id.fit(docs).language("text"))
    kept = found.where(F.col("_found.lang_pred") != language_id.UNKNOWN)
    return kept.withColumn("lang", F.coalesce("lang", "_found.lang_pred")).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def mixed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents left out or repeated so that sources come near their target weights."""
    return mixing.repeat_to_mix(docs)


def tokenised(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``doc_id, ids, n_tokens``: the token ids of every document."""
    return byte_pairs.encode(docs, byte_pairs.rank_file()).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", good_quality),
    ("language identification", known_language),
    ("near duplicates", without_copies),
    ("source mixing", mixed),
    ("byte-pair encoding", tokenised),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the tokenised corpus."""
    docs = table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), "corpus")
    return docs
