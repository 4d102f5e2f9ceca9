"""Toxicity by compression distance.

Two zstandard dictionaries are built from labelled documents: one of windows
typical of toxic text, one of windows of ordinary text. A window, a word with
its edges, that the toxic dictionary shortens much more than the ordinary one
marks a text as toxic; how much more is calibrated on labelled documents that
the dictionaries haven't seen.

Zstandard counts whole bytes and needs matches of several bytes, too coarse for
a single word. Every character trigram of a window is therefore written as
eight bytes: known letter sequences then shrink to a few bytes, unknown ones
don't shrink at all.
"""

from __future__ import annotations

import functools
import hashlib
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.tables import held_out, labelled_sample, stored, table

# Labelled documents used for the dictionaries and thresholds.
TRAINING_DOCUMENTS = 10_000
# Windows per dictionary, and the most bytes of a dictionary.
TOXIC_WINDOWS, ORDINARY_WINDOWS = 1_000, 8_000
DICTIONARY_BYTES = 1 << 17
# A toxic window is in this share of toxic documents at least, and so many times
# as frequent there as in ordinary ones.
SHARE, LIFT = 0.012, 20.0
TOXIC_SCORE = 0.5
# Windows remembered by a task.
REMEMBERED = 500_000


@functools.lru_cache(1 << 17)
def _code(trigram: str) -> bytes:
    return hashlib.blake2b(trigram.encode("utf-8", "surrogatepass"), digest_size=8).digest()


def coded(window: str) -> bytes:
    """A window with a blank on either side, eight bytes per character trigram."""
    s = f" {window} "
    return b"".join([_code(s[i : i + 3]) for i in range(len(s) - 2)])


def windows(text: str | None) -> set[str]:
    """The distinct words of a text in lower case."""
    return set((text or "").lower().split())


def copy_marks(text: str | None) -> tuple[int, int]:
    """Smallest and largest checksum of the text's three-word windows; near copies mostly share them."""
    words = (text or "").split()
    sums = [zlib.crc32(" ".join(words[i : i + 3]).encode("utf-8", "surrogatepass")) for i in range(max(len(words) - 2, 1))]
    return min(sums), max(sums)


@functools.lru_cache(4)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    form = zstandard.ZstdCompressionParameters.from_level(
        3, min_match=6, write_content_size=False, write_checksum=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS
    )
    words = zstandard.ZstdCompressionDict(content or bytes(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=form)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=form)


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents and the calibrated threshold in bytes saved."""

    toxic: bytes
    ordinary: bytes
    threshold: float = 20.0

    def gains(self, texts: list[str | None]) -> np.ndarray:
        """Most bytes that the toxic dictionary saves over the ordinary one on any window of a text."""
        toxic, ordinary = _compressor(self.toxic), _compressor(self.ordinary)
        known: dict[str, int] = {}
        out = np.full(len(texts), -99.0)
        for i, text in enumerate(texts):
            found = windows(text)
            for w in found.difference(known):
                data = coded(w)
                known[w] = len(ordinary.compress(data)) - len(toxic.compress(data))
            if found:
                out[i] = max(map(known.__getitem__, found))
            if len(known) > REMEMBERED:
                known.clear()
        return out

    def score(self, text: str | Column = "text") -> Column:
        """Toxicity (0 to 1) of a text column; 0.5 is reached at the threshold."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(1 / (1 + np.exp(-np.clip((self.gains(texts.to_pylist()) - self.threshold) / 3, -30, 30))))

        return toxicity(text)


def _content(words: list[str]) -> bytes:
    """Dictionary content: the most frequent windows last, where they are cheapest to refer to."""
    return b"".join(map(coded, reversed(words)))[-DICTIONARY_BYTES:]


def calibrated(gains: np.ndarray, toxic: np.ndarray, default: float = 20.0) -> float:
    """The threshold with the best F1 on labelled gains; of equally good ones the middle."""
    if not toxic.any() or toxic.all():
        return default
    options = np.arange(6, 60) - 0.5
    hit = gains[None, :] >= options[:, None]
    f1 = 2 * (hit & toxic).sum(1) / (hit.sum(1) + toxic.sum())
    return float(np.median(options[f1 >= f1.max() - 1e-9]))


def fit(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Build dictionaries and threshold from at most ``size`` labelled documents, none held out.

    Three in five texts feed the dictionaries, the others the threshold. Copies
    and near copies count once, or the words of one much copied toxic text would
    pass for toxic. Executors count the documents of each window, and the
    driver receives the chosen windows and one number per document.
    """

    @F.arrow_udf("low long, high long")
    def marks(texts: pa.Array) -> pa.Array:
        found = [copy_marks(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["low", "high"])

    sample = labelled_sample(docs, labels, "toxic", size).withColumn("mark", marks("text")).select("text", "label", "mark.*")
    # Of each set of copies the same text stays in every run.
    for mark in ("low", "high"):
        first = F.min(F.struct(F.xxhash64("text").alias("order"), "text", "label", "low", "high")).alias("first")
        sample = sample.groupBy(F.col(mark).alias("copies")).agg(first).select("first.text", "first.label", "first.low", "first.high")
    sample = sample.drop("low", "high")
    sample = stored(sample.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(5))), "toxicity")
    learn = sample.where("part < 3")

    def split(batches):
        for b in batches:
            found = [sorted(windows(t)) for t in b.column("text").to_pylist()]
            yield pa.record_batch({"words": pa.array(found, pa.list_(pa.string())), "label": b.column("label")})

    n = {r["label"]: r["count"] for r in learn.groupBy("label").count().collect()}
    n_toxic, n_ordinary = n.get(1, 0), n.get(0, 0)
    counts = (
        learn.select("text", "label")
        .mapInArrow(split, "words array<string>, label int")
        .select(F.explode("words").alias("word"), "label")
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary"))
    )
    lift = ((F.col("toxic") + 0.5) / (n_toxic + 1)) / ((F.col("ordinary") + 0.5) / (n_ordinary + 1))
    chosen = lambda rows, by, most: [r["word"] for r in rows.orderBy(F.desc(by), "word").limit(most).collect()]
    typical = chosen(counts.where((F.col("toxic") >= max(3, SHARE * n_toxic)) & (lift >= LIFT)), "toxic", TOXIC_WINDOWS)
    usual = chosen(counts.where((F.col("ordinary") >= 3) & (lift <= 2)), "ordinary", ORDINARY_WINDOWS)
    model = ToxicityModel(_content(typical), _content(usual))

    def weigh(batches):
        for b in batches:
            yield pa.record_batch({"gain": pa.array(model.gains(b.column("text").to_pylist())), "label": b.column("label")})

    held = sample.where("part >= 3").select("text", "label").mapInArrow(weigh, "gain double, label int").toArrow()
    toxic = held.column("label").to_numpy() == 1
    return ToxicityModel(model.toxic, model.ordinary, calibrated(held.column("gain").to_numpy(), toxic))


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, by a model fitted on the labelled rest.

    One row per row of ``documents``. Null and empty texts have no window and
    score about 0; a null ``doc_id`` stays null and is not held out.
    """
    docs = table(spark, source_dir, "documents")
    model = fit(docs, table(spark, source_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
