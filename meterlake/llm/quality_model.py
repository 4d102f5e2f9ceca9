"""Text quality by supervised subword embeddings.

Every character trigram and word of a text is hashed to a learned vector; the
vectors are averaged and a softmax layer gives the probability that the text is
good. The vectors are trained by stochastic gradient descent on a bounded
sample of labelled documents. Averaging and the output layer are both linear,
so scoring needs one number per feature: the vector already multiplied with the
output layer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import ngrams
from meterlake.llm.tables import held_out, labelled_sample, table

BITS = 17
# Labelled documents used for training; the driver holds their feature counts only.
TRAINING_DOCUMENTS = 4000
# Longest gradient that a training step follows in full.
LONGEST_STEP = 10.0
# Documents scoring below this are rejected.
KEEP_SCORE = 0.3


@dataclass(frozen=True)
class QualityModel:
    """One weight per hashed feature, and the bias of the output layer."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of good quality per text; a null or empty text has no features but its blanks."""
        logit = ngrams.mean_weights(texts, self.weights[:, None], words=True)[:, 0] + self.bias
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))

    def score(self, text: str | Column = "text") -> Column:
        """The score of a text column."""

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.scores(texts.to_pylist()))

        return quality(text)


def train(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, dim: int = 16, epochs: int = 12, rate: float = 4.0, seed: int = 7) -> QualityModel:
    """Fit feature vectors and output layer; ``rows`` are feature numbers with their shares."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (1 << BITS, dim)).astype(np.float32)
    output = np.zeros((dim, 2), np.float32)
    bias = np.log(np.bincount(good, minlength=2) + 1.0)
    steps, step = epochs * max(len(rows), 1), 0
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            lr = rate * (1 - step / steps)
            step += 1
            ids, share = rows[i]
            hidden = share @ vectors[ids]
            logits = hidden @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[good[i]] -= 1
            back = output @ error
            # Steps of bounded length: copies with opposite labels would otherwise drive the weights to infinity.
            hidden, back = (g / max(1.0, float(np.linalg.norm(g)) / LONGEST_STEP) for g in (hidden, back))
            output -= (lr * np.outer(hidden, error)).astype(np.float32)
            vectors[ids] -= np.outer(share * np.sqrt(len(ids)), lr * back).astype(np.float32)
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Train on at most ``size`` labelled documents that are not held out.

    Executors reduce each text to its distinct hashed features, so the driver
    receives at most ``2**BITS`` numbers per document. Without any labelled
    document every text scores 0.5.
    """

    def count(batches):
        for b in batches:
            got = [ngrams.counted(t, BITS, words=True) for t in b.column("text").to_pylist()]
            yield pa.record_batch(
                {
                    "ids": pa.array([g[0] for g in got], pa.list_(pa.int32())),
                    "share": pa.array([g[1] for g in got], pa.list_(pa.float32())),
                    "label": b.column("label"),
                }
            )

    sample = labelled_sample(docs, labels, "quality", size)
    got = sample.mapInArrow(count, "ids array<int>, share array<float>, label int").toArrow()
    ids, share = (got.column(c).combine_chunks() for c in ("ids", "share"))
    at = np.concatenate([ids.offsets.to_numpy(), [0]])[: len(ids) + 1]
    flat_ids, flat_share = ids.values.to_numpy(), share.values.to_numpy()
    rows = [(flat_ids[a:b], flat_share[a:b]) for a, b in zip(at, at[1:])]
    # Rows arrive in any order; a fixed order makes every fit of the same sample the same.
    order = sorted(range(len(rows)), key=lambda i: (len(rows[i][0]), rows[i][0][:64].tobytes(), rows[i][1][:64].tobytes()))
    labels_in_order = np.array([got.column("label")[i].as_py() for i in order], np.int64)
    return train([rows[i] for i in order], labels_in_order)


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score and verdict of every document, by a model fitted on the labelled rest.

    One row per row of ``documents``. Null and empty texts are scored like a
    blank; a null ``doc_id`` stays null and is not held out.
    """
    docs = table(spark, source_dir, "documents")
    model = fit(docs, table(spark, source_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
