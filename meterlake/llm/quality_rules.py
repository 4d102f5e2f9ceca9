"""Quality rules whose thresholds follow the data.

Every language and source gets its own upper limits for symbols, repeated
lines, repeated word sequences and word length. They come from mergeable
quantile sketches of the measures: one pass sketches every group, small groups
borrow the merged sketch of their language, and a join applies the limits. A
document is dropped when it lies far outside its group, not when it crosses a
number fixed in advance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.tables import stored, table
from meterlake.operators.joins import small_side

SYMBOLS = "#*$%&|<>"
SHORTEST = 50
MOST_REPEATED_PERCENT = 50

# Limits lie this many interquartile ranges above the upper quartile.
FENCE = 4.0
# Smallest spread assumed for each measure, so that a group of nearly equal
# documents doesn't reject harmless ones.
SPREAD = {"symbol_share": 0.01, "dup_line_share": 0.1, "repeat_share": 0.05, "word_length": 0.5}
# Groups with fewer documents use the merged sketch of their language.
GROUP_ROWS = 100
SKETCH_SIZE = 800

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
_SPACE = " \t\n\x0b\x0c\r"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice."""
    n = len(words)
    if n < 4:
        return 0
    first: dict[bytes, int] = {}
    code = np.fromiter((first.setdefault(w, i) for i, w in enumerate(words)), np.int64, n)
    pair = np.unique(code[:-2] * n + code[1:-1], return_inverse=True)[1]
    _, of, times = np.unique(pair * n + code[2:], return_inverse=True, return_counts=True)
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift : n - 2 + shift] |= times[of] > 1
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The counts named in ``_COUNTS``; all 0 for a null text."""
    if not text:
        return (0,) * len(_COUNTS)
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [x for x in text.split("\n") if x.strip(_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, _SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
    )


def measures(text: str | Column = "text") -> Column:
    """The counts of a text column as a struct."""

    @F.arrow_udf(", ".join(f"{c} long" for c in _COUNTS))
    def count(texts: pa.Array) -> pa.Array:
        rows = np.array([measure(t.as_py()) for t in texts], np.int64).reshape(-1, len(_COUNTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], _COUNTS)

    return count(text)


def base_failed() -> Column:
    """Too short, or mostly repeated word sequences."""
    return (F.col("n_words") < SHORTEST) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def shares() -> dict[str, Column]:
    """The measures that limits are set for, per word, character or line with a word."""
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {
        "symbol_share": per("n_symbols", "word_chars"),
        "dup_line_share": per("n_dup_lines", "n_lines"),
        "repeat_share": per("n_repeat_words", "n_words"),
        "word_length": per("word_chars", "n_words"),
    }


def limits(measured: DataFrame) -> DataFrame:
    """Upper limit of each measure per ``lang`` and ``source`` (null is a group too)."""
    names = list(shares())
    sketched = measured.groupBy("lang", "source").agg(
        F.count("*").alias("_rows"), *[F.kll_sketch_agg_double(c, SKETCH_SIZE).alias(c) for c in names]
    )
    sketched = stored(sketched, "quality_rules")
    merged = sketched.groupBy("lang").agg(*[F.kll_merge_agg_double(c).alias(f"_all_{c}") for c in names])
    both = sketched.join(small_side(merged.withColumnRenamed("lang", "_lang")), F.col("lang").eqNullSafe(F.col("_lang")))

    def limit(c: str) -> Column:
        sketch = F.when(F.col("_rows") >= GROUP_ROWS, F.col(c)).otherwise(F.col(f"_all_{c}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return high + FENCE * F.greatest(high - low, F.lit(SPREAD[c]))

    return both.select("lang", "source", *[limit(c).alias(f"max_{c}") for c in names])


def judge(docs: DataFrame) -> DataFrame:
    """Measures, limits and verdict (``kept``) of every document.

    ``docs`` needs ``doc_id, text, lang, source``; other columns are ignored.
    One row per input row, repeated ids and rows included; a null text has no
    words and fails the base rules.
    """
    counted = docs.select("doc_id", "lang", "source", measures("text").alias("m")).select("doc_id", "lang", "source", "m.*")
    counted = stored(counted.withColumns(shares()).withColumn("base_failed", base_failed()), "quality_rules")
    found = stored(limits(counted.where(~F.col("base_failed"))), "quality_rules")
    found = found.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    within = F.lit(True)
    for c in shares():
        within = within & F.coalesce(F.col(c) <= F.col(f"max_{c}"), F.lit(True))
    return counted.join(small_side(found), same, "left").withColumn("kept", ~F.col("base_failed") & within).drop("_lang", "_source")


def filter_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    judged = judge(table(spark, source_dir, "documents"))
    return judged.select("doc_id", *_COUNTS[:-1], "base_failed", "kept", "n_lines")
