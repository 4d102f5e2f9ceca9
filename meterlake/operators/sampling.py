"""Reproducible uniform sampling and hold-out marks.

A fixed-size sample without replacement is the ``n`` rows with the smallest
pseudo-random keys. Taking them with one global sort would put every row
through a single task, so one pass first counts the keys by size, halving from
level to level. The levels of the smallest keys that hold ``n`` rows, some
twice as many at most, are kept, and only those candidates are ordered.
The result is exactly the ``n`` smallest keys, whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_63 = float(2**63)


def uniform_key(cols: Sequence[str], seed: int, salt: str = "") -> Column:
    """A value in [0, 1) from a 64-bit hash of ``cols`` with the seed; the same row gives the same value."""
    h = F.xxhash64(F.lit(f"{salt}:{seed}"), *[F.col(f"`{c}`") for c in cols])
    return F.shiftrightunsigned(h, 1).cast("double") / F.lit(_TWO_63)


def copy_number(df: DataFrame, name: str = "_copy") -> DataFrame:
    """``df`` with a number from 1 that tells identical rows apart, the same on any partitioning."""
    counted = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return counted.withColumn(name, F.explode(F.sequence(F.lit(1), F.col("_n").cast("int")))).drop("_n")


def _key_of_copy(cols: Sequence[str], copy: str, seed: int, salt: str) -> Column:
    """The row's key; its repeats get keys of their own."""
    return F.when(F.col(copy) == 1, uniform_key(cols, seed, salt)).otherwise(uniform_key([*cols, copy], seed, salt))


def _level(key: str) -> Column:
    """How often 1 can be halved without falling below the key: 0 for half of all keys, 1 for a quarter, up to 63."""
    return F.floor(-F.log2(F.greatest(F.col(key), F.lit(1.0 / _TWO_63))))


def sample_n(df: DataFrame, n: int = 100_000, seed: int = 42, copy: str | None = None) -> DataFrame:
    """``min(n, rows)`` rows drawn uniformly without replacement, the same for the same seed and input.

    Keys hash every column with the seed, so the draw does not depend on
    partitioning and filters always apply before it. Identical rows are drawn
    independently: ``copy`` names a column, left out of the result, that numbers
    them from 1. Without it they are counted and numbered here.
    """
    if copy is None:
        copy = "_copy"
        df = copy_number(df, copy)
    cols = [c for c in df.columns if c != copy]
    u = "_sample_u"
    keyed = df.withColumn(u, _key_of_copy(cols, copy, seed, "sample"))
    levels = sorted(keyed.groupBy(_level(u).alias("level")).count().collect(), reverse=True)
    if sum(rows for _, rows in levels) <= n:
        return df.drop(copy)
    held = accumulate(rows for _, rows in levels)
    lowest = next(level for (level, _), rows in zip(levels, held) if rows >= n)
    picked = keyed.filter(_level(u) >= lowest).orderBy(F.col(u), *[F.col(f"`{c}`") for c in cols]).limit(n)
    return picked.drop(u, copy)


def holdout_marks(df: DataFrame, cols: Sequence[str], test: float = 0.2, seed: int = 42, copy: str | None = None) -> Column:
    """``is_test``: true for about a ``test`` share of rows, each row independently of the others.

    The mark hashes the row's ``cols`` with the seed under its own salt, so it
    is unrelated to the sampling keys and the same for the same input. ``copy``
    names a column that numbers identical rows from 1, so that each gets a mark
    of its own.
    """
    key = _key_of_copy(cols, copy, seed, "holdout") if copy else uniform_key(cols, seed, "holdout")
    return key < F.lit(float(test))
