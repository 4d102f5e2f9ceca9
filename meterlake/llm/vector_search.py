"""Nearest neighbours by inverted lists with an adaptive dimension scan.

One more component gives all candidates the same length, so that the largest
inner product is the smallest distance. Vectors are then rotated at random: a
block of columns holds about its share of any squared distance. Within the
probed lists, candidates are compared block by block, and after each block a
test abandons those whose distance so far is too large for them to be among the
nearest. What remains is scored exactly on the original vectors.

Candidates are dealt out by a hash of their id and every query visits all parts,
so a list that holds a large share of the vectors is spread like any other.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterlake.llm.tables import stored, table

NEIGHBOURS = 20
# Vectors the list centres are fitted on.
TRAINING_VECTORS = 20_000
# Share of the lists searched per query. Vectors without clusters need about three
# quarters for a recall above 0.95; clustered ones need far fewer.
PROBED = 0.75
COLUMNS = 32
# Standard deviations by which the columns seen may overstate a distance before a
# candidate is abandoned.
DOUBT = 2.0
# Candidates and queries that meet in one group, on average.
GROUP_CANDIDATES, GROUP_QUERIES = 8_192, 4_096


def rotation(dim: int, seed: int = 11) -> np.ndarray:
    """A random rotation."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, dim)))
    return q * np.sign(np.diag(r))


def centres(sample: np.ndarray, lists: int, rounds: int = 8, seed: int = 11) -> np.ndarray:
    """List centres by k-means."""
    rng = np.random.default_rng(seed)
    found = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)].astype(np.float64)
    for _ in range(rounds):
        of = nearest(sample, found, 1)[:, 0]
        n = np.bincount(of, minlength=len(found))
        total = np.stack([np.bincount(of, sample[:, k], len(found)) for k in range(sample.shape[1])], 1)
        found[n > 0] = total[n > 0] / n[n > 0, None]
    return found


def nearest(vectors: np.ndarray, found: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` nearest centres of each vector."""
    n = min(n, len(found))
    far = (found**2).sum(1) - 2 * vectors @ found.T
    return np.argpartition(far, n - 1, axis=1)[:, :n] if n < len(found) else np.tile(np.arange(n), (len(vectors), 1))


def to_probe(queries: np.ndarray, found: np.ndarray, sizes: np.ndarray, least: int, k: int) -> np.ndarray:
    """Which lists each query visits: the ``least`` nearest, and further ones until they hold more than ``k`` vectors."""
    order = np.argsort((found**2).sum(1) - 2 * queries @ found.T, axis=1, kind="stable")
    nearer = np.cumsum(sizes[order], axis=1) - sizes[order]
    visited = np.zeros(order.shape, bool)
    np.put_along_axis(visited, order, (np.arange(len(found)) < least) | (nearer <= k), 1)
    return visited


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Candidates with one more component, which brings all of them to the length ``longest``."""
    return np.hstack([vectors, np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))[:, None]])


def level(vectors: np.ndarray) -> np.ndarray:
    """Queries with one more component, 0."""
    return np.hstack([vectors, np.zeros((len(vectors), 1))])


def scan(
    queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, barred: np.ndarray, turn: np.ndarray, longest: float, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of queries and candidates with their exact inner product: the best ``k`` per query.

    ``queries`` and ``vectors`` are original vectors in double precision, ``ids`` break
    ties, ``barred`` marks pairs to leave out, ``turn`` is the rotation and
    ``longest`` the length of the longest vector.
    """
    q, c = level(queries) @ turn, lifted(vectors, longest) @ turn
    dim = q.shape[1]
    exact = lambda i, j: (queries[i] * vectors[j]).sum(1)
    d = min(COLUMNS, dim)
    seen = (q[:, :d] ** 2).sum(1)[:, None] + (c[:, :d] ** 2).sum(1)[None, :] - 2 * q[:, :d] @ c[:, :d].T
    seen[barred] = np.inf
    # The bar to reach: the k-th best exact product among the most promising so far.
    n = min(8 * k, len(ids))
    start = np.argpartition(seen, n - 1, axis=1)[:, :n]
    reached = exact(np.repeat(np.arange(len(q)), n), start.ravel()).reshape(-1, n)
    reached[np.take_along_axis(barred, start, 1)] = -np.inf
    bar = np.partition(reached, n - k, axis=1)[:, n - k] if n >= k else np.full(len(q), -np.inf)
    # The squared distance that a candidate must not exceed, with room for rounding.
    most = ((queries**2).sum(1) + longest**2) * (1 + 1e-9) - 2 * bar
    allowed = lambda d: most * d / dim * (1 + DOUBT * math.sqrt(2 / d * (1 - d / dim))) + 1e-9 * longest**2
    i, j = np.nonzero((seen <= allowed(d)[:, None]) & ~barred)
    part = seen[i, j]
    while d < dim:
        e = min(d + COLUMNS, dim)
        part = part + ((q[i, d:e] - c[j, d:e]) ** 2).sum(1)
        d = e
        going = part <= allowed(d)[i]
        i, j, part = i[going], j[going], part[going]
    score = exact(i, j)
    order = np.lexsort((ids[j], -score, i))
    i, j, score = i[order], j[order], score[order]
    rank = np.arange(len(i)) - np.searchsorted(i, i)
    return i[rank < k], j[rank < k], score[rank < k]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, v`` of the vectors that take part.

    Left out are null ids, null or zero vectors, those with a null or
    non-finite component, and those of another length than most. Of rows with
    the same id one takes part.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    v = F.col("embedding").cast("array<double>")
    good = vectors.where("vec_id is not null and size(embedding) > 0").select("vec_id", v.alias("v"))
    good = good.where(F.forall("v", finite) & F.exists("v", lambda x: x != 0)).groupBy("vec_id").agg(F.min("v").alias("v"))
    good = stored(good, "vector_search")
    sizes = good.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("v") == (sizes["n"] if sizes else 0))


def search(vectors: DataFrame, every: int = 20, k: int = NEIGHBOURS, probed: float = PROBED) -> DataFrame:
    """The ``k`` largest inner products found for each vector whose id is divisible by ``every``.

    Returns ``query_id, rank, vec_id, score``, ranked from 1 by score and then by
    smaller id. List centres are fitted on at most ``TRAINING_VECTORS`` vectors;
    all vectors are indexed. With ``probed`` = 1 every list is searched.
    """
    good = usable(vectors)
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    n, longest = good.agg(F.count("*"), F.max(norm)).first()
    if not n:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    drawn = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_VECTORS).select("v").toArrow().column("v").combine_chunks()
    sample = drawn.flatten().to_numpy().reshape(len(drawn), -1)
    turn = rotation(sample.shape[1] + 1)
    found = centres(lifted(sample, longest), max(1, int(2 * math.sqrt(n))))
    probes = math.ceil(probed * len(found))

    def listed(batches):
        for b in batches:
            if b.num_rows:
                v = b.column("v").flatten().to_numpy().reshape(b.num_rows, -1)
                lists = nearest(lifted(v, longest), found, 1)[:, 0]
                yield pa.record_batch({"vec_id": b.column("vec_id"), "v": b.column("v"), "list": pa.array(lists, pa.int32())})

    good = stored(good.mapInArrow(listed, "vec_id long, v array<double>, list int"), "vector_search")
    sizes = np.zeros(len(found), np.int64)
    for r in good.groupBy("list").count().collect():
        sizes[r["list"]] = r["count"]

    is_query = F.pmod("vec_id", F.lit(every)) == 0
    parts = lambda rows, size: F.lit(max(1, math.ceil(rows / size)))
    of_c, of_q = parts(n, GROUP_CANDIDATES), parts(good.where(is_query).count(), GROUP_QUERIES)
    own = lambda of: F.pmod(F.xxhash64("vec_id"), of).cast("int")
    every_part = lambda of: F.explode(F.sequence(F.lit(0), of - 1))
    left = good.select(own(of_c).alias("c"), "*").select("*", every_part(of_q).alias("q"))
    right = good.where(is_query).select(own(of_q).alias("q"), "*").select("*", every_part(of_c).alias("c"))

    def compare(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": np.zeros(0, int), "vec_id": np.zeros(0, int), "score": np.zeros(0)})]
        if len(candidates) and len(queries):
            ids, lists, c = candidates["vec_id"].to_numpy(), candidates["list"].to_numpy(), np.stack(candidates["v"])
            for at in range(0, len(queries), 256):
                part = queries.iloc[at : at + 256]
                query_ids, q = part["vec_id"].to_numpy(), np.stack(part["v"])
                barred = ~to_probe(level(q), found, sizes, probes, k)[:, lists] | (query_ids[:, None] == ids[None, :])
                i, j, score = scan(q, c, ids, barred, turn, longest, k)
                out.append(pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[j], "score": score}))
        return pd.concat(out)

    best = left.groupBy("c", "q").cogroup(right.groupBy("c", "q")).applyInPandas(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every 20th vector of ``embeddings``."""
    return search(table(spark, source_dir, "embeddings"))
