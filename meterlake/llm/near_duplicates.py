"""Near-duplicate documents by ProbMinHash.

A document is a probability distribution over its five-word shingles. Every
shingle sends arrivals of a Poisson process, at a rate equal to its share, to
random registers; a register keeps the shingle that arrives first. Two
documents agree on a register with a probability equal to their probability
Jaccard similarity. A shingle stops as soon as its next arrival is later than
all registers, so most shingles cost one step.

Groups of registers (bands) bring likely pairs together, pairs are verified on
the full texts, and linked texts form a class. Equal texts are one node from the
start. The members of a band's bucket are compared with the one that meets most
texts in all its buckets, which in a group of altered copies is the original.
Where a bucket still holds several classes, all pairs of different classes are
compared. In a small bucket the registers estimate a pair's similarity first, and
texts are only fetched where the estimate leaves a link possible. A large bucket
is dealt out in groups so that every two members meet in one; a group reads each
text once, and two texts already linked through others are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import ngrams
from meterlake.llm.tables import stored, table
from meterlake.operators.joins import small_side

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5
# Largest bucket whose pairs are listed one by one.
SMALL = 16
# Members and characters of a part of a larger bucket; two parts meet in a group.
PART_TEXTS, PART_CHARS = 256, 1 << 21
# Standard deviations by which a pair's estimate may fall short of the threshold; about one weakest link in 10,000 falls shorter.
SLACK = 4

_STEP = np.uint64(0x9E3779B97F4A7C15)
_OWNER = np.uint64(0xD6E8FEB86659FD93)


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes, the position of their text and how often they occur in it.

    A text of fewer than five words is one shingle; one without words has none.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    words, start = ngrams.word_hashes(ngrams.codepoints("\n".join(texts) + "\n"))
    of = np.searchsorted(np.cumsum(lengths), start, side="right")
    per_text = np.bincount(of, minlength=len(texts))
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS - 1, np.uint64)])
    owner = np.concatenate([of, np.full(SHINGLE_WORDS - 1, -1)])
    n = len(words)
    h = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        h = ngrams.mixed(h + np.where(owner[k : n + k] == of, padded[k : n + k], np.uint64(0)) + _STEP)
    place = np.arange(n) - (np.cumsum(per_text) - per_text)[of]
    whole = place < np.maximum(per_text - SHINGLE_WORDS + 1, 1)[of]
    h, of = h[whole], of[whole]
    _, at, times = np.unique(ngrams.mixed(h ^ (of.astype(np.uint64) * _OWNER)), return_index=True, return_counts=True)
    return h[at], of[at], times


def signatures(texts: list[str], registers: int = BANDS * ROWS) -> np.ndarray:
    """One row of register contents per text; all 0 for a text without words."""
    h, of, times = shingles(texts)
    total = np.bincount(of, times, len(texts))
    rate = times / total[of]
    first = np.full(len(texts) * registers, np.inf)
    holder = np.zeros(len(texts) * registers, np.uint64)
    clock, step = np.zeros(len(h)), np.zeros(1, np.uint64)
    while len(h):
        step = step + _STEP
        draw = ngrams.mixed(h + step)
        clock = clock - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)) / rate
        slot = of * registers + (ngrams.mixed(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, slot, clock)
        won = clock == first[slot]
        holder[slot[won]] = h[won]
        latest = first.reshape(-1, registers).max(1)
        going = clock < latest[of]
        h, of, rate, clock = h[going], of[going], rate[going], clock[going]
    return holder.reshape(-1, registers)


def blocks(sizes: list[int]) -> Iterator[slice]:
    """Ranges of texts with these lengths, of about ``ngrams.BLOCK`` characters each."""
    start = size = 0
    for i, n in enumerate(sizes, 1):
        size += n
        if size >= ngrams.BLOCK or i == len(sizes):
            yield slice(start, i)
            start, size = i, 0


def bands(texts: list[str | None]) -> tuple[list[np.ndarray | None], list[bytes | None]]:
    """Band keys and sketch (one byte of each register) per text; None for a text without words."""
    texts = [t or "" for t in texts]
    keys: list[np.ndarray | None] = []
    sketches: list[bytes | None] = []
    for part in blocks(list(map(len, texts))):
        flat = signatures(texts[part])
        sig = flat.reshape(-1, BANDS, ROWS)
        key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), sig.shape[:2])
        for k in range(ROWS):
            key = ngrams.mixed(key * _OWNER + sig[:, :, k])
        filled = flat.any(1)
        keys += [k.view(np.int64) if any_ else None for k, any_ in zip(key, filled)]
        sketches += [x.tobytes() if any_ else None for x, any_ in zip(flat.astype(np.uint8), filled)]
    return keys, sketches


def similarities(a: list[str], b: list[str]) -> np.ndarray:
    """Probability Jaccard similarity of the shingle distributions of each pair of texts, exactly."""
    h, of, times = shingles([*a, *b])
    return _compared(h, of, times / np.bincount(of, times, 2 * len(a))[of], len(a))


def _compared(h: np.ndarray, of: np.ndarray, share: np.ndarray, n: int) -> np.ndarray:
    """``similarities`` of ``n`` pairs by their shingles: pair ``i`` is made of texts ``i`` and ``n + i``."""
    names, at = np.unique(ngrams.mixed(h ^ ((of % n).astype(np.uint64) * _OWNER)), return_inverse=True)
    p = np.zeros((2, len(names)))
    p[of // n, at] = share
    pair = np.zeros(len(names), np.int64)
    pair[at] = of % n
    # For a common shingle x, the sum over all y of max(pa(y)/pa(x), pb(y)/pb(x)):
    # the first term is larger where pa/pb is larger at y than at x.
    with np.errstate(divide="ignore"):
        order = np.lexsort((p[0] / p[1], pair))
    pair, before = pair[order], p[:, order].cumsum(1) - p[:, order]
    before -= before[:, np.searchsorted(pair, pair)]
    both = (p[:, order] > 0).all(0)
    pa_, pb_ = p[:, order][:, both]
    return np.bincount(pair[both], 1 / ((1 - before[0, both]) / pa_ + before[1, both] / pb_), n).round(9)


def similarity(a: str, b: str) -> float:
    """Probability Jaccard similarity of two texts; 0 if one has no words."""
    return float(similarities([a], [b])[0])


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each ``node`` of an edge list ``a, b`` is linked to.

    Alternates two steps that hang neighbours on ever smaller nodes, until
    nothing changes. Each round is written to the shared folder.
    """

    def oriented(df: DataFrame) -> DataFrame:
        return df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = stored(oriented(edges), "near_duplicates")
    before, now = None, state(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = oriented(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(smallest.select("a", F.col("m").alias("b")))
        links = stored(oriented(small), "near_duplicates")
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def joining(texts: list[str], classes: np.ndarray, parts: np.ndarray, earlier: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links (pairs of positions) that connect all texts which pairs of ``threshold`` or more connect.

    Texts of the same class count as connected. Those of one part are compared
    with each other; if there are two parts, only those of the first with those of
    the second. Pairs that agree in a column of ``earlier`` are left out.
    """
    n, classes = len(texts), classes.copy()
    read = [(part.start, shingles(texts[part])) for part in blocks(list(map(len, texts)))]
    h, of, times = (np.concatenate(x) for x in zip(*[(h, of + start, times) for start, (h, of, times) in read]))
    order = np.argsort(of, kind="stable")
    h, of, times = h[order], of[order], times[order]
    share = times / np.bincount(of, times, n)[of]
    names, ids = np.unique(h, return_inverse=True)
    start = np.searchsorted(of, np.arange(n + 1))
    own = np.zeros(len(names))
    place = parts if parts.min() < parts.max() else np.arange(n)

    def rows(of_texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the shingles of these texts are, and whose they are."""
        size = start[of_texts + 1] - start[of_texts]
        whose = np.repeat(np.arange(len(of_texts)), size)
        return np.arange(len(whose)) + (start[of_texts] - np.cumsum(size) + size)[whose], whose

    links = []
    for i in range(n):
        others = np.flatnonzero((place > place[i]) & (classes != classes[i]))
        others = others[~(earlier[others] == earlier[i]).any(1)]
        if not len(others):
            continue
        mine = slice(start[i], start[i + 1])
        at, whose = rows(others)
        own[ids[mine]] = share[mine]
        a, b = own[ids[at]], share[at]
        own[ids[mine]] = 0
        # No pair is more similar than its common share, nor than the larger
        # shares of its common shingles divided by those of all shingles.
        common = np.bincount(whose, np.minimum(a, b), len(others))
        larger = np.bincount(whose, np.where(a > 0, np.maximum(a, b), 0), len(others))
        bound = np.minimum(common, larger / (2 - common))
        others = others[np.argsort(-bound, kind="stable")][: int((bound >= threshold - 1e-9).sum())]
        # One link to a class is enough, so its likeliest member comes first.
        for one_each in (True, False):
            chosen = np.unique(classes[others], return_index=True)[1] if one_each else np.arange(len(others))
            tried = others[chosen]
            if len(tried):
                (at, whose), (at_i, whose_i) = rows(tried), rows(np.full(len(tried), i))
                both = np.concatenate([at_i, at])
                alike = _compared(h[both], np.concatenate([whose_i, whose + len(tried)]), share[both], len(tried)) >= threshold
                for j in tried[alike]:
                    if classes[j] != classes[i]:
                        links.append((i, int(j)))
                        classes[classes == classes[j]] = classes[i]
            others = np.delete(others, chosen)
            others = others[classes[others] != classes[i]]
    return links


def _mixed(members: DataFrame) -> DataFrame:
    """Buckets with texts of several classes, and the member of each that meets most texts."""
    best = F.max(F.struct("met", "text_key", "root")).alias("best")
    return members.groupBy("bucket").agg(best, F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")


def _pairs(members: DataFrame, leaders: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of members and leaders (``bucket, leader, leader_root``) of a bucket that are of different classes."""
    pairs = members.join(leaders, "bucket").where("root <> leader_root")
    return pairs.select(F.least("text_key", "leader").alias("a"), F.greatest("text_key", "leader").alias("b")).distinct()


def _joined(members: DataFrame, sketches: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links ``a, b`` that connect what is similar in each of these buckets.

    Every two members of different classes are compared in the first bucket they
    share: both are in one part of it, or their two parts meet in a group.
    """

    def link(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        keys = group.column("text_key").to_pylist()
        classes = group.column("root").combine_chunks().dictionary_encode().indices.to_numpy()
        earlier = np.array(group.column("earlier").to_pylist(), np.int64).reshape(len(keys), -1)
        found = joining(group.column("text").to_pylist(), classes, group.column("part").to_numpy(), earlier, threshold)
        a, b = ([pick(keys[i], keys[j]) for i, j in found] for pick in (min, max))
        return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})

    parts = F.least("n", F.ceil(F.greatest(F.col("n") / PART_TEXTS, F.col("chars") / PART_CHARS))).cast("int")
    dealt = members.join(_mixed(members).select("bucket"), "bucket", "left_semi").withColumn("parts", parts)
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("text_key"), "parts").cast("int"))
    dealt = dealt.join(sketches.select("text_key", "bands"), "text_key").join(texts, "text_key")
    earlier = F.slice("bands", F.lit(1), F.array_position("bands", F.col("bucket")).cast("int") - 1).alias("earlier")
    dealt = dealt.select("bucket", "text_key", "root", "text", "part", earlier, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    dealt = dealt.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("other")
    return dealt.groupBy("bucket", "low", "high").applyInArrow(link, "a binary, b binary")


def _likely(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose sketches agree often enough for a similarity of ``threshold``."""
    registers = BANDS * ROWS
    least = registers * threshold - SLACK * (registers * threshold * (1 - threshold)) ** 0.5

    @F.arrow_udf("boolean")
    def agree(a: pa.Array, b: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(v.to_pylist()), np.uint8).reshape(-1, registers) for v in (a, b))
        return pa.array((x == y).sum(1) >= least)

    first = sketches.select(F.col("text_key").alias("a"), F.col("sketch").alias("sketch_a"))
    second = sketches.select(F.col("text_key").alias("b"), F.col("sketch").alias("sketch_b"))
    return pairs.join(first, "a").join(second, "b").where(agree("sketch_a", "sketch_b")).select("a", "b")


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    @F.arrow_udf("double")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        x, y = a.to_pylist(), b.to_pylist()
        found = [similarities(x[part], y[part]) for part in blocks([len(s) + len(t) for s, t in zip(x, y)])]
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    first = texts.select(F.col("text_key").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("text_key").alias("b"), F.col("text").alias("text_b"))
    full = pairs.join(first, "a").join(second, "b")
    return full.select("a", "b", alike("text_a", "text_b").alias("similarity")).where(F.col("similarity") >= threshold)


def _linked(members: DataFrame, sketches: DataFrame, texts: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Links ``a, b`` between texts that share a bucket, and the ``root`` of each linked ``node``.

    ``members`` has ``text_key, bucket, n, chars, met``: a bucket has ``n`` members
    with ``chars`` characters, ``met`` counts the texts met in all buckets.
    """

    def verified(pairs: DataFrame) -> DataFrame:
        likely = stored(_likely(pairs, sketches, threshold), "near_duplicates")
        return stored(_verified(likely, texts, threshold).select("a", "b"), "near_duplicates")

    alone = members.withColumn("root", F.col("text_key"))
    best = _mixed(alone).select("bucket", F.col("best.text_key").alias("leader"), F.col("best.root").alias("leader_root"))
    first = verified(_pairs(alone, best))
    roots = connected(first)
    rooted = members.join(roots, F.col("text_key") == F.col("node"), "left").withColumn("root", F.coalesce("root", "text_key")).drop("node")
    rooted = stored(rooted, "near_duplicates")
    small = rooted.where(F.col("n") <= SMALL)
    every = small.select("bucket", F.col("text_key").alias("leader"), F.col("root").alias("leader_root"))
    large = _joined(rooted.where(F.col("n") > SMALL), sketches, texts, threshold)
    more = stored(verified(_pairs(small, every)).unionByName(large).distinct(), "near_duplicates")
    return first.unionByName(more), connected(more.unionByName(roots.toDF("a", "b")))


def text_key(text: str | Column = "text") -> Column:
    """Key of a distinct text; null and empty texts have none."""
    return F.when(F.length(text) > 0, F.unhex(F.md5(text)))


def classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Classes of near-duplicate texts: ``text_key, root, class_id, first_id, n_links``.

    One row per distinct text. ``root``, one of its text keys, identifies a class.
    ``class_id`` is the smallest ``doc_id`` of the class, which other classes share
    where ids are missing or repeated, and ``first_id`` the smallest with this very text; ``n_links`` counts
    the other texts it was found similar to. Texts without words are absent.
    """

    @F.arrow_udf("struct<bands: array<long>, sketch: binary>")
    def signed(texts: pa.Array) -> pa.Array:
        keys, sketches = bands(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary())], ["bands", "sketch"])

    keyed = docs.where(F.length("text") > 0).select("doc_id", text_key().alias("text_key"), F.length("text").alias("size"), signed("text").alias("signed"))
    # Filtered once written: a filter on signatures that are still to be computed would compute them again.
    keyed = stored(keyed.select("doc_id", "text_key", "size", "signed.*"), "near_duplicates").where("bands is not null")
    firsts = keyed.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), *[F.any_value(c).alias(c) for c in ("size", "bands", "sketch")])
    members = firsts.select("text_key", "size", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("size").alias("chars")).where("n > 1")
    members = stored(members.drop("size").join(shared, "bucket"), "near_duplicates")
    wanted = members.groupBy("text_key").agg(F.sum("n").alias("met"))
    members = stored(members.join(wanted, "text_key"), "near_duplicates")
    sketches = stored(firsts.join(wanted, "text_key", "left_semi").select("text_key", "first_id", "sketch", "bands"), "near_duplicates")
    needed = sketches.select("text_key", "first_id")
    source = docs.select(F.col("doc_id").alias("first_id"), "text")
    texts = source.join(small_side(needed), source["first_id"].eqNullSafe(needed["first_id"])).where(text_key() == F.col("text_key"))
    texts = stored(texts.select("text_key", "text").dropDuplicates(["text_key"]), "near_duplicates")
    links, roots = _linked(members, sketches, texts, threshold)
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
    joined = (
        firsts.drop("size", "bands", "sketch")
        .join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
        .join(degree.withColumnRenamed("node", "text_key"), "text_key", "left")
        .withColumn("root", F.coalesce("root", "text_key"))
    )
    smallest = joined.where("n_links is not null").groupBy("root").agg(F.min("first_id").alias("class_id"))
    joined = joined.join(smallest, "root", "left").withColumn("class_id", F.coalesce("class_id", "first_id"))
    return joined.select("text_key", "root", "class_id", "first_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document left of every class: the one with the smallest ``doc_id``.

    All columns are kept. Documents without words stay; rows that repeat one
    another in id and text stay once.
    """
    found = classes(docs.select("doc_id", "text"))
    first = F.min(F.struct(F.isnull("first_id").alias("no_id"), "first_id", "text_key")).alias("_first")
    winner = found.groupBy("root").agg(first).select(F.col("root").alias("_root"), "_first")
    found = found.join(winner, F.col("root") == F.col("_root"))
    found = found.select(F.col("text_key").alias("_key"), F.col("first_id").alias("_id"), (F.col("text_key") == F.col("_first.text_key")).alias("_wins"))
    found = stored(found, "near_duplicates")
    keyed = docs.withColumn("_text_key", text_key())
    joined = keyed.join(found, F.col("_text_key") == F.col("_key"), "left")
    stays = F.col("_key").isNull() | (F.col("_wins") & F.col("doc_id").eqNullSafe(F.col("_id")))
    kept = joined.where(stays).withColumn("_text_key", F.coalesce("_text_key", F.encode(F.concat(F.lit("id "), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))  , "utf-8")))
    return kept.dropDuplicates(["_text_key", "doc_id"]).select(*docs.columns)


def classify_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class of every document: ``doc_id, class_id, n_links``; equal and near-equal texts share a class.

    One row per row of ``documents``, repeated rows included. A null, empty or
    blank text is a class of its own.
    """
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    found = stored(classes(docs), "near_duplicates")
    out = docs.select("doc_id", text_key().alias("text_key")).join(found, "text_key", "left")
    return out.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
