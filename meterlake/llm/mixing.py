"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents that is served at the rate of its
target. A document's virtual finish time is the number of words its source has
delivered up to its end, divided by the source's target. Taking documents in
the order of these times until the word budget is spent serves every source in
proportion to its target; a queue that runs empty starts over, up to a fixed
number of passes. Documents are ordered by the time at which half of them was
delivered, so that the last one of a source is taken or left, whichever brings
the source nearer to its target.

Running totals over a source, or over everything, never sort a whole group in
one task: rows fall into buckets of their order, the buckets' sums are added up,
and only the rows within a bucket are ordered together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterlake.llm.tables import stored, table
from meterlake.operators.joins import small_side

# Runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in code point order, repeating.
WEIGHTS = (1, 2, 3)
# How often a document may be taken.
PASSES = 3
# How often sources are brought nearer to their targets by short documents.
CORRECTIONS = 2
# Rows ordered together in one task, on average.
BUCKET_ROWS = 20_000


def words_in(text: str | Column = "text") -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, passes: int = PASSES) -> dict[str | None, float]:
    """Words wanted of each source; together as many as all sources hold.

    Sources share the total by their weights. No target exceeds ``passes``
    times its source's size: what is above is shared again among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = float(sum(sizes.values())), list(order), {}
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if share * weight[s] > passes * sizes[s]]
        for s in full or open_:
            out[s] = float(passes * sizes[s]) if full else share * weight[s]
            left -= out[s]
        open_ = [s for s in open_ if s not in out] if full else []
    return out


def running_total(df: DataFrame, group: list[str], position: Column, order: list[str], value: str, name: str, buckets: int) -> DataFrame:
    """``df`` with the sum of ``value`` up to and including each row as column ``name``.

    ``position`` (0 to below 1) must rise with ``order`` within the group.
    """
    marked = df.withColumn("_bucket", F.floor(position * buckets).cast("int"))
    keys = [*group, "_bucket"]
    sums = marked.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = marked.withColumn("_within", F.sum(value).over(within)).join(before, keys)
    return summed.withColumn(name, F.col("_before") + F.col("_within")).drop("_bucket", "_before", "_within")


def mix(sized: DataFrame, seed: int = 17, place: str = "doc_id") -> DataFrame:
    """Decide how often each document is taken.

    ``sized`` has ``doc_id``, ``source`` and ``size`` (words) and may hold more
    columns, which are kept unless named like an added one. Added are
    ``source_size``, ``target`` and ``taken`` (words, repeats counted). A source
    misses its target by half a document at most, and by much less if it also has
    short ones, which then make up for it.
    Null ids and sources are values like any other; documents without words take 0.
    A hash of column ``place`` shuffles the documents. Where ids may be missing or
    repeated it should be another column, since rows of one place are sorted by one task.
    """
    spark = sized.sparkSession
    per_source = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    size_of = {r["source"]: r["size"] for r in per_source}
    wanted = targets(size_of)
    budget = float(sum(size_of.values()))
    buckets = 1 + max([r["rows"] for r in per_source], default=0) // BUCKET_ROWS
    listed = spark.createDataFrame(
        [(i, s, size_of[s], wanted[s]) for i, s in enumerate(size_of)], "_source int, _name string, source_size long, target double"
    )
    queued = (
        sized.drop("source_size", "target", "taken")
        .join(small_side(listed), F.col("source").eqNullSafe(F.col("_name")))
        .withColumn("_turn", F.xxhash64(F.lit(seed), place))
    )
    position = F.col("_turn") / float(1 << 64) + 0.5
    position = F.least(position, F.lit(1 - 1e-9))
    queued = running_total(queued, ["_source"], position, ["_turn", "doc_id", "size"], "size", "_served", buckets)

    half_done = lambda turn: ((turn - 1) * F.col("source_size") + F.col("_served") - F.col("size") / 2) / F.nullif("target", F.lit(0.0))
    queued = stored(queued, "mixing")
    turns = queued.where("size > 0").select("size", F.explode(F.sequence(F.lit(1), F.lit(PASSES))).alias("_pass"), "source_size", "_served", "target")
    turns = turns.select("size", half_done(F.col("_pass")).alias("time"))
    cut = cut_at(turns, budget, PASSES * buckets * max(len(size_of), 1))
    times = sum(F.when((half_done(F.lit(p)) <= cut) & (F.col("size") > 0), 1).otherwise(0) for p in range(1, PASSES + 1))
    even = queued.withColumn("_times", times)
    for _ in range(CORRECTIONS):
        even = stored(made_even(even, position, buckets), "mixing")
    return even.withColumn("taken", F.col("_times") * F.col("size")).drop("_source", "_name", "_turn", "_served", "_times")


def made_even(queued: DataFrame, position: Column, buckets: int) -> DataFrame:
    """Bring sources nearer to their targets: short documents are taken once more, or once less, until the gap is filled.

    A document is short if it fills at most half of its source's gap, so that at
    least half of the gap goes wherever there are enough of them.
    """
    missing = F.first("target") - F.sum(F.col("_times") * F.col("size"))
    gaps = queued.groupBy("_source").agg(missing.alias("_gap")).withColumnRenamed("_source", "_of")
    near = queued.join(small_side(gaps), F.col("_source") == F.col("_of")).drop("_of")
    room = F.when(F.col("_gap") > 0, F.col("_times") < PASSES).otherwise(F.col("_times") > 0)
    short = room & (F.col("size") * 2 <= F.abs("_gap"))
    filled = running_total(near.withColumn("_step", F.when(short, F.col("size")).otherwise(0)), ["_source"], position, ["_turn", "doc_id", "size"], "_step", "_filled", buckets)
    change = F.when((F.col("_step") > 0) & (F.col("_filled") <= F.abs("_gap")), F.signum("_gap").cast("int")).otherwise(0)
    return filled.withColumn("_times", F.col("_times") + change).drop("_gap", "_step", "_filled")


def cut_at(turns: DataFrame, budget: float, buckets: int) -> float:
    """The time at which documents taken in order of ``time`` have used up ``budget``."""
    position = F.col("time") / (1 + F.col("time"))
    ordered = running_total(turns, [], position, ["time", "size"], "size", "total", buckets)
    last = ordered.where(F.col("total") <= budget).agg(F.max("time")).first()[0]
    return float(last or 0.0)


def repeat_to_mix(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: rows left out, or repeated up to ``PASSES`` times.

    All columns are kept. Documents without words are left out.
    """
    key = F.xxhash64("doc_id", "source", "text")
    sized = stored(docs.select("doc_id", "source", words_in("text").alias("size"), key.alias("_key")), "mixing")
    taken = mix(sized, place="_key").where("taken > 0").groupBy("_key").agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("_times"))
    joined = docs.withColumn("_key", key).join(taken, "_key")
    return joined.withColumn("_times", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns)


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes of every document; one row per row of ``documents``."""
    docs = table(spark, source_dir, "documents")
    key = F.xxhash64("doc_id", "source", "text")
    sized = stored(docs.select("doc_id", "source", words_in("text").alias("size"), key.alias("_key")), "mixing")
    return mix(sized, place="_key").select("doc_id", "source", "size", "source_size", "target", "taken")
