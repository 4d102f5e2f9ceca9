"""A manifest that proves which rows a data set holds: a tree of digests with a proof for every row.

Rows are the leaves. Within each part of the data (a language, say) up to ``FAN``
consecutive nodes become one parent, level by level, until one is left; the parts'
top nodes, in order, become one root in the same way. Who knows the root can check
a single row with its proof: the siblings met on the way up.

The tree is computed by time-forward processing. Nodes are labelled level by
level, and a priority queue ordered by label holds every digest until its parent's
turn. A backward sweep in the opposite order then hands each child its parent's
proof with the child's siblings in front. Each task sweeps ``LEVELS`` levels of one
block of at most ``FAN ** LEVELS`` nodes; between blocks the messages travel in
tables that Spark sorts and spills, so no part of the tree has to fit anywhere whole.

Null values count as missing, not as empty. Repeated rows are leaves of their own.
An empty table has no root and gives no rows.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.tables import stored

FAN = 8
LEVELS = 4

PROOF = "array<struct<place:int,siblings:string>>"
_STEP = pa.struct([("place", pa.int32()), ("siblings", pa.string())])
_KEYS = ("_tree", "_block")


def row_digest(*columns: str) -> Column:
    """SHA-256 over the columns' values, each as its number of UTF-8 bytes, ``:`` and its text; ``-`` for null."""
    text = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def joined(digests: list[str]) -> str:
    """The parent's digest."""
    return sha256("".join(digests).encode()).hexdigest()


def forward(leaves: list[str], levels: int) -> dict[tuple[int, int], str]:
    """Digests of all nodes up to ``levels`` above the leaves, by (level, number), in the order of these labels."""
    digests = {(0, i): digest for i, digest in enumerate(leaves)}
    queue = [((1, i // FAN), i, digest) for i, digest in enumerate(leaves)]
    while queue[0][0][0] <= levels:
        label, children = queue[0][0], []
        while queue and queue[0][0] == label:
            children.append(heappop(queue)[2])
        level, number = label
        digests[label] = joined(children)
        heappush(queue, ((level + 1, number // FAN), number, digests[label]))
    return digests


def backward(digests: dict[tuple[int, int], str], proof: list[tuple[int, str]]) -> list[list[tuple[int, str]]]:
    """The leaves' proofs, given that of the top node: steps of a node's place and its siblings' digests."""
    queue, found = [], []
    for level, number in reversed(digests):
        if queue:
            proof = heappop(queue)[2]
        if level == 0:
            found.append(proof)
            continue
        first = number * FAN
        children = [digests[level - 1, i] for i in range(first, first + FAN) if (level - 1, i) in digests]
        for i in range(len(children)):
            step = (i, "".join(children[:i] + children[i + 1 :]))
            heappush(queue, (1 - level, -first - i, [step, *proof]))
    return found[::-1]


def numbered(rows: DataFrame, tree: Column, order: list[str]) -> DataFrame:
    """``rows`` with their tree, ``_place`` in it from 0 on and the tree's ``_height``; sorted in parts, not in one task.

    Sorted parts are written with each row's part and position. Few rows, one
    per part and tree, then tell how many rows of a tree lie in earlier parts.
    """
    placed = stored(rows.withColumn("_tree", tree).withColumn("_tie", F.monotonically_increasing_id()), "manifest")
    ranked = placed.repartitionByRange("_tree", *order, "_tie").sortWithinPartitions("_tree", *order, "_tie").drop("_tie")
    ranked = stored(ranked.withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()), "manifest")
    counts = ranked.groupBy("_tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy("_tree")
    total, earlier = F.sum("_n").over(whole), F.sum("_n").over(whole.orderBy("_part")) - F.col("_n")
    # A tree of n leaves is as high as n - 1 has digits to the base FAN.
    height = F.when(total > 1, F.length(F.conv((total - 1).cast("string"), 10, FAN))).otherwise(0)
    shifts = counts.select(F.col("_tree").alias("_t"), F.col("_part").alias("_p"), (earlier - F.col("_first")).alias("_shift"), height.alias("_height"))
    same = (F.col("_part") == F.col("_p")) & F.col("_tree").eqNullSafe(F.col("_t"))
    return ranked.join(shifts, same).withColumn("_place", F.col("_at") + F.col("_shift")).drop("_t", "_p", "_part", "_at", "_shift")


def blocks(nodes: DataFrame):
    """Nodes dealt to blocks whose parents, ``LEVELS`` up, are one node."""
    return nodes.withColumn("_block", F.expr(f"_place div {FAN**LEVELS}")).groupBy(*_KEYS)


def raised(nodes: DataFrame) -> DataFrame:
    """The top node of every block: its ``_tree``, ``_place``, ``_digest`` and the ``_height`` still above it."""
    tree = nodes.schema["_tree"].dataType.simpleString()

    def sweep(block: pa.Table) -> pa.Table:
        block = block.sort_by("_place")
        height = block["_height"][0].as_py()
        levels = min(height, LEVELS)
        top = forward(block["_digest"].to_pylist(), levels)[levels, 0]
        place = pa.array([block["_block"][0].as_py()], pa.int64())
        return pa.table({"_tree": block["_tree"][:1], "_place": place, "_digest": [top], "_height": pa.array([height - levels], pa.int32())})

    small = nodes.select("_tree", "_place", "_digest", F.col("_height").cast("int"))
    return blocks(small).applyInArrow(sweep, f"_tree {tree}, _place long, _digest string, _height int")


def proved(nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """``nodes`` with the ``_roots`` above them and their ``_proof``, handed down from the tops of their blocks."""
    names = [f.name for f in nodes.schema] + ["_block"]

    def sweep(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("_place")
        above = [(s["place"], s["siblings"]) for s in top["_proof"][0].as_py()]
        digests = forward(block["_digest"].to_pylist(), min(block["_height"][0].as_py(), LEVELS))
        proofs = backward(digests, above)
        steps = pa.StructArray.from_arrays([pa.array([s[k] for p in proofs for s in p], _STEP[k].type) for k in (0, 1)], fields=list(_STEP))
        ends = [0]
        for p in proofs:
            ends.append(ends[-1] + len(p))
        roots = pa.array([top["_roots"][0].as_py()] * len(proofs), pa.list_(pa.string()))
        return block.select(names).append_column("_roots", roots).append_column("_proof", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps))

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema] + ["_block long", "_roots array<string>", f"_proof {PROOF}"]
    tops = tops.select("_tree", F.col("_place").alias("_block"), "_roots", "_proof").groupBy(*_KEYS)
    return blocks(nodes).cogroup(tops).applyInArrow(sweep, ", ".join(fields)).drop("_block")


def grown(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the tops of their blocks, the tops of these, and so on up to one node per tree."""
    stages = [nodes]
    height = nodes.agg(F.max("_height")).first()[0] or 0
    for _ in range(max(1, -(-height // LEVELS))):
        stages.append(stored(raised(stages[-1]), "manifest"))
    return stages


def sealed(rows: DataFrame, part: str, order: list[str], digest: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot`` (their part's top node), ``root`` and ``proof``.

    ``digest`` names the column with each row's digest. Leaves of a part are in
    the order of the columns ``order``, nulls first, equal ones by digest; so are
    the parts by their value. Other columns are kept as they are; they may not be
    named ``subroot``, ``root`` or ``proof``.
    """
    leaves = numbered(rows.withColumn("_digest", F.col(digest)), F.col(part), [*order, "_digest"])
    parts = grown(leaves)
    tops = parts[-1].select(F.col("_tree").alias("_of"), "_digest")
    whole = grown(numbered(tops, F.lit(0), ["_of"]))
    above = whole[-1].withColumn("_roots", F.array("_digest")).withColumn("_proof", F.array().cast(PROOF))
    for nodes in reversed(whole[:-1]):
        above = proved(nodes, above)
    above = above.select(F.col("_of").alias("_tree"), F.lit(0).cast("long").alias("_place"), F.concat(F.array("_digest"), "_roots").alias("_roots"), "_proof")
    for nodes in reversed(parts[:-1]):
        above = proved(nodes, above)
    return above.select(*rows.columns, F.col("_roots")[0].alias("subroot"), F.col("_roots")[1].alias("root"), F.col("_proof").alias("proof"))


def folded(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to; the true root only for an unchanged row."""
    width = len(joined([]))

    def step(below: Column, s: Column) -> Column:
        cut = s["place"] * width
        return F.sha2(F.concat(F.substring(s["siblings"], F.lit(1), cut), below, F.substr(s["siblings"], cut + 1)), 256)

    return F.aggregate(proof, digest, step)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings' digests of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(proof["siblings"], ""), 256)
