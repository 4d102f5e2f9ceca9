"""Passages that repeat over and over, found on a grammar of the text.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are identical) that covers at least ``REPEATS`` periods and ``SHORTEST``
words, and that no neighbouring word extends.

Each text is compressed by Re-Pair: the most frequent pair of neighbours becomes
a new symbol, again and again, so a passage that repeats is stored once. A run
crosses the middle of the smallest symbol that contains it. Each symbol's middle
is therefore searched once, the finds are carried to every place where the
symbol occurs, and those that a longer find of the same period contains go.

Null and blank texts have no words and no runs. Words are parted by ASCII blanks.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORTEST = 6
REPEATS = 4
# How often a text is cut at rare pairs before the rest is compressed.
CUTS = 12

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def words(text: str | None) -> list[bytes]:
    """The words of a text, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def repetitive(text: list) -> Iterator[tuple[int, int]]:
    """Stretches outside which no run lies: all their pairs of neighbours occur ``REPEATS - 1`` times or more.

    A run holds each of its pairs that often, so a rarer pair parts two stretches.
    """
    open_ = [(0, len(text), CUTS)]
    while open_:
        start, end, cuts = open_.pop()
        part = text[start:end]
        count = Counter(zip(part, part[1:]))
        rare = [i for i, pair in enumerate(pairwise(part), start + 1) if count[pair] < REPEATS - 1]
        if rare and cuts:
            open_ += [(a, b, cuts - 1) for a, b in pairwise([start, *rare, end]) if b - a >= SHORTEST]
        elif end - start >= SHORTEST:
            yield start, end


class Grammar:
    """Re-Pair rules of a sequence: symbol ``x`` stands for ``left[x]`` and ``right[x]`` and first occurs at ``first[x]``.

    What is left without a repeated pair is joined level by level into one ``root``.
    """

    def __init__(self, text: list):
        ids = {w: i for i, w in enumerate(dict.fromkeys(text))}
        self.text = [ids[w] for w in text]
        self.size, self.first = [1] * len(ids), [0] * len(ids)
        self.left, self.right = [-1] * len(ids), [-1] * len(ids)
        self.pairs = defaultdict(list)
        for i, pair in enumerate(pairwise(self.text)):
            self.pairs[pair].append(i)
        rest = self._replaced()
        while len(rest) > 1:
            joined = [(self._symbol(a, b, i), i) for (a, i), (b, _) in zip(rest[::2], rest[1::2])]
            rest = joined + rest[len(joined) * 2 :]
        self.root = rest[0][0]

    def _symbol(self, a: int, b: int, at: int) -> int:
        self.left.append(a)
        self.right.append(b)
        self.size.append(self.size[a] + self.size[b])
        self.first.append(at)
        return len(self.size) - 1

    def _replaced(self) -> list[tuple[int, int]]:
        """Replace repeated pairs, the most frequent first; the remaining symbols with their places."""
        n = len(self.text)
        symbol, after, before = list(self.text), list(range(1, n + 1)), list(range(-1, n))
        places = {pair: list(at) for pair, at in self.pairs.items()}
        # Among equally frequent pairs the oldest comes first, which keeps symbols balanced.
        queue = [(-len(at), age, pair) for age, (pair, at) in enumerate(places.items()) if len(at) > 1]
        heapify(queue)
        age = len(places)
        while queue:
            expected, born, pair = heappop(queue)
            a, b = pair
            found, taken = [], -1
            for i in places[pair]:
                if i != taken and symbol[i] == a and after[i] < n and symbol[after[i]] == b:
                    found.append(i)
                    taken = after[i]
            places[pair] = found
            if len(found) < 2:
                continue
            if queue and len(found) < -expected and len(found) < -queue[0][0]:
                heappush(queue, (-len(found), born, pair))
                continue
            x = self._symbol(a, b, found[0])
            fresh = defaultdict(list)
            for i in found:
                j = after[i]
                symbol[i], symbol[j], after[i] = x, -1, after[j]
                if after[i] < n:
                    before[after[i]] = i
                    fresh[x, symbol[after[i]]].append(i)
                if before[i] >= 0:
                    fresh[symbol[before[i]], x].append(before[i])
            for new, at in fresh.items():
                places[new] = sorted(set(at))
                if len(at) > 1:
                    heappush(queue, (-len(places[new]), age, new))
                    age += 1
        rest, i = [], 0
        while i < n:
            rest.append((symbol[i], i))
            i = after[i]
        return rest

    def crossing(self, x: int) -> list[tuple[int, int, int]]:
        """Runs over the middle of ``x``, as far as ``x`` reaches: start within ``x``, length, period.

        The two words at the middle recur a period away on the side where the run
        is longer. A period that an earlier, shorter one already explains is skipped.
        """
        text, start = self.text, self.first[x]
        end, at = start + self.size[x], start + self.size[self.left[x]] - 1
        places = self.pairs[text[at], text[at + 1]]
        found: dict[tuple[int, int], int] = {}

        def stretch(base: int, q: int) -> tuple[int, int]:
            low, high = base, base + 2
            while low > start and text[low - 1] == text[low - 1 + q]:
                low -= 1
            while high + q < end and text[high] == text[high + q]:
                high += 1
            if high + q - low >= max(SHORTEST, REPEATS * q):
                found[low, high + q] = min(q, found.get((low, high + q), q))
            return low, high + q

        k, last = bisect_right(places, at), min(end - 2, at + (end - at) // 2 + 1)
        while k < len(places) and places[k] <= last:
            q = places[k] - at
            k = bisect_right(places, max(at + q, stretch(at, q)[1] - q), k + 1)
        k, last = bisect_left(places, at) - 1, max(start, at - (at + 1 - start) // 2 - 1)
        while k >= 0 and places[k] >= last:
            q = at - places[k]
            k = bisect_left(places, min(at - q, stretch(places[k], q)[0] + q), 0, k) - 1
        return [(low - start, high - low, q) for (low, high), q in found.items()]

    def runs(self) -> list[tuple[int, int, int]]:
        """All runs as start, length, period."""
        own = [self.crossing(x) if self.left[x] >= 0 and self.size[x] >= SHORTEST else [] for x in range(len(self.size))]
        holds = [bool(found) for found in own]
        for x, a in enumerate(self.left):
            holds[x] = holds[x] or (a >= 0 and (holds[a] or holds[self.right[x]]))
        found, open_ = set(), [(self.root, 0)]
        while open_:
            x, at = open_.pop()
            if holds[x]:
                found.update((q, at + low, -length) for low, length, q in own[x])
                if self.left[x] >= 0:
                    open_ += [(self.left[x], at), (self.right[x], at + self.size[self.left[x]])]
        whole, period, reach = [], 0, 0
        for q, low, length in sorted(found):
            if q != period or low - length > reach:
                whole.append((low, -length, q))
                period, reach = q, low - length
        return whole


def find_runs(text: list) -> list[tuple[int, int, int]]:
    """The runs of a list of words as start, length, period, by start and then period."""
    found = [(start + at, length, q) for start, end in repetitive(text) for at, length, q in Grammar(text[start:end]).runs()]
    return sorted(found, key=lambda run: (run[0], run[2]))


def kept_words(text: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats: of each run its first period stays, unless another run repeats it."""
    keep = [True] * len(text)
    for start, length, q in runs:
        keep[start + q : start + length] = [False] * (length - q)
    return [w for w, k in zip(text, keep) if k]


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``periodic``: a text's number of words, its runs by start and period, and the text without their repeats.

    The text without repeats has one blank between words. A column named
    ``periodic`` is replaced. Texts are searched whole, each within one task;
    rows don't meet, so nothing is shuffled.
    """

    @F.arrow_udf(f"n_words bigint, runs {RUNS}, collapsed string")
    def search(texts: pa.Array) -> pa.Array:
        sizes, runs, collapsed = [], [], []
        for t in texts:
            split = words(t.as_py())
            found = find_runs(split)
            sizes.append(len(split))
            runs.append([{"start": s, "length": n, "period": q} for s, n, q in found])
            collapsed.append(b" ".join(kept_words(split, found)).decode("utf-8", "surrogatepass"))
        columns = [pa.array(sizes, pa.int64()), pa.array(runs, _RUNS), pa.array(collapsed, pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])

    return docs.withColumn("periodic", search(text))


def longest(runs: Column) -> Column:
    """The longest run; of equal ones that with the smallest start, then period. Null without runs."""
    first = F.array_min(F.transform(runs, lambda r: F.struct((-r["length"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"))))
    return F.struct(first["start"].alias("start"), (-first["rank"]).alias("length"), first["period"].alias("period"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs its ``text`` has, the longest one, and digests of all runs and of the text without repeats.

    One row per row of ``docs``; ``doc_id`` may be null or repeated. Without a
    run the columns of the longest are null and the digest is that of no bytes.
    """
    found = with_runs(docs.select("doc_id", "text")).select("doc_id", "periodic.*").withColumn("top", longest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    listed = F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n"))))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("(1000 * top.length) div top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
