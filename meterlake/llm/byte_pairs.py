"""Byte-level BPE encoding and decoding of large corpora.

Most words of a corpus occur again and again, so each distinct word is encoded
once. A first pass collects the distinct words of all texts with a shuffle that
combines them task by task. The most frequent ones, a bounded number, are
handed to every task; the others are joined back by word, with the position of
the word in its document, and each document is put together in order.

A "word" is a stretch of text that the tokenizer's split pattern never reaches
across: a blank and what follows it up to the next blank, line end, comma or full
stop. Texts where these follow one another, or are rare, are split by the full
pattern instead.

Documents cross the network once, as the frequency ranks of their words.
"""

from __future__ import annotations

import base64
import functools
import os
import pickle
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.tables import stored, table

Batches = Iterator[pa.RecordBatch]

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Most words handed to every task, and their most characters: about 200 bytes of memory each while a task runs.
FREQUENT_WORDS = 300_000
LONGEST_SHARED = 64
# Distinct words that a task collects before it passes them on.
COLLECTED = 100_000
# Distinct words encoded before a task passes them on.
ENCODED = 10_000
# Documents put together before a task passes them on.
ASSEMBLED = 1_000
# Parts of the vocabulary; a task holds one at a time.
PARCELS = 1_024

# Each begins with a small set of characters, which the scanner skips to.
_BLANKS = re.compile(r"\s(?=\s)")
_BARE_STOP = re.compile(r"[.,](?<=[\W_].)")
_PATTERN = regex.compile(SPLIT)


def words(text: str) -> list[str]:
    """Stretches of ``text`` that can be encoded one by one; together they are the text."""
    if not text:
        return []
    unbroken = len(text) > LONGEST_SHARED * (text.count(" ") + 1)
    if unbroken or "\x01" in text or _BLANKS.search(text) or _BARE_STOP.search(text):
        return _PATTERN.findall(text)
    marked = text.replace(" ", "\x01 ").replace("\n", "\x01\n\x01").replace(",", "\x01,").replace(".", "\x01.")
    return [w for w in marked.split("\x01") if w]


@functools.lru_cache(2)
def ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ids from the lines of a rank file."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}


@functools.lru_cache(2)
def tokenizer(content: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks(content), special_tokens={})


def rank_file(folder: str | None = None) -> bytes:
    """The rank file of ``folder`` (default: the environment's ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return f.read()


def encoded_words(docs: DataFrame, content: bytes) -> DataFrame:
    """``word, n, ids``: every distinct word, how often it occurs, and its token ids packed as four bytes each.

    Tasks count their words and pass them on in compressed parcels, one per
    ``PARCELS``-th of all words, so a word costs about its length in the shuffle.
    Parcels are merged one after the other, and each word is encoded once.
    """

    def collect(batches):
        found: Counter[str] = Counter()
        small = zstandard.ZstdCompressor(level=1)

        def give() -> pa.RecordBatch:
            parcels: list[dict[str, int]] = [{} for _ in range(PARCELS)]
            for w, n in found.items():
                parcels[zlib.crc32(w.encode("utf-8", "surrogatepass")) % PARCELS][w] = n
            found.clear()
            data = [small.compress(pickle.dumps((list(x), list(x.values())))) for x in parcels]
            return pa.record_batch({"parcel": pa.array(range(PARCELS), pa.int32()), "data": pa.array(data, pa.binary())})

        for b in batches:
            for text in b.column("text"):
                found.update(words(text.as_py() or ""))
                if len(found) >= COLLECTED:
                    yield give()
        yield give()

    def merged(batches):
        """The words of each parcel and their counts; equal parcels follow one another."""
        total: dict[str, int] = {}
        last, large = None, zstandard.ZstdDecompressor()
        for b in batches:
            for parcel, data in zip(b.column("parcel").to_pylist(), b.column("data")):
                if parcel != last:
                    yield total
                    last, total = parcel, {}
                for w, n in zip(*pickle.loads(large.decompress(data.as_py()))):
                    total[w] = total.get(w, 0) + n
        yield total

    def encode(batches):
        bpe = tokenizer(content)
        for total in merged(batches):
            found, n = list(total), list(total.values())
            for at in range(0, len(found), ENCODED):
                part = found[at : at + ENCODED]
                ids = [np.array(bpe.encode_ordinary(w), np.int32).tobytes() for w in part]
                yield pa.record_batch({"word": pa.array(part, pa.string()), "n": pa.array(n[at : at + ENCODED], pa.int64()), "ids": pa.array(ids, pa.binary())})

    parcels = docs.select("text").mapInArrow(collect, "parcel int, data binary")
    return parcels.repartition("parcel").sortWithinPartitions("parcel").mapInArrow(encode, "word string, n long, ids binary")


def packed(values: list) -> bytes:
    """A list for a broadcast that Python workers keep: small until a task unpacks it, for as long as the task runs."""
    return zstandard.ZstdCompressor(level=3).compress(pickle.dumps(values))


def unpacked(data: bytes) -> list:
    return pickle.loads(zstandard.ZstdDecompressor().decompress(data))


def frequent(coded: DataFrame, most: int = FREQUENT_WORDS) -> tuple[int, list[str], list[bytes]]:
    """The most frequent words, at most ``most``, and their ids, most frequent first.

    Also returned is the count from which on all words of at most
    ``LONGEST_SHARED`` characters are included.
    """
    coded = coded.where(F.length("word") <= LONGEST_SHARED)
    steps = F.floor(4 * F.log2("n")).cast("int")
    total, least = 0, 1 << 62
    for r in coded.groupBy(steps.alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("n")).orderBy(F.desc("step")).collect():
        total += r["words"]
        if total > most:
            break
        least = r["n"]
    got = coded.where(F.col("n") >= least).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    return least, got.column("word").to_pylist(), got.column("ids").to_pylist()


def _own(found: list[str], rank: dict[str, int]) -> dict[str, int]:
    """Numbers of a text's words that are not shared: above all ranks, in order of first use."""
    return {w: i for i, w in enumerate(dict.fromkeys(filterfalse(rank.__contains__, found)), len(rank))}


def _numbers(text: str | None, rank: dict[str, int]) -> np.ndarray:
    """A text as numbers: the ranks of shared words and the numbers of its own."""
    found = words(text or "")
    numbers = list(map(rank.get, found))
    if None in numbers:
        own = _own(found, rank)
        numbers = [own[w] if i is None else i for w, i in zip(found, numbers)]
    return np.fromiter(numbers, np.uint32, len(numbers))


def _assembly(docs: DataFrame, content: bytes, most: int) -> tuple[DataFrame, Callable[[Batches], Batches]]:
    """Documents as numbers with the ids of their rarer words, and the function that makes ``doc_id, ids`` of them.

    Callers that need more than the ids add it within the same Python step:
    every step of a stage keeps a worker of its own with its own tables.
    """
    coded = stored(encoded_words(docs, content), "byte_pairs")
    least, shared_words, shared_ids = frequent(coded, most)
    context = docs.sparkSession.sparkContext
    word_list: Broadcast = context.broadcast(packed(shared_words))
    id_list: Broadcast = context.broadcast(packed(shared_ids))
    del shared_words, shared_ids
    rest = coded.where((F.col("n") < least) | (F.length("word") > LONGEST_SHARED)).select("word", "ids")

    def ranked() -> dict[str, int]:
        return {w: i for i, w in enumerate(unpacked(word_list.value))}

    def others(batches):
        """Words that are not shared, by document and number."""
        rank = ranked()
        for b in batches:
            rows, at, found = [], [], []
            for row, text in zip(b.column("row").to_pylist(), b.column("text")):
                own = _own(words(text.as_py() or ""), rank)
                rows += [row] * len(own)
                at += own.values()
                found += own
            yield pa.record_batch([pa.array(rows, pa.int64()), pa.array(at, pa.int32()), pa.array(found, pa.string())], ["row", "at", "word"])

    def numbered(batches):
        """Texts as numbers, each of their four bytes compressed with its like."""
        small, rank = zstandard.ZstdCompressor(level=1), ranked()
        for b in batches:
            data = [small.compress(_numbers(t.as_py(), rank).view(np.uint8).reshape(-1, 4).T.tobytes()) for t in b.column("text")]
            yield pa.record_batch({"doc_id": b.column("doc_id"), "row": b.column("row"), "data": pa.array(data, pa.binary())})

    def assembled(batches):
        large, shared = zstandard.ZstdDecompressor(), unpacked(id_list.value)
        for b in (b.slice(at, ASSEMBLED) for b in batches for at in range(0, b.num_rows, ASSEMBLED)):
            out = []
            for data, at, ids in zip(b.column("data"), b.column("at"), b.column("ids")):
                planes = np.frombuffer(large.decompress(data.as_py()), np.uint8).reshape(4, -1)
                numbers = np.ascontiguousarray(planes.T).view(np.uint32).ravel().tolist()
                own = dict(zip(at.as_py() or (), ids.as_py() or ()))
                out.append(np.frombuffer(b"".join([shared[i] if i < len(shared) else own[i] for i in numbers]), np.int32))
            flat = np.concatenate(out) if out else np.zeros(0, np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, out)]), pa.int32()), pa.array(flat))
            yield pa.record_batch({"doc_id": b.column("doc_id"), "ids": lists})

    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    parts = keyed.select("row", "text").mapInArrow(others, "row long, at int, word string").join(rest, "word")
    # Written first, so that the words' shuffle files are gone before the texts are shuffled.
    parts = stored(parts.select("row", "at", "ids"), "byte_pairs").groupBy("row").agg(F.collect_list(F.struct("at", "ids")).alias("parts"))
    texts = keyed.mapInArrow(numbered, f"doc_id {_kind(docs)}, row long, data binary")
    # Joined by a shuffle in any case, so that no task numbers and assembles at once.
    whole = texts.join(parts.hint("merge"), "row", "left").select("doc_id", "data", F.col("parts.at").alias("at"), F.col("parts.ids").alias("ids"))
    return whole, assembled


def _kind(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def encode(docs: DataFrame, content: bytes, most: int = FREQUENT_WORDS) -> DataFrame:
    """``doc_id, ids``: the token ids of every text, as the tokenizer gives for the whole text.

    One row per row of ``docs``, repeated rows included. Null and empty texts
    have no tokens. Special tokens are ordinary text.
    """
    whole, assembled = _assembly(docs, content, most)
    return whole.mapInArrow(assembled, f"doc_id {_kind(docs)}, ids array<int>")


@functools.lru_cache(2)
def token_table(content: bytes) -> dict[int, bytes]:
    return {i: b for b, i in ranks(content).items()}


def decoded(lists: pa.Array, content: bytes) -> pa.Array:
    """The bytes that lists of token ids stand for, joined from the token table; null for null."""
    token = token_table(content).__getitem__
    out = [None if not x.is_valid else b"".join(map(token, x.values.to_numpy(zero_copy_only=False).tolist())) for x in lists]
    return pa.array(out, pa.binary())


def decode(content: bytes, ids: str | Column = "ids") -> Column:
    """``decoded`` for a column of token ids."""

    @F.arrow_udf("binary")
    def join(batch: pa.Array) -> pa.Array:
        return decoded(batch, content)

    return join(ids)


def digest_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and checksums of ids and decoded bytes of every document."""
    return digests(table(spark, source_dir, "documents"), rank_file(tokenizer_dir))


def digests(docs: DataFrame, content: bytes) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every text, encoded and decoded again."""
    whole, assembled = _assembly(docs, content, FREQUENT_WORDS)

    def both(batches):
        for b in assembled(batches):
            yield b.append_column("decoded", decoded(b.column("ids"), content))

    coded = whole.mapInArrow(both, f"doc_id {_kind(docs)}, ids array<int>, decoded binary")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
