"""Web archives (WARC): writing, normalising and reading them in parallel.

A crawler's archive is often one gzip stream for the whole file, which can only
be read from its start. ``normalise`` inflates such a file once, writes every
record as a gzip member of its own and an index of their offsets beside it, so
that any record, or any share of them, can be read directly.

Files are written through the shared checkpoint folder's own file system. Every
attempt of a task writes new files, and only those of finished tasks are listed
in the tables that later steps read, so lost executors leave no half archives.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.tables import stored, table
from meterlake.session import new_run_dir

# Payload bytes after which a task starts another archive.
ARCHIVE_BYTES = 64 << 20
# Shorter payloads are stored again rather than referred to.
SHORTEST_REFERRED = 0
DATE = "2025-01-01T00:00:00Z"
_ID = "urn:meterlake:page:"
_CHUNK = 1 << 20


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes | None, digest: str, n_bytes: int, refers_to: int | None) -> bytes:
    """One archive record; a revisit (``payload`` None) keeps only the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
    body = http + (payload or b"")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if payload is None else 'response'}", f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>", f"WARC-Date: {DATE}"]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"\s", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url))
    if payload is None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{_ID}{'' if refers_to is None else refers_to}>"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + body + b"\r\n\r\n"


def parsed(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields (lower-case names) and block of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:] if ": " in line)
    fields = {k.lower(): v for k, v in fields.items()}
    return fields, rest[: int(fields["content-length"])]


def records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The records of an inflated archive, one after the other, holding no more than one and a chunk."""
    buffer = bytearray()
    need = None
    for chunk in chunks:
        buffer += chunk
        while True:
            if need is None:
                end = buffer.find(b"\r\n\r\n")
                if end < 0:
                    break
                length = re.search(rb"\r\ncontent-length:\s*(\d+)", bytes(buffer[:end]), re.IGNORECASE)
                if not length:
                    raise ValueError("an archive record has no Content-Length")
                need = end + 4 + int(length[1]) + 4
            if len(buffer) < need:
                break
            yield bytes(buffer[:need])
            del buffer[:need]
            need = None
    if buffer.strip():
        raise ValueError("an archive ends within a record")


def inflated(stream) -> Iterator[bytes]:
    """The content of a gzip file of one or many members, chunk by chunk."""
    unzip = zlib.decompressobj(31)
    while data := stream.read(_CHUNK):
        while data:
            yield unzip.decompress(data)
            data = unzip.unused_data
            if unzip.eof:
                unzip = zlib.decompressobj(31)
    if out := unzip.flush():
        yield out


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write decided pages as archives of one gzip stream each; returns their ``path``.

    ``pages`` has ``page_id, url, html, payload_digest, payload_bytes, refers_to`` and
    ``is_revisit``. Each task writes its own files.
    """

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out = None
        for b in batches:
            for r in b.to_pylist():
                if out is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out, gz = store.open_output_stream(f"{root}/{name}", compression=None), zlib.compressobj(4, wbits=31)
                payload = None if r["is_revisit"] else (r["html"] or "").encode("utf-8", "surrogatepass")
                data = record(r["page_id"], r["url"], payload, r["payload_digest"], r["payload_bytes"], r["refers_to"])
                out.write(gz.compress(data))
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    out.write(gz.flush())
                    out.close()
                    out = None
                    yield pa.record_batch({"path": [f"{folder}/{name}"]})
        if out is not None:
            out.write(gz.flush())
            out.close()
            yield pa.record_batch({"path": [f"{folder}/{name}"]})

    return pages.mapInArrow(write, "path string")


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite gzip archives (column ``path``) with one member per record.

    Each archive is inflated once, as a stream. Beside each new archive lies a
    text index with offset, length and id of its records; the same rows are
    returned as ``path, offset, length, record_id``.
    """

    def rewrite(batches):
        target, root = fs.FileSystem.from_uri(folder)
        target.create_dir(root)
        for b in batches:
            for path in b.column("path").to_pylist():
                source, name = fs.FileSystem.from_uri(path)
                new = f"{uuid.uuid4().hex}.warc.gz"
                rows, at = [], 0
                with source.open_input_stream(name, compression=None) as stream, target.open_output_stream(f"{root}/{new}", compression=None) as out:
                    for data in records(inflated(stream)):
                        gz = zlib.compressobj(6, wbits=31)
                        member = gz.compress(data) + gz.flush()
                        out.write(member)
                        rows.append((at, len(member), parsed(data)[0]["warc-record-id"]))
                        at += len(member)
                with target.open_output_stream(f"{root}/{new}.index", compression=None) as out:
                    out.write("".join(f"{o} {n} {i}\n" for o, n, i in rows).encode("utf-8", "surrogatepass"))
                offset, length, ids = zip(*rows) if rows else ((), (), ())
                yield pa.record_batch(
                    {"path": pa.array([f"{folder}/{new}"] * len(rows), pa.string()), "offset": pa.array(offset, pa.int64()), "length": pa.array(length, pa.int64()), "record_id": pa.array(ids, pa.string())}
                )

    return archives.mapInArrow(rewrite, "path string, offset long, length long, record_id string")


_READ = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records of an index, each from its own offset.

    A response's size and digest are taken from the payload read, a revisit's from its header.
    """

    def read(batches):
        number = lambda field: int(x) if (x := field.strip("<>").removeprefix(_ID)) else None
        path, file = None, None
        for b in batches:
            out = []
            for r in sorted(b.to_pylist(), key=lambda r: (r["path"], r["offset"])):
                if r["path"] != path:
                    path = r["path"]
                    store, name = fs.FileSystem.from_uri(path)
                    file = store.open_input_file(name)
                fields, block = parsed(zlib.decompress(file.read_at(r["length"], r["offset"]), 31))
                http, _, payload = block.partition(b"\r\n\r\n")
                kind = fields["warc-type"]
                if kind == "response":
                    size, digest, refers = len(payload), payload_digest(payload), None
                else:
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    digest, refers, payload = fields["warc-payload-digest"].removeprefix("sha1:"), number(fields["warc-refers-to"]), None
                out.append((number(fields["warc-record-id"]), fields.get("warc-target-uri"), payload if with_payload else None, size, digest, kind, refers))
            types = (pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64())
            names = ("page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to")
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 7, types)], names)

    return index.mapInArrow(read, _READ)


def decided(pages: DataFrame, shortest: int = SHORTEST_REFERRED) -> DataFrame:
    """Pages with digest and, for repeated payloads, the page they refer to.

    Of equal payloads of at least ``shortest`` bytes, that with the smallest
    ``page_id`` is stored and the others refer to it.
    """

    @F.arrow_udf("payload_digest string, payload_bytes long")
    def digest(html: pa.Array) -> pa.Array:
        data = [(x or "").encode("utf-8", "surrogatepass") for x in html.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([payload_digest(x) for x in data], pa.string()), pa.array([len(x) for x in data], pa.int64())], ["payload_digest", "payload_bytes"]
        )

    keyed = stored(pages.select("page_id", digest("html").alias("d")).select("page_id", "d.*"), "web_archive")
    first = keyed.where(F.col("payload_bytes") >= shortest).groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    repeated = keyed.join(first.where("n > 1").drop("n"), "payload_digest").where(~F.col("page_id").eqNullSafe(F.col("first")))
    repeated = repeated.select(F.col("page_id").alias("_page"), F.col("payload_digest").alias("_digest"), F.col("first").alias("refers_to")).distinct()
    full = pages.select("page_id", "url", "html", digest("html").alias("d")).select("page_id", "url", "html", "d.*")
    same = F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("payload_digest") == F.col("_digest"))
    return full.join(repeated, same, "left").withColumn("is_revisit", F.col("_digest").isNotNull()).drop("_page", "_digest")


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, normalise the archives and report what is read back from them.

    One row per row of ``pages``. A null html is an empty payload; repeated rows
    with the smallest id of their payload are stored each time.
    """
    folder = new_run_dir(spark, "web_archive")
    written = stored(write_archives(decided(table(spark, source_dir, "pages")), f"{folder}/raw"), "web_archive")
    index = stored(normalise(written.repartition(spark.sparkContext.defaultParallelism * 4), f"{folder}/archives"), "web_archive")
    return read_records(index, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
