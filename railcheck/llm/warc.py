"""WARC archives of web pages with one gzip member per record.

Crawlers often gzip an archive as one stream, in which no record can be
reached without inflating all that stand before it.  The normaliser inflates
such a stream once, writes every record as a gzip member of its own, and
writes an index of their offsets beside the archive.  Any record can then be
read alone.

Pages with equal payloads are stored once: the one with the largest
``page_id`` is a ``response`` record, the others are ``revisit`` records that
name it.  Payloads under REVISIT_BYTES are always stored, since a reference
would save nothing.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import os
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REVISIT_BYTES = 1000
#: Payload bytes per archive, before compression.
ARCHIVE_BYTES = 64 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LEVEL = 3
_CHUNK = 1 << 20
_INDEX = "path string, offset long, size long"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as URI or path, and the path on it."""
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}")


def record(kind: str, url: str | None, page_id: int | None, payload: bytes, length: int, digest: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record.  A revisit has no block but keeps digest and length of the full payload."""
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {' '.join((url or '').split())}",
             f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Payload-Length: {length}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    lines += ["Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}", "", ""]
    return "\r\n".join(lines).encode() + payload + b"\r\n\r\n"


def read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes, bytes] | None:
    """Headers by lower-case name, block, and all bytes of the next record; None at the end."""
    first = stream.readline()
    if not first:
        return None
    if not first.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {first[:40]!r}")
    head, headers = [first], {}
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise ValueError("the archive ends inside a record")
        head.append(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    size = int(headers["content-length"])
    block, end = stream.read(size), stream.read(4)
    if len(block) < size or end != b"\r\n\r\n":
        raise ValueError("the archive ends inside a record")
    return headers, block, b"".join([*head, line, block, end])


def normalise(source: BinaryIO, target: BinaryIO) -> list[tuple[int, int]]:
    """Rewrite a gzip stream of records with one member per record; returns offset and size of each member."""
    index, at = [], 0
    with gzip.GzipFile(fileobj=source) as inflated:
        stream = io.BufferedReader(inflated, _CHUNK)
        while (found := read_record(stream)) is not None:
            member = gzip.compress(found[2], _LEVEL, mtime=0)
            target.write(member)
            index.append((at, len(member)))
            at += len(member)
    return index


def _write_archives(folder: str):
    """Task: whole-file gzip archives of the batch's pages; returns their paths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(folder)
        out, path, held = None, "", 0

        def close() -> pa.RecordBatch:
            out.write(packer.flush())
            out.close()
            return pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    # A name of its own for every attempt: a repeated task never meets a half-written file.
                    path = f"{base}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
                    out, held = store.open_output_stream(path, compression=None), 0
                    packer = zlib.compressobj(_LEVEL, zlib.DEFLATED, 31)
                payload = (row["html"] or "").encode()
                revisit = row["refers_to"] is not None
                out.write(packer.compress(record("revisit" if revisit else "response", row["url"], row["page_id"], b"" if revisit else payload,
                                                 len(payload), row["digest"], row["refers_to"])))
                held += len(payload)
                if held >= ARCHIVE_BYTES:
                    yield close()
                    out = None
        if out is not None:
            yield close()

    return run


def _normalise_archives(folder: str):
    """Task: normalise each listed archive; returns the index, which is also written beside the archive."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(folder)
        for batch in batches:
            for source in batch.column(0).to_pylist():
                path = f"{base}/{uuid.uuid4().hex}.warc.gz"
                with store.open_input_stream(source, compression=None) as read, store.open_output_stream(path, compression=None) as write:
                    index = normalise(read, write)
                with store.open_output_stream(f"{path}.idx", compression=None) as write:
                    write.write("".join(json.dumps({"offset": offset, "size": size}) + "\n" for offset, size in index).encode())
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(index), pa.string()), *(pa.array([x[k] for x in index], pa.int64()) for k in (0, 1))], ["path", "offset", "size"])

    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html`` as normalised WARC archives below ``folder``.

    Returns the index of all records: ``path, offset, size``.  The folder
    must be one that all workers share and that pyarrow can write to.  NULL
    pages have an empty payload.  ``page_id`` should be unique: rows that
    repeat one and have equal payloads all become responses.  A page without
    ``page_id`` is a response with a random record id, which reads back as
    NULL.  Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    full = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("length"))
    # Only digests are shuffled to find copies; a payload that a third of all pages share is combined in each task first.
    latest = (full.where(F.col("length") >= REVISIT_BYTES).groupBy(F.col("digest").alias("_digest"))
              .agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies"))
    marked = (full.join(latest, (F.col("digest") == F.col("_digest")) & (F.col("length") >= REVISIT_BYTES), "left")
              .select("page_id", "url", "html", "digest", F.when(F.col("latest") != F.col("page_id"), F.col("latest")).alias("refers_to")))
    store, base = _open(folder)
    store.create_dir(base, recursive=True)
    from ..session import cut_lineage

    streams = cut_lineage(marked.mapInArrow(_write_archives(folder), "path string"))
    # One archive per task: each is inflated once, from start to end.
    return cut_lineage(streams.repartition(max(1, streams.count()), "path").mapInArrow(_normalise_archives(folder), _INDEX))


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Records of an index, read one by one from their own gzip members.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to,
    payload``.  The stored payload of a response is checked against its
    digest.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"

    def number(name: str | None) -> int | None:
        return int(name.strip("<>").rpartition(":")[2]) if name and name.startswith("<urn:page:") else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, opened, source = _open(folder)[0], None, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["path"] != opened:
                    opened, source = row["path"], store.open_input_file(row["path"])
                source.seek(row["offset"])
                headers, block, _ = read_record(io.BytesIO(gzip.decompress(source.read(row["size"]))))
                digest = headers["warc-payload-digest"].removeprefix("sha1:")
                if headers["warc-type"] == "response" and hashlib.sha1(block).hexdigest() != digest:
                    raise ValueError(f"damaged record at {row['path']}:{row['offset']}")
                rows.append((number(headers["warc-record-id"]), int(headers["warc-payload-length"]), digest, headers["warc-type"], number(headers.get("warc-refers-to")), block))
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(types)],
                                             ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    return index.mapInArrow(run, schema)
