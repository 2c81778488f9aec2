"""Web archives with a two-level capture index.

Pages are written as WARC files, one compressed record each.  A payload that
occurs again is stored once; its other records revisit the first.

The index lists all captures in the order of their keys, the URL with its
host reversed ("com,example,www)/path") and the page id.  Lines are packed
into compressed blocks.  Each index file ends with a sparse directory that
holds the first key of every block.  A lookup searches the list of files,
then the file's directory, then the block, each by bisection, and reads only
the bytes of the record it wants.
"""

from __future__ import annotations

import gzip
import json
import re
import sys
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse.sources.files import storage_opener
from weekpulse.sources.tables import read_table
from weekpulse.sources.zones import work_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Payloads below this size are always stored, as a revisit record would not be smaller.
LEAST_REVISIT_BYTES = 100
BLOCK_LINES = 500
FILE_BYTES = 256 << 20
# Compressed records that one task reads back, at most.
TASK_BYTES = 64 << 20
CAPTURED_AT = "1970-01-01T00:00:00Z"
GZIP_LEVEL = 4

CAPTURE_SCHEMA = "key string, page_id long, file string, offset long, length long"
RECORD_SCHEMA = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def url_key(url: Column) -> Column:
    """The URL in sort order: reversed host, then port, path and query, without scheme and user."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?", "")
    host = F.regexp_extract(rest, r"^[^/?#:]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ","), F.lit(")"), F.substring(rest, F.length(host) + 1, F.length(rest)))


def _record(page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed record: the HTTP header, and the payload unless it revisits another record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {CAPTURED_AT}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", GZIP_LEVEL, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """WARC header fields, HTTP header and payload of one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, http, payload


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload, digest, refers_to``: the smallest page id with the same payload, null if the page is stored itself."""
    rows = pages.select(
        "page_id", F.coalesce("url", F.lit("")).alias("url"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    repeated = (
        rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES)
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    )
    return rows.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("refers_to")
    )


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page to archives in ``folder`` and return where each record lies.

    A null URL or text reads as empty.  Every attempt of a task writes files
    of its own, and the list of captures names those of the attempts that
    finished; it is stored beside them, so nothing is written twice.
    """
    storage = storage_opener(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = storage(folder)
        out, name, at = None, "", 0
        for batch in batches:
            found = []
            for key, page_id, url, payload, digest, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None or at > FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"archive-{uuid.uuid4().hex}.warc.gz", 0
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                data = _record(page_id, url, payload, digest, refers_to)
                out.write(data)
                found.append((key, page_id, name, at, len(data)))
                at += len(data)
            columns = list(zip(*found)) or [[]] * 5
            kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["key", "page_id", "file", "offset", "length"])
        if out is not None:
            out.close()

    rows = mark_revisits(pages).select(url_key(F.col("url")).alias("key"), "page_id", "url", "payload", "digest", "refers_to")
    captures = f"{folder}/captures"
    rows.mapInArrow(run, CAPTURE_SCHEMA).write.parquet(captures)
    return pages.sparkSession.read.schema(CAPTURE_SCHEMA).parquet(captures)


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, int, str, int]]:
    """Write the capture index to ``folder``; returns the first key, name and directory offset of each index file."""
    storage = storage_opener(captures.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: list[str] = []
        directory: list[list] = []
        files, root = storage(folder)
        name, out = f"index-{uuid.uuid4().hex}.cdx", None

        def flush() -> None:
            data = zlib.compress("\n".join(lines).encode(), GZIP_LEVEL)
            directory.append([*json.loads(lines[0])[:2], out.tell(), len(data)])
            out.write(data)
            lines.clear()

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                lines.append(json.dumps(row))
                if len(lines) == BLOCK_LINES:
                    flush()
        if lines:
            flush()
        if out is not None:
            at = out.tell()
            out.write(zlib.compress(json.dumps(directory).encode()))
            out.close()
            columns = [pa.array([directory[0][0]]), pa.array([directory[0][1]], pa.int64()), pa.array([name]), pa.array([at], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "page_id", "name", "directory"])

    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    parts = ordered.mapInArrow(run, "key string, page_id long, name string, directory long").collect()
    return sorted(tuple(p) for p in parts)


def reading_tasks(captures: DataFrame) -> int:
    """Into how many tasks to deal the reading of all records: one per core, or more if they take many bytes in the archives."""
    size = captures.agg(F.sum("length")).first()[0] or 0
    return max(captures.sparkSession.sparkContext.defaultParallelism, 1 + size // TASK_BYTES)


def fetch_captures(requests: DataFrame, parts: list[tuple[str, int, str, int]], folder: str, tasks: int | None = None) -> DataFrame:
    """The archived records of the requested ``(url, page_id)`` pairs, found through the index.

    Repeated requests count once; a pair that was captured several times
    gives all its records, one without a capture gives none.  The requests
    are sorted first, so that a task reads each index block once.  They are
    small beside the records they lead to, so Spark would give many of them
    to one task; ``tasks`` fixes the number of tasks instead.
    """
    storage = storage_opener(requests.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = storage(folder)
        first = [(key, page_id) for key, page_id, _, _ in parts]

        @lru_cache(16)
        def opened(name: str):
            return files.open_input_file(f"{root}/{name}")

        @lru_cache(4)
        def directory(part: int) -> list[list]:
            _, _, name, at = parts[part]
            source = opened(name)
            return json.loads(zlib.decompress(source.read_at(source.size() - at, at)))

        @lru_cache(4)
        def block(part: int, number: int) -> list[list]:
            _, _, at, size = directory(part)[number]
            return [json.loads(line) for line in zlib.decompress(opened(parts[part][2]).read_at(size, at)).split(b"\n")]

        def captured(key: str, page_id: int) -> Iterator[list]:
            """From the last capture with this key backwards, as equal keys can lie across two blocks."""
            part = bisect_right(first, (key, page_id)) - 1
            while part >= 0:
                number = bisect_right(directory(part), (key, page_id), key=lambda d: (d[0], d[1])) - 1
                while number >= 0:
                    lines = block(part, number)
                    line = bisect_right(lines, (key, page_id), key=lambda x: (x[0], x[1])) - 1
                    while line >= 0 and (lines[line][0], lines[line][1]) == (key, page_id):
                        yield lines[line]
                        line -= 1
                    if line >= 0:
                        return
                    number -= 1
                part -= 1

        for batch in batches:
            rows, size = [], 0
            for key, page_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for _, _, name, offset, length in captured(key, page_id):
                    fields, http, payload = parse_record(opened(name).read_at(length, offset))
                    refers_to = fields.get("WARC-Refers-To")
                    stored = refers_to is None
                    rows.append((
                        int(fields["WARC-Record-ID"][10:-1]), fields["WARC-Target-URI"], payload if stored else None,
                        len(payload) if stored else int(re.search(rb"Content-Length: (\d+)", http)[1]),
                        sha256(payload).hexdigest() if stored else fields["WARC-Payload-Digest"].partition(":")[2],
                        fields["WARC-Type"], None if stored else int(refers_to[10:-1]),
                    ))
                    size += len(payload)
                if size > 8 << 20:
                    yield _records(rows)
                    rows, size = [], 0
            yield _records(rows)

    wanted = requests.select(url_key(F.col("url")).alias("key"), "page_id").distinct()
    order = ["key", "page_id"]
    dealt = wanted.repartitionByRange(*order) if tasks is None else wanted.repartitionByRange(tasks, *order)
    return dealt.sortWithinPartitions(*order).mapInArrow(run, RECORD_SCHEMA)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 7, kinds)], names=names)


def archived_pages(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Write all pages to archives with an index, then read every record back through it."""
    pages = read_table(spark, folder, "pages")
    archive = archive or work_root(spark, "archive")
    captures = write_archives(pages, archive)
    return fetch_captures(pages, write_index(captures, archive), archive, reading_tasks(captures)).drop("url", "payload")
