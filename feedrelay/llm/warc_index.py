"""WARC archives of web pages with a two-level capture index.

Every page becomes a record, compressed on its own so that it can be read
alone. A payload that several pages share is stored once, with the smallest
page_id; the others are revisits that refer to it. The index sorts captures by
reversed host, path and page_id, and keeps them in compressed blocks. Each
index file has a sparse directory of its blocks' first keys. A lookup searches
the index files' first keys, then one directory, then one block, and reads
just that block and the record.

Null html is an empty payload, a null url has no target address, and repeated
rows are all written. An empty table gives no captures; other columns are
ignored. Archives are written by pyarrow's file systems, so their folder must
be one that these can reach on every executor.
"""

from __future__ import annotations

import base64
import gzip
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrelay.sinks.materialize import new_folder, settle

BLOCK_CAPTURES = 500
COMPRESSION = 3
#: Bytes of records that one task reads back, about.
TASK_BYTES = 4 << 20
#: Pages carry no capture time, so their records have this one.
CAPTURED = "1970-01-01T00:00:00Z"
_PRINTABLE = "".join(map(chr, range(33, 127)))
CAPTURES = "capture_key string, file string, start bigint, length bigint"


def open_folder(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))


def capture_key(url: str | None, page_id: int | None) -> str:
    """Sort key of a capture: host labels from the last to the first, path, then the page_id."""
    scheme, found, rest = (url or "").partition("://")
    host, path = re.match(r"([^/?#]*)(.*)", rest if found else scheme, re.DOTALL).groups()
    place = ",".join(reversed(host.lower().split("."))) + ")" + path
    return f"{quote(place, safe=_PRINTABLE)} {'-' if page_id is None else f'{page_id + (1 << 63):020d}'}"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": CAPTURED,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe=_PRINTABLE)
    if refers_to is not None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.0\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes, int]:
    """A record's header, its payload, and the payload's full length."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, payload, int(re.search(rb"Content-Length: (\d+)", http)[1])


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write a task's pages to one archive; a retried task writes another one, and only its rows count."""
    files, root = open_folder(folder)
    name, start, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
    for batch in batches:
        rows = []
        for page_id, url, html, digest, first in zip(*(c.to_pylist() for c in batch.columns)):
            out = out or files.open_output_stream(f"{root}/{name}", compression=None)
            refers_to = None if first == page_id else first
            digest = base64.b32encode(bytes.fromhex(digest)).decode()
            data = gzip.compress(record(page_id, url, (html or "").encode(), digest, refers_to), COMPRESSION, mtime=0)
            out.write(data)
            rows.append((capture_key(url, page_id), name, start, len(data)))
            start += len(data)
        columns = list(zip(*rows)) or [[]] * 4
        kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["capture_key", "file", "start", "length"])
    if out:
        out.close()


def _index(batches: Iterator[pa.RecordBatch], folder: str, block_captures: int) -> Iterator[pa.RecordBatch]:
    """Write a task's sorted captures in compressed blocks, and a directory of the blocks beside them."""
    files, root = open_folder(folder)
    name, start, directory, held, out = f"{uuid.uuid4().hex}.captures.gz", 0, [], [], None

    def write_block() -> None:
        nonlocal start, out
        out = out or files.open_output_stream(f"{root}/{name}", compression=None)
        data = gzip.compress("\n".join(json.dumps(row) for row in held).encode(), COMPRESSION, mtime=0)
        out.write(data)
        directory.append((held[0][0], start, len(data)))
        start += len(data)
        held.clear()

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            held.append(row)
            if len(held) == block_captures:
                write_block()
    if held:
        write_block()
    if out:
        out.close()
        with files.open_output_stream(f"{root}/{name}.directory", compression=None) as file:
            file.write(json.dumps(directory).encode())
        yield pa.RecordBatch.from_arrays([pa.array([directory[0][0]]), pa.array([name])], ["first_key", "file"])


class CaptureIndex:
    """Reads records by capture key; keeps the last directory and block, as keys mostly come in order."""

    def __init__(self, folder: str, index_files: list[tuple[str, str]]):
        self.files, self.root = open_folder(folder)
        self.index_files = index_files
        self.directory: tuple[str, list] = ("", [])
        self.block: tuple = ()
        self.open: dict[str, pa.NativeFile] = {}

    def _read(self, name: str, start: int, length: int) -> bytes:
        if name not in self.open:
            if len(self.open) >= 64:
                self.open.popitem()[1].close()
            self.open[name] = self.files.open_input_file(f"{self.root}/{name}")
        return self.open[name].read_at(length, start)

    def captures(self, key: str) -> Iterator[tuple[str, int, int]]:
        """Archive, start and length of every capture under ``key``."""
        at = bisect_right(self.index_files, key, key=lambda file: file[0]) - 1
        if at < 0:
            return
        name = self.index_files[at][1]
        if self.directory[0] != name:
            with self.files.open_input_file(f"{self.root}/{name}.directory") as file:
                self.directory = (name, json.loads(file.read()))
        blocks = self.directory[1]
        for first, start, length in blocks[max(bisect_left(blocks, key, key=lambda b: b[0]) - 1, 0) :]:
            if first > key:
                return
            if self.block[:2] != (name, start):
                lines = gzip.decompress(self._read(name, start, length)).decode().split("\n")
                self.block = (name, start, list(map(json.loads, lines)))
            rows = self.block[2]
            for row in rows[bisect_left(rows, key, key=lambda r: r[0]) : bisect_right(rows, key, key=lambda r: r[0])]:
                yield tuple(row[1:])

    def records(self, key: str) -> Iterator[tuple[dict[str, str], bytes, int]]:
        for capture in self.captures(key):
            yield parse_record(gzip.decompress(self._read(*capture)))


RECORDS = "page_id bigint, url string, record_type string, payload_digest string, payload_bytes bigint, refers_to bigint, payload binary"


def _look_up(batches: Iterator[pa.RecordBatch], folder: str, index_files: list[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
    index = CaptureIndex(folder, index_files)
    number = lambda urn: int(urn[10:-1]) if urn and urn != "<urn:page:>" else None
    names = ["page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    for batch in batches:
        for start in range(0, len(batch), 1000):
            rows = [
                (number(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"],
                 head["WARC-Payload-Digest"].removeprefix("sha1:"), size, number(head.get("WARC-Refers-To")), payload)
                for key in batch.column(0)[start : start + 1000].to_pylist()
                for head, payload, size in index.records(key)
            ]
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = map(capture_key, batch.column(0).to_pylist(), batch.column(1).to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string())], ["capture_key"])


class Archive:
    """WARC files and their capture index in one folder."""

    def __init__(self, spark: SparkSession, folder: str, index_files: list[tuple[str, str]], size: int):
        """``size``: bytes of all records."""
        self.spark, self.folder, self.index_files, self.size = spark, folder, index_files, size

    @classmethod
    def write(cls, pages: DataFrame, folder: str, block_captures: int = BLOCK_CAPTURES) -> Archive:
        """Store ``pages`` (page_id, url, html) below ``folder``, which must not exist."""
        files, root = open_folder(folder)
        files.create_dir(root, recursive=True)
        digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest")
        pages = pages.select(F.col("page_id").cast("bigint"), "url", "html", digest)
        firsts = pages.groupBy("digest").agg(F.min("page_id").alias("first_id"))
        records = pages.join(firsts, "digest").select("page_id", "url", "html", "digest", "first_id")
        captures = settle(records.mapInArrow(partial(_write, folder=folder), CAPTURES))
        ordered = captures.repartitionByRange("capture_key").sortWithinPartitions("capture_key")
        indexed = ordered.mapInArrow(partial(_index, folder=folder, block_captures=block_captures), "first_key string, file string")
        #: One row for each index file, so as many as there are partitions.
        return cls(pages.sparkSession, folder, sorted(map(tuple, indexed.collect())), captures.agg(F.sum("length")).first()[0] or 0)

    def read(self, wanted: DataFrame) -> DataFrame:
        """The records of the captures in ``wanted`` (url, page_id), found through the index."""
        keys = wanted.select("url", F.col("page_id").cast("bigint")).mapInArrow(_key_batches, "capture_key string").distinct()
        # Keys are small, but each one costs a record read.
        ordered = keys.repartitionByRange(self.size // TASK_BYTES + 1, "capture_key").sortWithinPartitions("capture_key")
        return ordered.mapInArrow(partial(_look_up, folder=self.folder, index_files=self.index_files), RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages of ``folder``, look all of them up again and tell how each is stored."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return Archive.write(pages, new_folder(spark, "warc")).read(pages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
