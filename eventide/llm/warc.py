"""WARC archives of web pages: written by Spark tasks, read back record by record.

Every record is a gzip member of its own, so that a reader can start at any record and never holds more than one. Pages
with the same payload are stored once; the others revisit that record and hold its digest only.

Archives are files ``*.warc.gz`` in one folder. Each task names its files after its attempt and reports them in the table
``index`` in that folder, which Spark commits: what a failed attempt left behind is in no index and is never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.shipping import ship_package
from eventide.llm.storage import new_folder
from eventide.llm.textmap import slices

LEAST_SHARED = 1000  # bytes of a payload from which on copies revisit one record
ARCHIVE_BYTES = 256 << 20  # compressed size at which a task begins another file
CHUNK = 1 << 18  # bytes read and decompressed at a time

GZIP = 16 + zlib.MAX_WBITS
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "file string, records long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


class WarcError(ValueError):
    """An archive is damaged: a record is cut off, has another length than it says, or fails its digest."""


class Record(NamedTuple):
    """A record: its own fields, those of the HTTP response in it (names in lower case), and the response's payload."""

    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _lines(*lines: str) -> bytes:
    return "\r\n".join([*lines, "", ""]).encode()


def encode_record(record_id: str, url: str | None, payload: bytes, date: str, refers_to: str | None = None) -> bytes:
    """A page as one gzip member; with ``refers_to`` it revisits that record and leaves its payload out."""
    block = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}")
    own = ["WARC-Type: response"]
    if refers_to is None:
        block += payload
    else:
        own = ["WARC-Type: revisit", f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    if url is not None:
        own.append("WARC-Target-URI: " + re.sub("[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    head = _lines("WARC/1.1", *own, f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}", f"WARC-Payload-Digest: {_digest(payload)}",
                  f"WARC-Block-Digest: {_digest(block)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}")
    packer = zlib.compressobj(wbits=GZIP)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def _members(source: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The gzip members of a stream, each as an iterator over its decompressed chunks, to be used up before the next."""
    waiting = source.read(CHUNK)

    def member() -> Iterator[bytes]:
        nonlocal waiting
        unpacker = zlib.decompressobj(GZIP)
        while not unpacker.eof:
            if not waiting and not (waiting := source.read(CHUNK)):
                raise WarcError("the archive ends inside a record")
            try:
                yield unpacker.decompress(waiting, CHUNK)
            except zlib.error as error:
                raise WarcError(f"a record is not a gzip member: {error}") from error
            waiting = unpacker.unconsumed_tail or unpacker.unused_data
    while waiting or (waiting := source.read(CHUNK)):
        yield member()


def _head(data: bytearray, chunks: Iterator[bytes]) -> tuple[str, dict[str, str]]:
    """Take the first line and the fields up to the empty line from ``data``, which grows by chunks as needed."""
    seen = 0
    while (end := data.find(b"\r\n\r\n", max(0, seen - 3))) < 0:
        seen = len(data)
        if (chunk := next(chunks, None)) is None:
            raise WarcError("a record ends inside its fields")
        data += chunk
    first, *lines = data[:end].decode("utf-8", "replace").split("\r\n")
    del data[:end + 4]
    return first, {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(source: BinaryIO) -> Iterator[Record]:
    """The records of an archive in order, each checked against its length and digests."""
    for chunks in _members(source):
        data = bytearray()
        version, fields = _head(data, chunks)
        if not version.startswith("WARC/") or not fields.get("content-length", "").isdigit():
            raise WarcError(f"not a record: {version[:40]!r}")
        length = int(fields["content-length"])
        for chunk in chunks:
            data += chunk
            if len(data) > length + 4:
                break
        if len(data) != length + 4 or data[length:] != b"\r\n\r\n":
            raise WarcError(f"{fields.get('warc-record-id')} is not {length} bytes long")
        block = bytes(data[:length])
        if fields.get("warc-block-digest", digest := _digest(block)) != digest:
            raise WarcError(f"{fields.get('warc-record-id')} fails its block digest")
        http = {}
        if fields.get("content-type", "").startswith("application/http"):
            rest = bytearray(block)
            _, http = _head(rest, iter(()))
            block = bytes(rest)
        if fields.get("warc-type") == "response" and fields.get("warc-payload-digest", digest := _digest(block)) != digest:
            raise WarcError(f"{fields.get('warc-record-id')} fails its payload digest")
        yield Record(fields, http, block)


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a location: a plain path, ``file:``, ``hdfs:``, ``gs:``, ``s3:`` or ``s3a:``."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "/", path)))


def write_archives(pages: DataFrame, path: str, *, html: str = "html", url: str = "url", page_id: str = "page_id",
                   date: str | None = None, least_shared: int = LEAST_SHARED) -> None:
    """Write a record for every row of ``pages`` to archives in the new folder ``path``.

    Of pages with equal html of at least ``least_shared`` bytes, the one with the largest id is a response and the others
    revisit it; rows that repeat that id are responses too. All other pages are responses. Null html counts as empty, a null
    id is never the largest, and an empty table gives an index without files. ``date`` defaults to now.
    """
    spark = pages.sparkSession
    ship_package(spark)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(f"`{html}`").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(f"`{page_id}`").cast("long").alias("page_id"), F.col(f"`{url}`").cast("string").alias("url"),
                        payload.alias("payload"))
    rows = rows.withColumn("digest", F.when(F.length("payload") >= least_shared, F.sha1("payload")))
    # Copies are counted within each task first, and only payloads that have any go on.
    copied = rows.where("digest is not null").groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    marked = rows.join(copied.where("n > 1").drop("n"), "digest", "left").select("page_id", "url", "payload", "original")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = _folder(path)
        system.create_dir(folder, recursive=True)
        task, out, files = TaskContext.get(), None, []
        for part in slices(batches, "payload"):
            for row in part.to_pylist():
                revisits = row["original"] is not None and row["original"] != row["page_id"]
                if out is None:
                    files.append([f"pages-{task.partitionId():06d}-{task.taskAttemptId()}-{len(files):04d}.warc.gz", 0])
                    out = system.open_output_stream(f"{folder}/{files[-1][0]}", compression=None)
                out.write(encode_record(_record_id(row["page_id"]), row["url"], row["payload"], date,
                                        _record_id(row["original"]) if revisits else None))
                files[-1][1] += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        if files:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*files, strict=True)], names=["file", "records"])

    marked.mapInArrow(write, INDEX).write.parquet(f"{path}/index")


def _record_id(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def _page_of(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def read_archives(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """The records of all archives that ``write_archives`` made in ``path``, each archive read by one task from start to end.

    Returns page_id, url, record_type, refers_to, payload_bytes, payload_digest (hexadecimal SHA-1) and payload. Bytes and
    digest are those of the whole payload also for a revisit, whose own payload is null. ``payloads=False`` leaves all out.
    A damaged archive stops the job with a ``WarcError``.
    """
    ship_package(spark)
    index = spark.read.schema(INDEX).parquet(f"{path}/index")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = _folder(path)
        for batch in batches:
            for name in batch["file"].to_pylist():
                rows, held = [], 0
                with system.open_input_stream(f"{folder}/{name}", compression=None) as source:
                    for fields, http, payload in read_records(source):
                        whole = fields["warc-type"] == "response"
                        digest = base64.b32decode(fields["warc-payload-digest"].partition(":")[2]).hex()
                        rows.append((_page_of(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"],
                                     _page_of(fields.get("warc-refers-to")), int(http["content-length"]), digest,
                                     payload if whole and payloads else None))
                        held += len(payload) if payloads else 200
                        if held >= CHUNK * 16:
                            yield _batch(rows)
                            rows, held = [], 0
                if rows:
                    yield _batch(rows)

    return index.repartitionByRange(max(1, index.count()), "file").mapInArrow(read, RECORD)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [column.split()[0] for column in RECORD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives on shared storage and list their records as read back."""
    path = new_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archives(spark, path, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
