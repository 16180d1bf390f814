"""Token-id files: the ids of a document table in document order, coded with Simple-8b.

A file set is a Parquet folder. Each row is a segment of whole documents with the columns

* ``part``, ``part_start``: the file part, and how many ids of that part come before the segment;
* ``doc_ids``, ``lengths``: the documents of the segment in order, and how many ids each has;
* ``words``, ``blocks``, ``escapes``: the segment's ids (see ``simple8b``), as little-endian binary.

Parts and segments follow one another in ascending document id, so that ids can be read as one long array.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.shipping import ship_package
from eventide.llm.simple8b import Packed, pack, unpack
from eventide.llm.storage import new_folder
from eventide.llm.textmap import list_array, slices
from eventide.llm.tokenids import TokenCoder, append_id

SEGMENT = ("part long, part_start long, doc_ids array<long>, lengths array<long>, "
           "words binary, blocks binary, escapes binary")


def write_token_files(documents: DataFrame, path: str, *, text: str = "text", doc_id: str = "doc_id", end_id: int = 2,
                      tokenizer: str | None = None) -> None:
    """Encode every text, close it with ``end_id`` and write all ids in ascending ``doc_id`` order.

    Null counts as empty, so each row has at least the closing id. Null ids come first; rows with equal ids follow one
    another in the order of their texts' hashes. An empty table gives a folder without segments.
    """
    ship_package(documents.sparkSession)
    coder = TokenCoder(documents.sparkSession, tokenizer)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done = TaskContext.get().partitionId(), 0
        for piece in slices(batches):
            ids, first = append_id(*coder.encode(piece["text"]), end_id)
            packed = pack(ids)
            rows = np.array([len(piece)])
            yield pa.RecordBatch.from_arrays([
                pa.array([part]), pa.array([done]), list_array(rows, piece["doc_id"]),
                list_array(rows, pa.array(np.diff(first))), *(pa.array([x.tobytes()]) for x in packed[1:])],
                names=["part", "part_start", "doc_ids", "lengths", "words", "blocks", "escapes"])
            done += len(ids)

    rows = documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"),
                            F.col(f"`{text}`").cast("string").alias("text")).withColumn("tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    ordered.mapInArrow(segments, SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Segments of a file set with ``start``, the number of ids in the whole set before the segment."""
    stored = spark.read.schema(SEGMENT).parquet(path)
    parts = stored.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # One row for each written file part, so it is always small.
    return stored.join(F.broadcast(offsets), "part").withColumn("start", F.col("before") + F.col("part_start"))


def segment_ids(words: bytes, blocks: bytes, escapes: bytes, count: int) -> np.ndarray:
    """Ids of one segment as uint32."""
    return unpack(Packed(count, np.frombuffer(words, np.uint64), np.frombuffer(blocks, np.int32),
                         np.frombuffer(escapes, np.uint64))).astype("<u4")


def document_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a file set: where its ids begin, how many there are, and their CRC-32."""
    ship_package(spark)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                lengths = batch["lengths"][i].values.to_numpy(zero_copy_only=False).astype(np.int64)
                edges = np.append(0, np.cumsum(lengths))
                ids = segment_ids(*(batch[c][i].as_py() for c in ("words", "blocks", "escapes")), edges[-1])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][i].values, pa.array(edges[:-1] + batch["start"][i].as_py()), pa.array(lengths),
                     pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_token_files(spark, path).select("start", "doc_ids", "lengths", "words", "blocks", "escapes").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' token files to shared storage and list each document's ids as read back."""
    path = new_folder(spark, "token-ids")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return document_checksums(spark, path)
