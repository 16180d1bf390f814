"""The latest reading of each device, kept in a stored table while readings arrive.

The table has one folder per micro-batch that changed it, each a whole version with one row per device. A batch merges its
readings into the version before it, so one that runs again after a failure replaces its own version and nothing else.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.text import utf8
from eventide.operators.readings import decode_readings
from eventide.sinks.topics import write_batch_table
from eventide.sources.store import delete_folder, list_indices, path_exists
from eventide.sources.topics import topic_stream

# The latest reading has the latest event time, then the latest message time, then the highest partition and offset.
LATEST = "key binary, last struct<ts: timestamp, timestamp: timestamp, partition: int, offset: bigint, data: bigint>"
KEPT_VERSIONS = 3  # older ones are deleted, so a reader has two batches' time to finish


def latest_by_key(readings: DataFrame) -> DataFrame:
    """One row per key that is not null, with its latest reading; only one row per key and task is shuffled."""
    last = F.struct("ts", "timestamp", "partition", "offset", "data")
    return readings.where(F.col("key").isNotNull()).groupBy("key").agg(F.max(last).alias("last"))


def _version(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The newest whole version of a table, or the newest one before a batch."""
    numbers = [int(name.removeprefix("batch=")) for name in list_indices(spark, table) if name.startswith("batch=")]
    for number in sorted((n for n in numbers if before is None or n < before), reverse=True):
        if path_exists(spark, f"{table.rstrip('/')}/batch={number}/_SUCCESS"):
            return spark.read.schema(LATEST).parquet(f"{table.rstrip('/')}/batch={number}")
    return None


def _merge_into(table: str) -> Callable[[DataFrame, int], None]:
    written: list[int] = []  # versions of this run

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new, old = latest_by_key(batch), _version(spark, table, before=batch_id)
        if old is not None:
            new = new.union(old).groupBy("key").agg(F.max("last").alias("last"))
        write_batch_table(new, table, batch_id)
        written.append(batch_id)
        while len(written) > KEPT_VERSIONS:
            delete_folder(spark, f"{table.rstrip('/')}/batch={written.pop(0)}")
    return merge


def start_last_readings(spark: SparkSession, source: str, table: str, checkpoint: str, *, topics: str | list[str] = "sensor-input",
                        transport: str = "parquet", source_options: dict[str, str] | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep ``table`` at the latest reading of each device; read it with :func:`last_readings`.

    A reading that arrives late never replaces a newer one, so the order and size of batches do not matter. Messages that
    are not readings or have no key change nothing. After a stop, the same checkpoint and table go on where they were.
    """
    readings = decode_readings(topic_stream(spark, source, topics, transport, source_options), ("key", "timestamp", "partition", "offset"))
    writer = readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_merge_into(table))
    return (writer.trigger(**trigger) if trigger else writer).start()


def last_readings(spark: SparkSession, table: str) -> DataFrame:
    """The table's newest version: ``device, ts, data``, one row per device; empty before the first batch."""
    rows = _version(spark, table)
    rows = spark.createDataFrame([], LATEST) if rows is None else rows
    return rows.select(utf8("key").alias("device"), "last.ts", "last.data")
