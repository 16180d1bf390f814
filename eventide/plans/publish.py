"""Batch jobs that write query results where the service expects them: topics, the document store, the console.

Each writer is safe to re-run: topic writes go to a folder per run id that a
re-run replaces, and document loads overwrite only the days they hold.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.jsoncodec import reading_message, rollup_message
from eventide.operators import relational as rel
from eventide.plans import audio, dashboard, edits, readings
from eventide.sinks.topics import write_topic_batch
from eventide.sources.store import read_indices


def publish_rollup_messages(spark: SparkSession, folder: str, rollup_topic: str, run_id: int = 0,
                            transport: str = "parquet") -> None:
    """Append the flagship's closed windows to the rollup topic as ``{"ts":<ms>,"v":<v>}`` messages."""
    write_topic_batch(readings.rollup_messages(spark, folder), rollup_topic, "rollup-output", run_id, transport,
                      writer="reading-rollup")


def publish_edit_volume(spark: SparkSession, folder: str, results_topic: str, run_id: int = 0,
                        transport: str = "parquet") -> None:
    """Send each ``(user,bytes)`` line of the edit volume as one message to the results topic."""
    write_topic_batch(edits.edit_volume(spark, folder), results_topic, "edit-volume", run_id, transport, writer="edit-volume")


def publish_loudness(spark: SparkSession, folder: str, readings_topic: str, rollup_topic: str, run_id: int = 0,
                     transport: str = "parquet") -> None:
    """Write one loudness reading per audio frame to the readings topic, and the loudness rollup to the rollup topic."""
    lr = audio.loudness_readings(spark, folder)
    write_topic_batch(lr.select(reading_message("timestamp", "data").alias("value")), readings_topic,
                      "mic-input", run_id, transport, writer="loudness-readings")
    rolled = audio.loudness_rollup(spark, folder).select(rollup_message("ts", "v").alias("value"))
    write_topic_batch(rolled, rollup_topic, "rollup-output", run_id, transport, writer="loudness-rollup")


def store_rollup_documents(spark: SparkSession, folder: str, store: str, index: str = "rollups") -> None:
    """Load the rollup topic into ``store/index``, partitioned by UTC day; a re-run replaces the days it holds."""
    docs = dashboard.rollup_loader(spark, folder)
    (docs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
         .parquet(f"{store.rstrip('/')}/{index}"))


def rebuild_rollup_store(spark: SparkSession, store: str, new_store: str, index: str = "rollups",
                         prefix: str = dashboard.INDEX_PREFIX) -> None:
    """Write every rollup in the indices ``prefix*`` of ``store`` once to ``new_store/index``, partitioned by UTC day.

    The old store is only read. The new index must not exist yet. Documents are sorted by time, so that each day is a few files
    and a query for an hour reads little of them.
    """
    merged = dashboard.merge_copies(read_indices(spark, store, prefix))
    (merged.repartitionByRange("day", "doc_time").sortWithinPartitions("day", "doc_time")
           .write.mode("errorifexists").partitionBy("day").parquet(f"{new_store.rstrip('/')}/{index}"))


def store_late_corrections(spark: SparkSession, folder: str, table: str) -> None:
    """Write the corrected totals to a table of their own, apart from the published rollups; a re-run replaces them."""
    readings.late_corrections(spark, folder).write.mode("overwrite").parquet(table)


def stored_second_histogram(spark: SparkSession, store: str, prefix: str = dashboard.INDEX_PREFIX) -> DataFrame:
    """The per-second panel over every stored index matching ``prefix*``."""
    docs = read_indices(spark, store, prefix)
    return rel.date_histogram(docs, "doc_time", "v", "second", dashboard.DASHBOARD_TZ)


def stored_trailing_total(spark: SparkSession, store: str, now=dashboard.DEFAULT_NOW,
                          prefix: str = dashboard.INDEX_PREFIX) -> DataFrame:
    """The trailing-hour panel over the store; the ``day`` bound prunes partitions outside the hour."""
    return rel.trailing_sum(read_indices(spark, store, prefix), "doc_time", "v", now, "1 hour", day_col="day")


def print_lines(df: DataFrame, column: str | None = None) -> int:
    """Print every row (or one column) on the console, one partition at a time; returns the row count.

    Rows stream through ``toLocalIterator``, so the driver holds one partition at
    a time rather than the whole result.
    """
    rows: Iterator = df.toLocalIterator()
    n = 0
    for row in rows:
        print(row[column] if column else tuple(row))
        n += 1
    return n
