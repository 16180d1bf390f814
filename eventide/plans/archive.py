"""The topic archive: strictly validated readings of ``raw-records`` copied to CSV text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.jsoncodec import archive_record
from eventide.functions.rows import select_where
from eventide.functions.text import csv_line
from eventide.plans import tables

ARCHIVE_TOPIC = "raw-records"


def validated(messages: DataFrame) -> DataFrame:
    """Messages with the strict decode: ``topic, partition, offset, reason, timestamp, data``."""
    d = messages.select("topic", "partition", "offset", archive_record(F.col("value").cast("string")).alias("r"))
    return d.select("topic", "partition", "offset", "r.reason", "r.timestamp", "r.data")


def topic_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Passing messages as the archive's rows ``(timestamp, data)``."""
    v = validated(tables.topics(spark, folder, ARCHIVE_TOPIC))
    return select_where(v, F.col("reason").isNull(), F.col("timestamp"), F.col("data"))


def archive_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Failing messages with the first failed rule: ``(partition, offset, reason)``."""
    v = validated(tables.topics(spark, folder, ARCHIVE_TOPIC))
    return select_where(v, F.col("reason").isNotNull(), F.col("partition"), F.col("offset"), F.col("reason"))


def archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The exact comma-separated lines the archive writes (no header, null as an empty field)."""
    return topic_archive(spark, folder).select(csv_line("timestamp", "data").alias("line"))
