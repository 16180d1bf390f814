"""Message topics as DataFrames in the envelope shape of Spark's Kafka source.

Two transports share that shape:

* ``kafka`` -- Spark's Kafka source (needs the spark-sql-kafka package on the
  classpath and a reachable broker);
* ``parquet`` -- a topic log stored as Parquet (an archive of a topic, or a
  landing folder written by :mod:`eventide.sinks.topics`), where ``partition``
  and ``offset`` are ordinary columns.

Batch reads replay a topic from its first to its last offset; stream reads
start from the earliest offset and remember their position in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.schemas import ENVELOPE

TRANSPORTS = ("parquet", "kafka")


def _check_transport(transport: str) -> None:
    if transport not in TRANSPORTS:
        raise ValueError(f"unknown transport {transport!r}; expected one of {TRANSPORTS}")


def _topics_filter(df: DataFrame, topics: str | Sequence[str] | None) -> DataFrame:
    if topics is None:
        return df
    names = [topics] if isinstance(topics, str) else list(topics)
    return df.where(F.col("topic").isin(*names))


def read_topics(spark: SparkSession, location: str, topics: str | Sequence[str] | None = None,
                transport: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Batch replay of one or more topics from the earliest to the latest offset.

    ``location`` is a Parquet path for the parquet transport, or the broker list
    for Kafka. The topic filter reaches the Parquet scan as a pushed filter.
    """
    _check_transport(transport)
    if transport == "kafka":
        names = [topics] if isinstance(topics, str) else list(topics or [])
        reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", location)
                  .option("subscribe", ",".join(names))
                  .option("startingOffsets", "earliest").option("endingOffsets", "latest"))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(*ENVELOPE.fieldNames())
    envelope = spark.read.schema(ENVELOPE).parquet(location).select(*ENVELOPE.fieldNames())
    return _topics_filter(envelope, topics)


def topic_stream(spark: SparkSession, location: str, topics: str | Sequence[str] | None = None,
                 transport: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Streaming subscription to topics, from the earliest offset, with the declared envelope schema."""
    _check_transport(transport)
    if transport == "kafka":
        names = [topics] if isinstance(topics, str) else list(topics or [])
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", location)
                  .option("subscribe", ",".join(names)).option("startingOffsets", "earliest"))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(*ENVELOPE.fieldNames())
    reader = spark.readStream.schema(ENVELOPE)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return _topics_filter(reader.parquet(location).select(*ENVELOPE.fieldNames()), topics)


def topic_partitions(spark: SparkSession, location: str, topics: str | Sequence[str], transport: str = "parquet") -> list[tuple[str, int]]:
    """The (topic, partition) pairs that topics have now: one row each, asked from the broker or read from the stored log."""
    _check_transport(transport)
    names = [topics] if isinstance(topics, str) else list(topics)
    if transport == "parquet":
        found = read_topics(spark, location, names).select("topic", "partition").distinct().collect()
        return sorted((r.topic, r.partition) for r in found)
    jvm = spark.sparkContext._jvm
    settings = jvm.java.util.HashMap()
    settings.put("bootstrap.servers", location)
    admin = jvm.org.apache.kafka.clients.admin.Admin.create(settings)
    try:
        described = admin.describeTopics(jvm.java.util.ArrayList(names)).allTopicNames().get()
        return sorted((name, part.partition()) for name in names for part in described.get(name).partitions())
    finally:
        admin.close()


def topic_replay(messages: DataFrame, topic: str = "sensor-input") -> DataFrame:
    """Every message of one topic, all partitions, as ``(partition, offset, key, value)`` bytes, unchanged."""
    return messages.where(F.col("topic") == F.lit(topic)).select("partition", "offset", "key", "value")


def log_positions(messages: DataFrame) -> DataFrame:
    """Per topic log: message count, offset range, send-time range and null values.

    One row per ``(topic, partition)``; a single partial/final aggregate.
    """
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_sent"),
        F.max("timestamp").alias("last_sent"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )
