"""Queries over the reading topics: the flagship rollup and its monitors and variants.

The flagship reads ``sensor-input`` from its first offset, sets aside messages
that are not readings, drops readings whose one-second window had already
closed when they arrived (per partition, in offset order, one second of allowed
disorder), and reports each closed window's sum once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.jsoncodec import parse_reading, reading_fields, reading_message, rollup_message
from eventide.functions.text import consumer_line, record_line, utf8
from eventide.functions.timefmt import iso_at_offset
from eventide.operators import eventtime as et
from eventide.operators.readings import READING_TOPICS, decode_readings
from eventide.operators.readings import reading_rejects as _reading_rejects
from eventide.operators.relational import distinct_estimate
from eventide.plans import tables
from eventide.session import new_run_folder, use_utc
from eventide.sources.topics import log_positions as _log_positions
from eventide.sources.topics import topic_replay as _topic_replay
from eventide.streaming.latest import last_readings, start_last_readings

SENSOR = "sensor-input"
MIC = "mic-input"
WINDOW = "1 second"
DELAY = "1 second"
# Columns that place a reading in its log: a partition of the topic, in offset order.
LOG = ("partition", "offset")


def sensor_readings(spark: SparkSession, folder: str, topics=SENSOR, keep: tuple[str, ...] = LOG,
                    with_text: bool = False) -> DataFrame:
    """Readings of the given topics with the columns ``keep``, ``ts`` and ``data``."""
    return decode_readings(tables.topics(spark, folder, topics), keep, with_text)


def reading_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per-second sums of on-time ``sensor-input`` readings, closed windows only: ``(ts, v)``."""
    r = sensor_readings(spark, folder)
    return et.rollup(r, ["partition"], ["offset"], size=WINDOW, delay=DELAY)


def rollup_restart_replay(spark: SparkSession, folder: str) -> DataFrame:
    """A full reprocessing of the readings topic from offset 0; equals the flagship's rows.

    :func:`eventide.streaming.jobs.start_rollup_replay` runs the same computation as
    a restartable stream into a fresh table, never the live one.
    """
    return reading_rollup(spark, folder)


def reading_rollup_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship rule with one-hour windows and one second of delay."""
    r = sensor_readings(spark, folder)
    return et.rollup(r, ["partition"], ["offset"], size="1 hour", delay=DELAY)


def reading_rollup_wide_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per-second rollup tolerating two hours of disorder."""
    r = sensor_readings(spark, folder)
    return et.rollup(r, ["partition"], ["offset"], size=WINDOW, delay="2 hours")


def reading_rollup_native(spark: SparkSession, folder: str) -> DataFrame:
    """Throughput mode: closed per-second sums under one topic-wide watermark, no per-log late filter.

    On a stored log this is what a single micro-batch with ``withWatermark``
    produces: every reading counts and windows closed by the latest event time
    minus the delay are reported. No per-log ordering is needed, so the plan is
    a scan, a map-side partial sum and one small shuffle.
    """
    r = sensor_readings(spark, folder, keep=())
    return et.closed_windows(r, "ts", "data", WINDOW, DELAY)


def combined_topic_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship rollup over sensor and microphone readings together; a log is (topic, partition)."""
    r = sensor_readings(spark, folder, [SENSOR, MIC], keep=("topic", *LOG))
    return et.rollup(r, ["topic", "partition"], ["offset"], size=WINDOW, delay=DELAY)


def device_second_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per-device (message key), per-second sums of on-time readings, closed windows only."""
    r = sensor_readings(spark, folder, keep=(*LOG, "key"))
    sums = et.rollup(r, ["partition"], ["offset"], size=WINDOW, delay=DELAY, keys=["key"])
    return sums.select(utf8("key").alias("device"), "ts", "v")


def rollup_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship's closed windows encoded as rollup-topic messages ``{"ts":<ms>,"v":<v>}``."""
    return reading_rollup(spark, folder).select("ts", rollup_message("ts", "v").alias("value"))


def readings_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of all reading topics: ``(topic, partition, offset, ts, data)``."""
    return decode_readings(tables.topics(spark, folder, list(READING_TOPICS)), ("topic", *LOG))


def reading_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading: the watermark on arrival and the lateness verdict under the per-log rule."""
    r = sensor_readings(spark, folder)
    return et.flag_late(r, ["partition"], ["offset"], size=WINDOW, delay=DELAY).select(
        "partition", "offset", "ts", "wm", "late")


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship's side output: readings dropped as late, and how far behind they were."""
    r = sensor_readings(spark, folder)
    flagged = et.flag_late(r, ["partition"], ["offset"], size=WINDOW, delay=DELAY)
    return flagged.where("late").select("partition", "offset", "ts", "data", "behind_ms")


def late_counts_by_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition of ``sensor-input``: messages, readings, late readings and the late share.

    Every message goes through the late rule, with a null event time when it is
    not a reading: such rows move no maxima and are never late, so one aggregate
    counts messages, readings and late readings together, without a join.
    """
    messages = tables.topics(spark, folder, SENSOR)
    d = messages.select("partition", "offset", parse_reading(F.col("value").cast("string")).alias("_p"))
    ok, ts, _ = reading_fields(F.col("_p"))
    every = d.select("partition", "offset", F.when(ok, ts).alias("ts"))
    flagged = et.flag_late(every, ["partition"], ["offset"], size=WINDOW, delay=DELAY)
    counts = flagged.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"), F.count("ts").alias("readings"),
        F.count_if(F.col("late") & F.col("ts").isNotNull()).alias("late"))
    return counts.withColumn("late_share", F.when(F.col("readings") > 0, F.col("late") / F.col("readings")))


def late_share_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition and UTC hour of send time: readings, late readings and their share, for alerting.

    A producer whose clock drifts or whose uploads buffer shows up as a rising
    late share in its partition before the rollup visibly loses data.
    """
    messages = tables.topics(spark, folder, SENSOR).withColumnRenamed("timestamp", "sent_at")
    r = decode_readings(messages, keep=("partition", "offset", "sent_at"))
    flagged = et.flag_late(r, ["partition"], ["offset"], size=WINDOW, delay=DELAY)
    return (flagged.groupBy("partition", F.date_trunc("hour", "sent_at").alias("hour"))
                   .agg(F.count(F.lit(1)).alias("readings"), F.count_if("late").alias("late"))
                   .withColumn("late_share", F.col("late") / F.col("readings")))


def late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected totals of published seconds that lost late readings: ``(ts, published, late, v)``.

    ``published`` is what the flagship reported, null if it reported nothing; ``v`` is the sum with the ``late`` readings.
    """
    totals = et.window_totals(sensor_readings(spark, folder), ["partition"], ["offset"], size=WINDOW, delay=DELAY)
    return totals.where("late > 0").select("ts", "published", "late", "v")


def late_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that made the flagship drop later ones, to find producers whose clock runs ahead."""
    messages = tables.topics(spark, folder, SENSOR).withColumnRenamed("timestamp", "sent_at")
    r = decode_readings(messages, keep=(*LOG, "key", "sent_at"))
    found = et.late_causes(r, ["partition"], "offset", ["key", "sent_at"], size=WINDOW, delay=DELAY)
    return found.select(*LOG, utf8("key").alias("device"), "ts", "sent_at", "dropped", "lost")


def device_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """When each device was sending, and how long it was silent before: a session ends with five minutes of silence."""
    r = sensor_readings(spark, folder, keep=("key",)).where(F.col("key").isNotNull())
    return et.sessions(r, "key", gap="5 minutes").withColumn("key", utf8("key")).withColumnRenamed("key", "device")


def device_last_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's latest reading, from the table that a stream over the whole topic keeps up to date.

    Runs :func:`eventide.streaming.latest.start_last_readings` into a new folder under ``spark.checkpoint.dir``.
    """
    use_utc(spark)
    run = new_run_folder(spark, "last-readings")
    source = tables.path(folder, "topic_messages") + "*"  # Spark streams a table that is a single file only through a pattern
    start_last_readings(spark, source, f"{run}/table", f"{run}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    return last_readings(spark, f"{run}/table")


def reading_second_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per-second count and sum over every reading of the stored log, late ones included."""
    r = sensor_readings(spark, folder, keep=())
    return et.tumbling_sums(r, "ts", "data", WINDOW, count_col="doc_count")


def device_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per device key: reading count, sum of data and first/last event time over the whole topic."""
    r = sensor_readings(spark, folder, keep=("key",))
    agg = r.groupBy("key").agg(F.count(F.lit(1)).alias("readings"), F.sum("data").alias("total"),
                               F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return agg.select(utf8("key").alias("device"), "readings", "total", "first_ts", "last_ts")


def approx_distinct_devices_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct device keys per UTC minute of event time (null keys ignored).

    Uses mergeable HLL sketches (exact for small counts, about 1% error beyond),
    so only one sketch per minute and task crosses the shuffle.
    """
    r = sensor_readings(spark, folder, keep=("key",)).where(F.col("key").isNotNull())
    return (r.groupBy(F.date_trunc("minute", "ts").alias("minute"))
             .agg(distinct_estimate("key").alias("devices")))


def reading_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine report of the reading topics: every non-reading with its reason."""
    return _reading_rejects(tables.topics(spark, folder, list(READING_TOPICS)))


def reading_record_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Readings rendered as ``Record{timestamp=..., data=...}`` log lines."""
    r = sensor_readings(spark, folder, with_text=True)
    return r.select("partition", "offset", record_line("timestamp", "data").alias("line"))


def restamped_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings re-encoded as canonical wire messages at a fixed +02:00 offset."""
    r = sensor_readings(spark, folder)
    return r.select("partition", "offset", reading_message(iso_at_offset("ts", "+02:00"), "data").alias("value"))


def topic_replay(spark: SparkSession, folder: str, topic: str = SENSOR) -> DataFrame:
    """One topic, first to last offset, every partition: ``(partition, offset, key, value)`` unchanged."""
    return _topic_replay(tables.topics(spark, folder, topic), topic)


def consumer_lines(spark: SparkSession, folder: str, topic: str = SENSOR) -> DataFrame:
    """Every message of a topic rendered as the console consumer's line."""
    m = tables.topics(spark, folder, topic)
    return m.select("partition", "offset",
                    consumer_line("offset", utf8("key"), utf8("value")).alias("line"))


def resent_messages_by_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic log: messages, distinct (key, value) payloads, and messages that repeat an earlier payload.

    At-least-once producers send some messages again; the rollup counts each copy,
    so a rising ``resent`` share explains totals that run high. Copies are counted
    map-side per payload before the shuffle, then summed per log.
    """
    m = tables.topics(spark, folder).where(F.col("value").isNotNull())
    per_payload = m.groupBy("topic", "partition", "key", "value").agg(F.count(F.lit(1)).alias("n"))
    return (per_payload.groupBy("topic", "partition")
            .agg(F.sum("n").alias("messages"), F.count(F.lit(1)).alias("payloads"))
            .withColumn("resent", F.col("messages") - F.col("payloads")))


def log_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic log: message count, offset and send-time ranges, null values."""
    return _log_positions(tables.topics(spark, folder))
