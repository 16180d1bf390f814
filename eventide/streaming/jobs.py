"""Restartable streaming jobs.

Every job reads its source from the earliest position with a declared schema,
keeps its progress (and any state) in a checkpoint folder, and writes each
micro-batch so that a batch re-run after a failure replaces, rather than
duplicates, its output. Checkpoints default to a sub-folder of the cluster's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide.functions import kernels as K
from eventide.functions.jsoncodec import rollup_message
from eventide.functions.text import csv_line, pair_line
from eventide.functions.timefmt import epoch_ms
from eventide.operators.audio import recording_readings
from eventide.operators.durations import to_ms
from eventide.operators.readings import decode_readings
from eventide.operators.relational import insert_into
from eventide.plans.archive import validated
from eventide.plans.dashboard import load_documents
from eventide.schemas import ARCHIVE_ROW, RECORDING, ROLLUP_SINK, WIKI_EDIT
from eventide.session import checkpoint_root
from eventide.sinks.topics import write_batch_table, write_topic_batch
from eventide.sources.files import line_stream
from eventide.sources.topics import topic_partitions, topic_stream
from eventide.streaming.closing import closing_windows

# Largest micro-batch of jobs that hold one partition's share of it in a Python worker.
BATCH_LIMITS = {"parquet": {"maxBytesPerTrigger": str(4 << 30)}, "kafka": {"maxOffsetsPerTrigger": "20000000"}}


def _limited(transport: str, options: dict[str, str] | None) -> dict[str, str]:
    """Source options with a limit for micro-batches, unless they have one."""
    limited = any(name.endswith("PerTrigger") for name in options or {})
    return {**({} if limited else BATCH_LIMITS[transport]), **(options or {})}


def _checkpoint(spark: SparkSession, checkpoint: str | None, job: str) -> str:
    if checkpoint:
        return checkpoint
    root = checkpoint_root(spark)
    if root is None:
        raise ValueError(f"{job}: pass a checkpoint folder or set spark.checkpoint.dir")
    return f"{root.rstrip('/')}/{job}"


def _start(writer, trigger: dict | None) -> StreamingQuery:
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def drop_late_stream(readings: DataFrame, log_cols: list[str], order_col: str, ts_col: str = "ts",
                     size: str | int = "1 second", delay: str | int = "1 second") -> DataFrame:
    """Streaming form of the per-log late filter: each log's running maximum lives in the state store.

    Rows of one log within a micro-batch are sorted by ``order_col`` and the
    running maximum continues from the previous batch, so the result does not
    depend on how the log is cut into batches. A log's rows of one micro-batch
    are processed together; bound them with ``maxOffsetsPerTrigger`` /
    ``maxFilesPerTrigger``.
    """
    d = readings.withColumn("_ms", epoch_ms(ts_col))
    fn = functools.partial(K.late_filter_state, size_ms=to_ms(size), delay_ms=to_ms(delay),
                           order_col=order_col, ms_col="_ms")
    return d.groupBy(*log_cols).applyInPandasWithState(
        fn, outputStructType=d.schema, stateStructType="prev LONG", outputMode="append",
        timeoutConf="NoTimeout").drop("_ms")


def native_rollup_stream(messages: DataFrame, size: str = "1 second", delay: str = "1 second") -> DataFrame:
    """Closed-window sums ``(ts, v)`` of a stream of topic messages under one query-wide watermark: the throughput mode.

    There is no per-log state and no Python. Readings of partitions that are behind the most advanced one may be dropped.
    """
    sums = (decode_readings(messages, ()).withWatermark("ts", delay)
            .groupBy(F.window("ts", size)).agg(F.sum("data").alias("v")))
    return insert_into(sums.select(F.col("window.start").alias("wstart"), F.col("v").cast("long")), ROLLUP_SINK)


def fan_out(*sinks: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function sending each micro-batch to several sinks, computing it once."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink in sinks:
                sink(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def console_copy(batch: DataFrame, batch_id: int) -> None:
    """Print a micro-batch's rows (the rollup's results per batch are few: one per closed window)."""
    n = batch.count()
    if n:
        batch.show(n=n, truncate=False)


def start_rollup(spark: SparkSession, source: str, rollup_topic: str, checkpoint: str | None = None, *,
                 table: str | None = None, topics: str | list[str] = "sensor-input", transport: str = "parquet",
                 size: str = "1 second", delay: str = "1 second", print_rows: bool = True, native: bool = False,
                 source_options: dict[str, str] | None = None, trigger: dict | None = None,
                 partitions: Sequence[int] | None = None) -> StreamingQuery:
    """The flagship job: topic -> readings -> late filter -> closed 1 s sums -> rollup topic (+ table, console).

    Each closed window goes to ``rollup_topic`` as ``{"ts": <epoch ms>, "v": <long>}``.
    ``table``, when given, also receives ``(ts, v)`` rows -- use a new table and
    a new checkpoint for a deliberate replay of the whole topic. Restarting with
    the same checkpoint resumes from saved offsets and state.

    A window closes when the slowest partition has passed it (see :mod:`eventide.streaming.closing`). The job waits for all
    partitions that the topic has when it starts, or for ``partitions`` only; a reading from any other one stops it with an
    error. Each partition must reach the stream in offset order, as from Kafka; with the Parquet transport, land its files so.
    ``native=True`` has one watermark for all (see :func:`native_rollup_stream`).
    """
    ckpt = _checkpoint(spark, checkpoint, "reading_rollup")
    messages = topic_stream(spark, source, topics, transport, _limited(transport, source_options))

    def to_topic(batch: DataFrame, batch_id: int) -> None:
        write_topic_batch(batch.select(rollup_message("ts", "v").alias("value")), rollup_topic, "rollup-output",
                          batch_id, transport, writer=ckpt)

    sinks = [to_topic]
    if table:
        sinks.append(lambda batch, batch_id: write_batch_table(batch, table, batch_id))
    if print_rows:
        sinks.append(console_copy)
    send = fan_out(*sinks)
    if native:
        rows = native_rollup_stream(messages, size, delay)
    else:
        names = [topics] if isinstance(topics, str) else topics
        logs = [(t, p) for t in names for p in partitions] if partitions else topic_partitions(spark, source, topics, transport)
        if not logs:
            raise ValueError(f"{source} has no messages of {topics} yet; name the partitions to wait for")
        rows = drop_late_stream(decode_readings(messages, ("topic", "partition", "offset")), ["topic", "partition"], "offset", "ts", size, delay)
        send = closing_windows(send, f"{ckpt.rstrip('/')}/open-windows", logs, size=size, delay=delay)
    return _start(rows.writeStream.outputMode("append").option("checkpointLocation", ckpt).foreachBatch(send), trigger)


class LiveTableError(ValueError):
    """A replay was pointed at the live job's table."""


def start_rollup_replay(spark: SparkSession, source: str, new_table: str, checkpoint: str, *, live_table: str,
                        rollup_topic: str | None = None, **options) -> StreamingQuery:
    """Reprocess the readings topic from offset 0 into a fresh rollup table beside the live job.

    Refuses the live job's table, and refuses a table that already holds rows
    unless ``checkpoint`` is this replay's own (a resume). Stopping and restarting
    with the same checkpoint continues where it left off; no window is written twice.
    """
    from eventide.sources.store import has_rows, path_exists

    if new_table.rstrip("/") == live_table.rstrip("/"):
        raise LiveTableError(f"replay target {new_table} is the live table")
    if has_rows(spark, new_table) and not path_exists(spark, f"{checkpoint.rstrip('/')}/offsets"):
        raise LiveTableError(f"replay target {new_table} already holds rows from another job")
    topic = rollup_topic or f"{new_table.rstrip('/')}_messages"
    return start_rollup(spark, source, topic, checkpoint, table=new_table, **options)


def start_reading_quarantine(spark: SparkSession, source: str, quarantine: str, checkpoint: str | None = None, *,
                             topics: str | list[str] = ("sensor-input", "mic-input", "raw-records"),
                             transport: str = "parquet", source_options: dict[str, str] | None = None,
                             trigger: dict | None = None) -> StreamingQuery:
    """Write every message of the reading topics that is not a reading, with its reason, to a quarantine table."""
    from eventide.operators.readings import reading_rejects

    ckpt = _checkpoint(spark, checkpoint, "reading_quarantine")
    rejects = reading_rejects(topic_stream(spark, source, list(topics), transport, source_options))
    writer = (rejects.writeStream.format("parquet").option("path", quarantine)
              .option("checkpointLocation", ckpt).outputMode("append"))
    return _start(writer, trigger)


def start_line_quarantine(spark: SparkSession, folder: str, quarantine: str, checkpoint: str | None = None, *,
                          trigger: dict | None = None) -> StreamingQuery:
    """Write every landed line that is not a reading, with its reason, to a quarantine table."""
    from eventide.operators.readings import line_rejects

    ckpt = _checkpoint(spark, checkpoint, "line_quarantine")
    rejects = line_rejects(line_stream(spark, folder).withColumnRenamed("value", "line"))
    writer = (rejects.writeStream.format("parquet").option("path", quarantine)
              .option("checkpointLocation", ckpt).outputMode("append"))
    return _start(writer, trigger)


def start_line_ingest(spark: SparkSession, folder: str, readings_topic: str, checkpoint: str | None = None, *,
                      transport: str = "parquet", max_files_per_trigger: int | None = None,
                      trigger: dict | None = None) -> StreamingQuery:
    """Move each line of files landing in ``folder`` into the readings topic as one unparsed message.

    The checkpoint remembers which files were sent; after a restart no line is sent again.
    """
    ckpt = _checkpoint(spark, checkpoint, "line_ingest")
    lines = line_stream(spark, folder, max_files_per_trigger)

    def send(batch: DataFrame, batch_id: int) -> None:
        write_topic_batch(batch, readings_topic, "sensor-input", batch_id, transport, writer=ckpt, value="value")

    return _start(lines.writeStream.option("checkpointLocation", ckpt).foreachBatch(send), trigger)


def start_csv_sink(df: DataFrame, path: str, checkpoint: str, sep: str = ",",
                   trigger: dict | None = None) -> StreamingQuery:
    """Write a stream as delimited text without a header (nulls empty, fields holding the separator quoted)."""
    writer = (df.writeStream.format("csv").option("path", path).option("checkpointLocation", checkpoint)
              .option("header", "false").option("sep", sep).outputMode("append"))
    return _start(writer, trigger)


def start_rollup_loader(spark: SparkSession, source: str, store: str, index: str = "rollups",
                        checkpoint: str | None = None, *, transport: str = "parquet",
                        source_options: dict[str, str] | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Append rollup messages as documents to ``store/index``, partitioned by UTC day.

    Unreadable messages are stored tagged rather than failing the job; the file
    sink's commit log makes each micro-batch land exactly once across restarts.
    """
    ckpt = _checkpoint(spark, checkpoint, f"rollup_loader_{index}")
    docs = load_documents(topic_stream(spark, source, "rollup-output", transport, source_options))
    writer = (docs.writeStream.format("parquet").partitionBy("day").option("checkpointLocation", ckpt)
              .option("path", f"{store.rstrip('/')}/{index}").outputMode("append"))
    return _start(writer, trigger)


def start_topic_archive(spark: SparkSession, source: str, archive: str, quarantine: str,
                        checkpoint: str | None = None, *, transport: str = "parquet",
                        source_options: dict[str, str] | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Copy strictly validated ``raw-records`` readings to CSV (no header); failing messages to quarantine.

    The archive's row type is checked against its declared schema before the
    stream starts. Each micro-batch replaces its own output folder if re-run.
    """
    ckpt = _checkpoint(spark, checkpoint, "topic_archive")
    checked = validated(topic_stream(spark, source, "raw-records", transport, source_options))
    insert_into(checked.select("timestamp", "data"), ARCHIVE_ROW)

    def write(batch: DataFrame, batch_id: int) -> None:
        good = batch.where(F.col("reason").isNull()).select("timestamp", "data")
        write_batch_table(good.select(csv_line("timestamp", "data").alias("value")), archive, batch_id, "text")
        bad = batch.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")
        write_batch_table(bad, quarantine, batch_id)

    writer = checked.writeStream.option("checkpointLocation", ckpt).foreachBatch(fan_out(write))
    return _start(writer, trigger)


def held_peaks_stream(recordings: DataFrame) -> DataFrame:
    """Streaming peak hold per device: ``device, started_at, frame_no, peak, held_peak``.

    Every recording counts once, however far its device lags behind others and however late a copy of it arrives: the state
    store keeps the keys of all recordings, about 40 bytes each. Only peaks are shuffled, no audio. Each device's held value
    lives in the state store too, so a device's recordings must reach the stream in time order, as a recorder uploads them.
    """
    from eventide.functions.audio import recording_peaks

    rec = recordings.select("device", "started_at", recording_peaks("pcm").alias("peaks")).dropDuplicates(["device", "started_at"])
    f = rec.select("device", "started_at", F.posexplode("peaks").alias("frame_no", "peak"))
    schema = T.StructType([f.schema["device"], f.schema["started_at"], f.schema["frame_no"], f.schema["peak"],
                           T.StructField("held_peak", T.FloatType())])
    return f.groupBy("device").applyInPandasWithState(
        K.hold_state, outputStructType=schema, stateStructType="held FLOAT", outputMode="append",
        timeoutConf="NoTimeout")


def start_held_peaks(spark: SparkSession, recordings_folder: str, out: str, checkpoint: str | None = None, *,
                     max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Stream recordings landing in a folder to per-frame held peaks in a Parquet table (exactly once)."""
    ckpt = _checkpoint(spark, checkpoint, "held_peaks")
    reader = spark.readStream.schema(RECORDING)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    held = held_peaks_stream(reader.parquet(recordings_folder))
    writer = (held.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
              .outputMode("append"))
    return _start(writer, trigger)


def start_live_edit_volume(spark: SparkSession, edits_folder: str, results_topic: str,
                           checkpoint: str | None = None, *, transport: str = "parquet", clock: str = "processing",
                           settle: str = "1 minute", trigger: dict | None = None) -> StreamingQuery:
    """Edit volume per user per 5 s, sent as ``(user,bytes)`` lines to the results topic.

    ``clock="processing"`` stamps each micro-batch with the time it runs, as the
    live feed job counts; ``clock="arrival"`` windows on the stored ``arrived_at``
    so a replay gives the same windows. Windows are updated as batches arrive
    (update mode); each update is one message keyed ``<window start ms>|<user>``,
    and the latest message of a key holds that window's total.

    Windows of processing time leave the state once the job's clock is ``settle`` past their end. No edit is lost by that, as
    none can join an earlier window unless the clock is set back further. Windows of arrival time stay, since a replay may
    bring edits of any age.
    """
    ckpt = _checkpoint(spark, checkpoint, f"edit_volume_{clock}")
    edits = spark.readStream.schema(WIKI_EDIT).parquet(edits_folder).where(F.col("user").isNotNull())
    if clock == "processing":
        edits = edits.withColumn("_t", F.current_timestamp()).withWatermark("_t", settle)
    elif clock == "arrival":
        edits = edits.withColumn("_t", F.col("arrived_at"))
    else:
        raise ValueError(f"unknown clock {clock!r}")
    sums = (edits.groupBy(F.window("_t", "5 seconds"), "user")
                 .agg(F.coalesce(F.sum("byte_diff"), F.lit(0)).cast("long").alias("bytes")))

    def send(batch: DataFrame, batch_id: int) -> None:
        # Keyed by window and user, so a reader keeps the latest message per key (a compacted topic).
        key = F.concat(F.unix_millis("window.start").cast("string"), F.lit("|"), F.col("user"))
        write_topic_batch(batch.select(key.alias("key"), pair_line("user", "bytes").alias("value")), results_topic,
                          "edit-volume", batch_id, transport, writer=ckpt, key="key")

    writer = sums.writeStream.outputMode("update").option("checkpointLocation", ckpt).foreachBatch(send)
    return _start(writer, trigger)




def start_loudness_feed(spark: SparkSession, recordings: str, readings_topic: str, checkpoint: str | None = None, *,
                        table: str | None = None, transport: str = "parquet", max_files_per_trigger: int | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Publish one loudness reading per audio frame as recordings arrive, each as a keyless message of ``mic-input``.

    ``recordings`` is a folder or a pattern. A recording (device, started_at) is published once, however late a copy of it
    arrives: the state store keeps the keys of all recordings, about 40 bytes each, and no audio. Only readings are shuffled,
    not the audio they were measured from. After a stop the job goes on where it was; a batch that was cut off replaces what it
    had written. ``table``, when given, also receives ``(device, started_at, frame_no, value)``.
    """
    ckpt = _checkpoint(spark, checkpoint, "loudness_feed")
    reader = spark.readStream.schema(RECORDING)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    readings = recording_readings(reader.parquet(recordings)).dropDuplicates(["device", "started_at"])
    rows = readings.select("device", "started_at", F.explode("readings").alias("r")).select("device", "started_at", "r.frame_no", "r.value")

    def to_topic(batch: DataFrame, batch_id: int) -> None:
        write_topic_batch(batch, readings_topic, "mic-input", batch_id, transport, writer=ckpt)

    sinks = [to_topic]
    if table:
        sinks.append(lambda batch, batch_id: write_batch_table(batch, table, batch_id))
    return _start(rows.writeStream.option("checkpointLocation", ckpt).foreachBatch(fan_out(*sinks)), trigger)
