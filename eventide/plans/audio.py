"""Queries over audio recordings: frames, loudness levels, peaks, and the loudness rollup.

A recording is identified by ``(device, started_at)``; repeated uploads count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import audio as ops
from eventide.operators import eventtime as et
from eventide.plans import tables
from eventide.session import new_run_folder, use_utc


def _levels(spark: SparkSession, folder: str) -> DataFrame:
    return ops.frame_levels(tables.recordings(spark, folder))


def frame_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Frames of 8,192 samples with their time and decoded float samples."""
    return ops.frame_sample_arrays(tables.recordings(spark, folder))


def frame_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Loudness per frame: float32 RMS and the integer level 0..100."""
    return _levels(spark, folder).select("device", "started_at", "frame_no", "rms", "level")


def frame_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Peak absolute sample per frame."""
    return _levels(spark, folder).select("device", "started_at", "frame_no", "peak")


def held_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Decaying peak hold per device across its frames in time order."""
    return ops.held_peaks(_levels(spark, folder))


def device_level_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and UTC second of frame time (ms): frame count and sum of levels; no late filter."""
    lv = _levels(spark, folder)
    return et.tumbling_sums(lv, "ts_ms", "level", "1 second", keys=["device"], count_col="frames") \
        .select("device", "ts", "frames", F.col("v").cast("long").alias("v"))


def recording_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per recording: frames, whole samples, loudest and mean level, and the held peak at its last frame."""
    held = ops.held_peaks(_levels(spark, folder), carry=("samples", "level"))
    return held.groupBy("device", "started_at").agg(
        F.count(F.lit(1)).cast("int").alias("frames"),
        F.sum("samples").cast("long").alias("samples"),
        F.max("level").alias("max_level"),
        F.avg("level").alias("mean_level"),
        F.max_by("held_peak", "frame_no").alias("last_held_peak"))


def loudness_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One loudness reading per frame, stamped as a wire reading at +02:00."""
    return ops.loudness_readings(_levels(spark, folder))


def loudness_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per-second sums of loudness levels under the flagship rule; each device is one log."""
    lv = _levels(spark, folder).select("device", "started_at", "frame_no", F.col("ts_ms").alias("ts"),
                                       F.col("level").cast("long").alias("data"))
    return et.rollup(lv, ["device"], ["started_at", "frame_no"], size="1 second", delay="1 second")


def approx_level_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: frame count and approximate median and 95th percentile of frame levels."""
    lv = _levels(spark, folder)
    q = F.percentile_approx("level", [0.5, 0.95], 10000)
    return (lv.groupBy("device").agg(F.count(F.lit(1)).alias("frames"), q.alias("_q"))
              .select("device", "frames", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def live_loudness_readings(spark: SparkSession, folder: str) -> DataFrame:
    """All messages that the continuous loudness feed publishes for the recordings, with the frame each one is from.

    Runs :func:`eventide.streaming.jobs.start_loudness_feed` over the stored recordings into a new folder under
    ``spark.checkpoint.dir`` and returns what it wrote.
    """
    from eventide.streaming.jobs import start_loudness_feed

    use_utc(spark)
    run = new_run_folder(spark, "loudness-feed")
    source = tables.path(folder, "recordings") + "*"  # Spark streams a table that is a single file only through a pattern
    query = start_loudness_feed(spark, source, f"{run}/topic", f"{run}/checkpoint", table=f"{run}/readings",
                                trigger={"availableNow": True})
    query.awaitTermination()
    sent = spark.read.schema("device string, started_at timestamp, frame_no int, value string").parquet(f"{run}/readings")
    return sent.select("device", "started_at", "frame_no", "value")
