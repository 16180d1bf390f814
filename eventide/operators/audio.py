"""Audio operators: frame levels and peaks, the per-device decaying peak hold, loudness readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions import audio as A
from eventide.functions import kernels as K
from eventide.functions.jsoncodec import reading_message
from eventide.functions.timefmt import iso_at_offset
from eventide.session import new_run_folder

MOST_REPEATED = 1_000_000  # keys of about 30 bytes
FRAME_KEY = ("device", "started_at", "frame_no")


def frame_levels(recordings: DataFrame) -> DataFrame:
    """Per distinct frame: ``device, started_at, frame_no, ts, ts_ms, samples, rms, level, peak``.

    Repeated recordings count once. Duplicates are removed after measuring,
    on the small per-frame rows, so the audio bytes are never shuffled.
    """
    f = A.frames(recordings)
    stats = f.select(*FRAME_KEY, "ts", "ts_ms", A.frame_stats("pcm").alias("_s"))
    stats = stats.select(*FRAME_KEY, "ts", "ts_ms", "_s.samples", "_s.rms", "_s.level", "_s.peak")
    return stats.dropDuplicates(list(FRAME_KEY))


def distinct_recordings(recordings: DataFrame) -> DataFrame:
    """Every recording (device, started_at) once, without moving the audio of those that occur once.

    Repeated keys are looked up first, in a scan without audio. They are sent to all tasks if there are at most
    ``MOST_REPEATED``; more are joined by a shuffle.
    """
    key = ["device", "started_at"]
    repeated = recordings.groupBy(*key).count().where("count > 1").select(*key)
    if repeated.limit(MOST_REPEATED + 1).count() <= MOST_REPEATED:
        repeated = F.broadcast(repeated)
    return recordings.join(repeated, key, "left_anti").select(*recordings.columns).union(
        recordings.join(repeated, key, "left_semi").select(*recordings.columns).dropDuplicates(key))


def frame_sample_arrays(recordings: DataFrame) -> DataFrame:
    """Per distinct frame: ``device, started_at, frame_no, ts, samples`` (array<float>)."""
    f = A.frames(distinct_recordings(recordings))
    return f.select(*FRAME_KEY, "ts", A.frame_samples("pcm").alias("samples"))


def held_peaks(levels: DataFrame, key: str = "device", order: Sequence[str] = ("started_at", "frame_no"),
               carry: Sequence[str] = (), block: Column | None = None) -> DataFrame:
    """Per device, frames in time order: the decaying peak hold ``held_peak`` (starts at 0).

    Returns ``key, order..., peak, carry..., held_peak``. A device's frames are cut into blocks, which must rise with
    the order: ``block``, by default the hour of the first column of ``order``. Blocks run in parallel. Each is first
    summed up as a function of the value carried into it (a carried value soon falls below the next peak, so that this
    function is short); one pass over these summaries gives the carried values, with which the blocks are held.
    The small per-frame rows are written to a new folder under ``spark.checkpoint.dir``, as measuring them is costly and
    they are read twice.
    """
    cols = [key, *order, "peak", *carry]
    block = F.date_trunc("hour", F.col(order[0])) if block is None else block
    schema = T.StructType([levels.schema[c] for c in cols] + [T.StructField("held_peak", T.FloatType())])
    frames = f"{new_run_folder(levels.sparkSession, 'frames')}/levels"
    levels.select(*cols).write.parquet(frames)
    levels = levels.sparkSession.read.schema(levels.select(*cols).schema).parquet(frames)
    # The log's name is never null, unlike the key, so that the join keeps the frames where they are.
    d = levels.select(F.to_json(F.struct(F.col(key).alias("k"))).alias("_log"), block.cast("string").alias("_block"), *cols)
    d = d.withColumn("_block", F.coalesce("_block", F.lit(""))).repartition("_log", "_block")
    summaries = d.select("_log", "_block", *order, "peak").sortWithinPartitions("_log", "_block", *order).mapInPandas(
        K.summarise_blocks, "_log string, _block string, head array<float>, ends array<float>")
    carried = summaries.repartition("_log").sortWithinPartitions("_log", "_block").mapInPandas(
        K.carry_blocks, "_log string, _block string, carried float")
    return d.join(carried, ["_log", "_block"]).sortWithinPartitions("_log", "_block", *order).mapInPandas(K.hold_blocks, schema)


def loudness_readings(levels: DataFrame, offset: str = "+02:00") -> DataFrame:
    """One wire reading per frame: ``device, started_at, frame_no, timestamp`` (ISO at ``offset``), ``data``."""
    return levels.select("device", "started_at", "frame_no",
                         iso_at_offset("ts_ms", offset).alias("timestamp"),
                         F.col("level").cast("long").alias("data"))


def recording_readings(recordings: DataFrame, offset: str = "+02:00") -> DataFrame:
    """Per recording with audio: ``device, started_at, readings``, an array of ``(frame_no, value)`` with a wire reading's text.

    The audio is measured where it lies; what follows handles a few dozen bytes per frame.
    """
    whole = F.length("pcm") - F.pmod(F.length("pcm"), F.lit(2))
    d = recordings.where(F.length("pcm") > 1).select("device", "started_at", whole.alias("_bytes"), A.recording_levels("pcm").alias("_levels"))

    def reading(level: Column, k: Column) -> Column:
        at = F.timestamp_micros(A.frame_end("started_at", k, F.col("_bytes")))
        return F.struct(k.cast("int").alias("frame_no"), reading_message(iso_at_offset(at, offset), level.cast("long")).alias("value"))
    return d.select("device", "started_at", F.transform("_levels", reading).alias("readings"))


def sequence_frame_levels(samples: DataFrame, key: str, order: Sequence[str], sample_col: str = "sample",
                          frame_size: int = 8) -> DataFrame:
    """Cut each key's ordered sample sequence into frames of ``frame_size`` and measure them.

    Returns ``key, frame_no, rms, level``; a short last frame uses its own
    samples. Positions come from :func:`eventide.operators.sequence.with_position`,
    so no key's whole sequence lands in one task; a frame's group holds at most
    ``frame_size`` samples.
    """
    from eventide.operators.sequence import with_position

    pos = with_position(samples, [key], order)
    framed = pos.select(key, (F.col("pos") / F.lit(frame_size)).cast("long").alias("frame_no"),
                        F.struct("pos", F.col(sample_col).cast("float").alias("x")).alias("_s"))
    grouped = framed.groupBy(key, "frame_no").agg(F.array_sort(F.collect_list("_s")).alias("_s"))
    xs = F.transform("_s", lambda s: s["x"])
    rms = A.rms_of(xs)
    return grouped.select(key, F.col("frame_no").cast("int").alias("frame_no"), rms.alias("rms"),
                          A.level_of(rms).alias("level"))
