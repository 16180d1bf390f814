"""PCM audio: cutting recordings into frames and measuring each frame.

Audio is mono, 44,100 Hz, signed 16-bit little-endian. A frame holds 8,192
samples (16,384 bytes); a short last frame uses only its whole samples and an
odd trailing byte is ignored. Loudness follows the recorder's 32-bit float
arithmetic exactly: squares are summed in sample order in float32, divided by
the sample count, square-rooted, and the level is ``int(rms * 100f)``.

Framing is plain Spark SQL (the bytes cut into an array of frames with
``transform`` over ``sequence`` and binary ``substr``, then ``posexplode``);
the per-frame arithmetic runs in Arrow-batched UDFs with NumPy, which
reinterpret bytes as int16 without a per-sample JVM expression.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions import kernels as K

FRAME_BYTES = 16384
SAMPLE_RATE = 44100

FRAME_STATS = T.StructType([
    T.StructField("samples", T.IntegerType()),
    T.StructField("rms", T.FloatType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("peak", T.FloatType()),
])


def frames(recordings: DataFrame, frame_bytes: int = FRAME_BYTES, rate: int = SAMPLE_RATE,
           keep: tuple[str, ...] = ("device", "started_at")) -> DataFrame:
    """One row per frame: ``keep..., frame_no, ts, ts_ms, pcm`` (the frame's bytes).

    ``ts`` is the start time plus the samples up to the frame's end over the
    sample rate, truncated to microseconds; ``ts_ms`` truncates it to milliseconds.
    Null or empty audio gives no frame.
    """
    whole = F.length("pcm") - F.pmod(F.length("pcm"), F.lit(2))
    n = F.ceil(whole / F.lit(frame_bytes)).cast("int")
    d = recordings.select(*keep, "pcm", whole.alias("_bytes"), n.alias("_n")).where(F.col("_n") > 0)
    # Cut the bytes into an array of frames inside the row, then explode it: each
    # output row carries only its own frame, so memory stays linear in the recording.
    cut = F.transform(F.sequence(F.lit(0), F.col("_n") - 1),
                      lambda k: F.substr(F.col("pcm"), k * F.lit(frame_bytes) + 1,
                                         F.least(F.lit(frame_bytes), F.col("_bytes") - k * F.lit(frame_bytes))))
    d = d.select(*keep, "_bytes", F.posexplode(cut).alias("frame_no", "pcm"))
    ts_us = frame_end("started_at", F.col("frame_no"), F.col("_bytes"), frame_bytes, rate)
    return d.select(*keep, F.col("frame_no").cast("int").alias("frame_no"),
                    F.timestamp_micros(ts_us).alias("ts"),
                    F.timestamp_millis(F.floor(ts_us / 1000).cast("long")).alias("ts_ms"), "pcm")


frame_stats = F.pandas_udf(K.frame_stats_batch, FRAME_STATS)
frame_stats.__doc__ = "Per frame bytes: ``(samples, rms, level, peak)`` in the recorder's float32 arithmetic."

frame_samples = F.arrow_udf(K.frame_samples_batch, T.ArrayType(T.FloatType()))
frame_samples.__doc__ = "Per frame bytes: the samples as float32 in [-1, 1)."


def rms_of(samples: Column) -> Column:
    """float32 RMS of an array<float> column, summing squares in order (JVM-side, for short frames)."""
    acc = F.aggregate(samples, F.lit(0.0).cast("float"), lambda a, x: (a + x * x).cast("float"))
    return F.sqrt((acc / F.size(samples).cast("float")).cast("float")).cast("float")


def level_of(rms: Column) -> Column:
    """Integer level 0..100: rms times 100 in float32, truncated."""
    return (rms * F.lit(100.0).cast("float")).cast("float").cast("int")


def frame_end(started_at: Column | str, frame_no: Column, whole_bytes: Column, frame_bytes: int = FRAME_BYTES,
              rate: int = SAMPLE_RATE) -> Column:
    """When a frame ends, in microseconds since the epoch: the start plus the samples up to there over the sample rate."""
    samples = F.least((frame_no + 1) * F.lit(frame_bytes // 2), whole_bytes / 2).cast("long")
    return F.unix_micros(started_at) + F.floor(samples * F.lit(1_000_000) / F.lit(rate)).cast("long")


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def recording_levels(pcm: pd.Series) -> pd.Series:
    """The loudness level of every frame of a recording."""
    return K.recording_levels_batch(pcm, FRAME_BYTES)


@F.pandas_udf(T.ArrayType(T.FloatType()))
def recording_peaks(pcm: pd.Series) -> pd.Series:
    """The peak of every frame of a recording."""
    return K.recording_peaks_batch(pcm, FRAME_BYTES)
