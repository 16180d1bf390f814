"""Event-time operators: per-log watermarks, late-row filtering, tumbling and closed windows.

The rollup's lateness rule is defined per log (one topic partition, one landed
file, one device) in arrival order: every row proposes a watermark equal to its
event time minus the allowed delay, the watermark never moves back, and a row is
late when the last millisecond of its window is at or before the watermark left
by the rows before it. Being older than the watermark alone is not late.

In batch this is a running maximum per log. A plain ``Window.partitionBy(log)
.orderBy(offset)`` would stream a whole log through one task, so the running
maximum is computed in two levels instead: each log's arrival order is cut into
blocks, a prefix maximum runs over the (small) table of block maxima, and each row
combines the carry-in from earlier blocks with the running maximum inside its own
block. Work per task is bounded by the block size however large one log grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.timefmt import epoch_ms, floor_to, iso_at_offset, iso_instant
from eventide.operators.durations import to_ms

# Rows of one log that share a block; bounds the rows a single task orders.
DEFAULT_BLOCK_ROWS = 1 << 20
# For logs ordered by time, the width of a block of the order column.
DEFAULT_BLOCK_MICROS = 3_600_000_000

PREV_MS = "_prev_ms"


def _block_of(df: DataFrame, order_col: str, block_rows: int, block_micros: int) -> Column:
    dtype = df.schema[order_col].dataType
    c = F.col(order_col)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        blk = F.floor(F.unix_micros(c.cast("timestamp")) / F.lit(block_micros))
    elif isinstance(dtype, T.DateType):
        blk = F.floor(F.unix_date(c) * F.lit(86_400_000_000) / F.lit(block_micros))
    else:
        blk = F.floor(c / F.lit(block_rows))
    # Rows without an order value sort first in their log, so they form the first block.
    return F.coalesce(blk.cast("long"), F.lit(-(1 << 62)))


def _zero(dtype: T.DataType) -> Column | None:
    """A stand-in value for null of this type, or None when the type has no natural one."""
    if isinstance(dtype, T.NumericType):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BinaryType):
        return F.lit(bytearray())
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return None


def log_keys(df: DataFrame, log_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Non-null stand-ins for the log columns: each value (null replaced) and whether it was null.

    Grouping, window partitioning and joins all use these same plain columns, so a
    join on them is satisfied by the partitioning the window already produced and
    never shuffles the rows a second time (a null-safe join would).
    """
    keys = []
    for c in log_cols:
        zero = _zero(df.schema[c].dataType)
        value = (F.coalesce(F.col(c), zero) if zero is not None
                 else F.coalesce(F.col(c).cast("string"), F.lit("")))
        df = df.withColumn(f"_lk_{c}", value).withColumn(f"_ln_{c}", F.col(c).isNull())
        keys += [f"_lk_{c}", f"_ln_{c}"]
    return df, keys


def _carried(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per block of a log, from its maximum ``_bmax``: ``_carry``, the largest one among the log's earlier blocks."""
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select(*keys, "_blk", F.max("_bmax").over(earlier).alias("_carry"))


def _prev_max(df: DataFrame, log_cols: Sequence[str], order_cols: Sequence[str], ms_col: str,
              block_rows: int, block_micros: int) -> DataFrame:
    log_cols, order_cols = list(log_cols), list(order_cols)
    d, keys = log_keys(df, log_cols)
    d = d.withColumn("_blk", _block_of(df, order_cols[0], block_rows, block_micros))
    part = [*keys, "_blk"]
    # Block maxima: a map-side partial aggregate, so only one row per block and task is shuffled.
    blocks = d.groupBy(*part).agg(F.max(ms_col).alias("_bmax"))
    carry = _carried(blocks, keys)
    within = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_prev_in", F.max(ms_col).over(within))
    joined = d.join(carry, part, "left")
    return (joined.withColumn(PREV_MS, F.greatest(F.col("_carry"), F.col("_prev_in")))
                  .drop("_carry", "_prev_in", *part))


def with_prev_max(df: DataFrame, log_cols: Sequence[str], order_cols: Sequence[str], ms_col: str,
                  block_rows: int = DEFAULT_BLOCK_ROWS, block_micros: int = DEFAULT_BLOCK_MICROS) -> DataFrame:
    """Add ``_prev_ms``: the largest ``ms_col`` among earlier rows of the same log (null for the first).

    ``order_cols`` give arrival order within a log; the first of them must be
    non-decreasing in arrival order (an offset, a line number, a start time), as
    blocks are cut on it. The carry-in table has one row per block; Spark
    broadcasts it when its measured size allows, and otherwise joins it on the
    partitioning the block window already produced, moving only the carry table.
    """
    return _prev_max(df, log_cols, order_cols, ms_col, block_rows, block_micros)


def _flag(df: DataFrame, log_cols, order_cols, ts_col, size, delay, block_rows, block_micros):
    size_ms, delay_ms = to_ms(size), to_ms(delay)
    d = df.withColumn("_ms", epoch_ms(ts_col))
    d = _prev_max(d, log_cols, order_cols, "_ms", block_rows, block_micros)
    prev = F.col(PREV_MS)
    wend = floor_to(F.col("_ms"), size_ms) + F.lit(size_ms)
    flagged = (d.withColumn("wm", F.timestamp_millis(prev - F.lit(delay_ms)))
                .withColumn("late", F.coalesce(wend - F.lit(1) <= prev - F.lit(delay_ms), F.lit(False)))
                .withColumn("behind_ms", prev - F.col("_ms"))
                .drop("_ms", PREV_MS))
    return flagged


def flag_late(df: DataFrame, log_cols: Sequence[str], order_cols: Sequence[str], ts_col: str = "ts",
              size: str | int = "1 second", delay: str | int = "1 second",
              block_rows: int = DEFAULT_BLOCK_ROWS, block_micros: int = DEFAULT_BLOCK_MICROS) -> DataFrame:
    """Add ``wm`` (watermark on arrival), ``late`` and ``behind_ms`` under the per-log rule.

    ``late`` is true when the window holding the row ends at or before the
    watermark plus one millisecond, i.e. its last millisecond is at or before
    ``wm``. ``behind_ms`` is the latest earlier event time minus the row's.
    """
    return _flag(df, log_cols, order_cols, ts_col, size, delay, block_rows, block_micros)


def drop_late(df: DataFrame, log_cols: Sequence[str], order_cols: Sequence[str], ts_col: str = "ts",
              size: str | int = "1 second", delay: str | int = "1 second", **block) -> DataFrame:
    """Keep only rows whose window was still open when they arrived (per-log rule)."""
    flagged = flag_late(df, log_cols, order_cols, ts_col, size, delay, **block)
    return flagged.where(~F.col("late")).drop("wm", "late", "behind_ms")


def tumbling_sums(df: DataFrame, ts_col: str, value_col: str, size: str | int = "1 second",
                  keys: Sequence[str] = (), count_col: str | None = None, sum_col: str = "v") -> DataFrame:
    """Sum ``value_col`` per epoch-aligned half-open window (and keys); one row per non-empty window.

    Returns ``keys..., ts`` (window start), optionally ``count_col``, and ``sum_col``.
    Partial sums are combined map-side before the shuffle.
    """
    size_ms = to_ms(size)
    start = floor_to(epoch_ms(ts_col), size_ms)
    aggs = [F.sum(value_col).alias(sum_col)]
    if count_col:
        aggs.insert(0, F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys, start.alias("_wstart")).agg(*aggs)
    return out.select(*keys, F.timestamp_millis("_wstart").alias("ts"), *[a for a in out.columns
                      if a not in (*keys, "_wstart")])


def closed_windows(df: DataFrame, ts_col: str, value_col: str, size: str | int = "1 second",
                   delay: str | int = "1 second", keys: Sequence[str] = ()) -> DataFrame:
    """Window sums reported once closed: a window is reported when it ends at or before M minus the delay,

    M being the latest event time in ``df`` (over all keys). Later windows stay open and give no row.
    M comes from the per-window maxima after the partial/final aggregation, so the
    input is read once. Whether a window is closed depends only on its start, so
    the one global step sees one row per window (the time span over the window
    size), never one row per key.
    """
    size_ms, delay_ms = to_ms(size), to_ms(delay)
    ms = epoch_ms(ts_col)
    start = floor_to(ms, size_ms)
    sums = df.groupBy(*keys, start.alias("_wstart")).agg(F.sum(value_col).alias("v"), F.max(ms).alias("_wmax"))
    per_window = sums.groupBy("_wstart").agg(F.max("_wmax").alias("_wmax")) if keys else sums
    latest = F.max("_wmax").over(Window.partitionBy())
    closed = per_window.withColumn("_latest", latest).where(
        F.col("_wstart") + F.lit(size_ms) <= F.col("_latest") - F.lit(delay_ms))
    if keys:
        closed = sums.join(closed.select("_wstart"), "_wstart", "left_semi")
    return closed.select(*keys, F.timestamp_millis("_wstart").alias("ts"), "v")


def window_totals(readings: DataFrame, log_cols: Sequence[str], order_cols: Sequence[str], ts_col: str = "ts",
                  value_col: str = "data", size: str | int = "1 second", delay: str | int = "1 second",
                  keys: Sequence[str] = (), block_rows: int = DEFAULT_BLOCK_ROWS,
                  block_micros: int = DEFAULT_BLOCK_MICROS) -> DataFrame:
    """Closed windows with what the late rule keeps and drops: ``keys..., ts, published, on_time, late, v``.

    ``published`` sums the readings that came in time (null if none did), ``v`` all of them; ``on_time`` and ``late`` count.

    The input is read once. Readings are judged inside their block and summed per log, block and window. Readings of one
    such sum end with the same window, so the maximum carried over from earlier blocks makes all of them late or none; it
    is applied to the sums, which are few. A window is closed when it ends at or before the latest event time minus the delay.
    """
    size_ms, delay_ms = to_ms(size), to_ms(delay)
    d, logs = log_keys(readings.withColumn("_ms", epoch_ms(ts_col)), list(log_cols))
    part = [*logs, "_blk"]
    d = d.withColumn("_blk", _block_of(d, order_cols[0], block_rows, block_micros)).withColumn("_wstart", floor_to(F.col("_ms"), size_ms))
    before = F.max("_ms").over(Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1))
    last_ms = F.col("_wstart") + F.lit(size_ms - 1)
    d = d.withColumn("_late", F.coalesce(last_ms <= before - F.lit(delay_ms), F.lit(False)))
    sums = d.groupBy(*part, *keys, "_wstart").agg(
        F.sum(F.when(~F.col("_late"), F.col(value_col))).alias("_kept"), F.count_if("_late").alias("_dropped"),
        F.count(F.lit(1)).alias("_n"), F.sum(value_col).alias("_v"), F.max("_ms").alias("_latest")).repartition("_wstart")
    # Counting whole rows reads the same columns as the totals do, so Spark makes the sums once for all three uses.
    rows = F.call_function("count", *(F.col(c) for c in sums.columns))
    largest = F.when(rows >= 0, F.max("_latest"))
    carry = _carried(sums.groupBy(*part).agg(largest.alias("_bmax")), logs)
    latest = sums.agg(largest.alias("_latest")).scalar()
    all_late = F.coalesce(last_ms <= F.col("_carry") - F.lit(delay_ms), F.lit(False))
    dropped = F.when(all_late, F.col("_n")).otherwise(F.col("_dropped"))
    totals = sums.join(carry, part).groupBy(*keys, "_wstart").agg(
        F.sum(F.when(~all_late, F.col("_kept"))).alias("published"), F.sum(F.col("_n") - dropped).alias("on_time"),
        F.sum(dropped).alias("late"), F.sum("_v").alias("v"))
    return totals.where(F.col("_wstart") + F.lit(size_ms) <= latest - F.lit(delay_ms)).select(
        *keys, F.timestamp_millis("_wstart").alias("ts"), "published", "on_time", "late", "v")


def rollup(readings: DataFrame, log_cols: Sequence[str], order_cols: Sequence[str], **options) -> DataFrame:
    """The flagship rollup: drop late rows per log, then report closed window sums ``(keys..., ts, v)``.

    Takes the options of :func:`window_totals`. Windows in which no reading came in time are not reported.
    """
    totals = window_totals(readings, log_cols, order_cols, **options)
    return totals.where("on_time > 0").select(*options.get("keys", ()), "ts", F.col("published").alias("v"))


def sessions(readings: DataFrame, key: str, ts_col: str = "ts", gap: str | int = "5 minutes") -> DataFrame:
    """Per key, runs of readings less than ``gap`` apart: ``key, first_ts, last_ts, readings, silent_ms``.

    ``silent_ms`` is the time since the key's previous session, null for its first. Readings of one ``gap``-wide slot of time
    always belong together, so each key's slots are summed up first and only these are put in order: a busy key is spread
    over all tasks, and its ordered rows are bounded by the time it spans.
    """
    gap_us = to_ms(gap) * 1000
    us = F.unix_micros(ts_col)
    slots = readings.groupBy(key, F.floor(us / F.lit(gap_us)).alias("_slot")).agg(
        F.min(us).alias("_first"), F.max(us).alias("_last"), F.count(F.lit(1)).alias("_n"))
    in_order = Window.partitionBy(key).orderBy("_slot")
    before = F.lag("_last").over(in_order)
    marked = slots.withColumn("_silent", F.when(F.col("_first") - before >= gap_us, F.col("_first") - before)) \
        .withColumn("_session", F.count("_silent").over(in_order))
    found = marked.groupBy(key, "_session").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"),
                                                F.sum("_n").alias("readings"), F.max("_silent").alias("_silent"))
    return found.select(key, F.timestamp_micros("_first").alias("first_ts"), F.timestamp_micros("_last").alias("last_ts"), "readings",
                        F.floor(F.col("_silent") / 1000).alias("silent_ms"))


def late_causes(readings: DataFrame, log_cols: Sequence[str], order_col: str, carry: Sequence[str], ts_col: str = "ts",
                value_col: str = "data", size: str | int = "1 second", delay: str | int = "1 second", **block) -> DataFrame:
    """Readings that made later ones late: ``log_cols..., order_col, ts, carry..., dropped, lost``.

    The cause of a late reading is the earlier one of its log with the latest event time, the first of them if several tie;
    ``dropped`` counts the readings it made late and ``lost`` sums them up.
    """
    size_ms, delay_ms = to_ms(size), to_ms(delay)
    ms = epoch_ms(ts_col)
    cause = F.struct(ms.alias("ms"), (-F.col(order_col)).alias("place"), F.col(ts_col).alias("ts"), *carry)
    marked = with_prev_max(readings.withColumn("_cause", cause), log_cols, [order_col], "_cause", **block)
    prev = F.col(PREV_MS)
    late = marked.where(floor_to(ms, size_ms) + F.lit(size_ms - 1) <= prev["ms"] - F.lit(delay_ms))
    found = late.groupBy(*log_cols, prev.alias("_by")).agg(F.count(F.lit(1)).alias("dropped"), F.sum(value_col).alias("lost"))
    return found.select(*log_cols, (-F.col("_by.place")).alias(order_col), "_by.ts", *(f"_by.{c}" for c in carry), "dropped", "lost")


class MissingField(ValueError):
    """An operator was asked to read a column the input does not have."""


def with_event_time(df: DataFrame, source: str = "timestamp", name: str = "ts") -> DataFrame:
    """Parse ``source`` (ISO-8601 with offset) into the event-time column ``name``; unparseable gives null.

    A missing ``source`` column is rejected before anything runs.
    """
    if source not in df.columns:
        raise MissingField(f"event time field {source!r} not in {df.columns}")
    return df.withColumn(name, iso_instant(source))


def time_from_epoch_ms(df: DataFrame, source: str = "ts", target: str = "@timestamp") -> DataFrame:
    """Add ``target``, the instant of the epoch-millisecond column ``source``, keeping the number."""
    if source not in df.columns:
        raise MissingField(f"field {source!r} not in {df.columns}")
    return df.withColumn(target, F.timestamp_millis(F.col(source)))


def stamp_readings(df: DataFrame, ts: str = "ts", value: str = "data", offset: str = "+02:00") -> DataFrame:
    """Wire readings ``(timestamp, data)``: the time truncated to ms and written as ISO-8601 at ``offset``."""
    return df.select(iso_at_offset(ts, offset).alias("timestamp"), F.col(value).cast("long").alias("data"))
