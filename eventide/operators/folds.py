"""Keyed window aggregates on arrival time, and a user-defined fold per key and window."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.timefmt import epoch_ms, floor_to
from eventide.operators.durations import to_ms


def keyed_arrival_sum(df: DataFrame, key: str, value: str, time_col: str = "arrived_at",
                      size: str | int = "5 seconds", total: str = "bytes") -> DataFrame:
    """Sum ``value`` from 0 per key and epoch-aligned window of ``time_col``: ``(wstart, key, total)``.

    Null values add nothing; a key whose values are all null in a window gets 0.
    """
    size_ms = to_ms(size)
    start = floor_to(epoch_ms(time_col), size_ms)
    out = df.groupBy(start.alias("_w"), key).agg(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(total))
    return out.select(F.timestamp_millis("_w").alias("wstart"), key, total)


def window_fold(df: DataFrame, key: str, time_col: str, order: Sequence[str], size: str | int,
                init: Column, step: Callable[[Column, Column], Column], fields: Sequence[str]) -> DataFrame:
    """A user-defined fold per key and window of ``time_col``, applied in ``order``.

    ``step(acc, row)`` returns the next accumulator; ``row`` is a struct of
    ``fields``. Returns ``wstart, key, acc, steps``. The fold runs JVM-side over the
    group's rows sorted by ``order``; a group is one key's rows in one window, so
    its size is bounded by that key's arrival rate times the window length.
    """
    size_ms = to_ms(size)
    start = floor_to(epoch_ms(time_col), size_ms)
    rows = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in fields])
    grouped = df.groupBy(start.alias("_w"), key).agg(F.array_sort(F.collect_list(rows)).alias("_rows"))
    return grouped.select(F.timestamp_millis("_w").alias("wstart"), key,
                          F.aggregate("_rows", init, step).alias("acc"), F.size("_rows").cast("long").alias("steps"))
