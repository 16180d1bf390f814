"""Positions inside ordered logs, computed without sending a whole log to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.eventtime import DEFAULT_BLOCK_MICROS, DEFAULT_BLOCK_ROWS, _block_of, log_keys


def with_position(df: DataFrame, log_cols: Sequence[str], order_cols: Sequence[str], name: str = "pos",
                  block_rows: int = DEFAULT_BLOCK_ROWS, block_micros: int = DEFAULT_BLOCK_MICROS) -> DataFrame:
    """Add the 0-based position of each row within its log in ``order_cols`` order.

    Blocks of the first order column are numbered in parallel; a running count over
    the small table of block sizes gives each block its starting position.
    """
    log_cols, order_cols = list(log_cols), list(order_cols)
    d, keys = log_keys(df, log_cols)
    d = d.withColumn("_blk", _block_of(df, order_cols[0], block_rows, block_micros))
    part = [*keys, "_blk"]
    d = d.withColumn("_rn", F.row_number().over(Window.partitionBy(*part).orderBy(*order_cols)) - 1)
    sizes = d.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select(*part, F.coalesce(
        F.sum("_n").over(Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_before"))
    out = d.join(before, part, "left")
    return out.withColumn(name, (F.col("_before") + F.col("_rn")).cast("long")).drop("_before", "_rn", *part)
