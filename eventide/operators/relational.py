"""Relational operators: SQL over named frames, typed projection, grouped sums, dashboard panels."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.timefmt import local_day_start
from eventide.operators.durations import to_ms


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run SQL where ``{name}`` refers to a DataFrame passed by keyword (no global views are created)."""
    return spark.sql(sql, **frames)


def project_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Shape a result as a declared record type, matching columns by name and casting safely."""
    return df.to(schema)


class SchemaMismatch(TypeError):
    """A result's column types do not match the sink's declared schema."""


def insert_into(df: DataFrame, sink_schema: T.StructType) -> DataFrame:
    """Bind a result to a sink schema **by position**: types must match exactly, names are taken from the sink.

    Raises :class:`SchemaMismatch` naming both schemas before anything runs.
    """
    src = [f.dataType for f in df.schema.fields]
    dst = [f.dataType for f in sink_schema.fields]
    if src != dst:
        raise SchemaMismatch(f"query result {df.schema.simpleString()} does not match sink "
                             f"{sink_schema.simpleString()}")
    return df.toDF(*sink_schema.fieldNames())


def group_sum(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    """Sum ``value`` per key (nulls ignored; all-null groups give null). Partial sums run map-side."""
    return df.groupBy(*keys).agg(F.sum(value).alias(alias or value))


def distinct_estimate(value: str) -> Column:
    """Estimated number of distinct values (about 1% off, exact for few); the sketch leaves out empty ones, so they count extra."""
    empty = F.max(F.when(F.octet_length(value) == 0, 1).otherwise(0))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, 14)) + F.coalesce(empty, F.lit(0))


def instant(now: dt.datetime | str | Column) -> Column:
    """A timestamp literal for a moment given as a Column, an ISO string or a datetime (naive means UTC)."""
    if isinstance(now, Column):
        return now
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now.replace("Z", "+00:00"))
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    micros = (now - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def _lookback_start(hi: Column, lookback: str | int) -> Column:
    return F.timestamp_micros(F.unix_micros(hi) - F.lit(to_ms(lookback) * 1000))


def time_range_filter(df: DataFrame, time_col: str, now: dt.datetime | str | Column,
                      lookback: str | int = "1 hour", day_col: str | None = None) -> DataFrame:
    """Rows with ``now - lookback <= time < now``; also bounds ``day_col`` so day partitions are pruned."""
    hi = instant(now)
    lo = _lookback_start(hi, lookback)
    out = df.where((F.col(time_col) >= lo) & (F.col(time_col) < hi))
    if day_col and day_col in df.columns:
        out = out.where((F.col(day_col) >= F.to_date(lo)) & (F.col(day_col) <= F.to_date(hi)))
    return out


def trailing_sum(df: DataFrame, time_col: str, value: str, now, lookback: str | int = "1 hour",
                 day_col: str | None = None) -> DataFrame:
    """One row ``(range_from, range_to, doc_count, v)``: documents and sum of ``value`` in the last ``lookback``."""
    hi = instant(now)
    lo = _lookback_start(hi, lookback)
    inside = time_range_filter(df, time_col, now, lookback, day_col)
    return inside.agg(lo.alias("range_from"), hi.alias("range_to"), F.count(F.lit(1)).alias("doc_count"),
                      F.coalesce(F.sum(value), F.lit(0)).cast("long").alias("v"))


_TRUNC = {"second": "second", "minute": "minute", "hour": "hour"}


def date_histogram(df: DataFrame, time_col: str, value: str, interval: str = "second",
                   tz: str = "Europe/Berlin", min_doc_count: int = 1) -> DataFrame:
    """Document count and sum per time bucket: ``(bucket, doc_count, v)``.

    Buckets up to an hour are whole UTC instants (the zone only labels them, so
    a repeated or skipped local hour never merges or splits buckets); day
    buckets follow the local calendar of ``tz``. Empty buckets are omitted.
    """
    t = F.col(time_col)
    bucket = local_day_start(t, tz) if interval == "day" else F.date_trunc(_TRUNC[interval], t)
    out = df.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("doc_count"),
                                                 F.coalesce(F.sum(value), F.lit(0)).cast("long").alias("v"))
    return out.where(F.col("doc_count") >= min_doc_count)


def union_by_pattern(tables: dict[str, DataFrame], prefix: str) -> DataFrame:
    """All tables whose name starts with ``prefix`` (a ``prefix*`` pattern), unioned by column name.

    Columns a table lacks come back as null.
    """
    chosen = [df for name, df in sorted(tables.items()) if name.startswith(prefix)]
    if not chosen:
        raise ValueError(f"no table matches {prefix}*")
    out = chosen[0]
    for df in chosen[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
