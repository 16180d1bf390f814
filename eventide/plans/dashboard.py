"""Dashboard queries over stored rollup documents, and the loader that stores them.

Rollup messages ``{"ts": <epoch ms>, "v": <long>}`` are loaded into a document
table partitioned by UTC day; the dashboard reads every index whose name starts
with ``rollups`` and answers a trailing-hour total and time histograms.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.jsoncodec import one_json_value, rollup_document
from eventide.operators import relational as rel
from eventide.plans import tables

INDEX_PREFIX = "rollups"
DASHBOARD_TZ = "Europe/Berlin"
DEFAULT_NOW = dt.datetime(2024, 3, 31, 12, 0, tzinfo=dt.timezone.utc)
ROLLUP_TOPIC = "rollup-output"


def rollup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of every index matching ``rollups*`` (case-sensitive), each stored copy a row."""
    return tables.rollup_docs(spark, folder).where(F.col("index_name").startswith(INDEX_PREFIX))


def rollup_index_union(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the indices matching the dashboards' ``rollups*`` pattern, unchanged."""
    return rollup_documents(spark, folder).select("index_name", "doc_id", "doc_time", "ts", "v", "tags")


def recent_docs(spark: SparkSession, folder: str, now=DEFAULT_NOW) -> DataFrame:
    """Documents stored in the hour before ``now`` (start included, end excluded)."""
    docs = rel.time_range_filter(rollup_documents(spark, folder), "doc_time", now, "1 hour")
    return docs.select("doc_id", "index_name", "doc_time", "ts", "v")


def dashboard_trailing_total(spark: SparkSession, folder: str, now=DEFAULT_NOW) -> DataFrame:
    """Trailing-hour panel: one row with the range, the document count and the sum of ``v``."""
    return rel.trailing_sum(rollup_documents(spark, folder), "doc_time", "v", now, "1 hour")


def dashboard_second_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC second of ``doc_time``: document count and sum of ``v``."""
    return rel.date_histogram(rollup_documents(spark, folder), "doc_time", "v", "second", DASHBOARD_TZ)


def dashboard_minute_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC minute of ``doc_time``: document count and sum of ``v``."""
    return rel.date_histogram(rollup_documents(spark, folder), "doc_time", "v", "minute", DASHBOARD_TZ)


def dashboard_day_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per local calendar day in Europe/Berlin: document count and sum of ``v``."""
    return rel.date_histogram(rollup_documents(spark, folder), "doc_time", "v", "day", DASHBOARD_TZ)


def trailing_hour_series(spark: SparkSession, folder: str,
                         first=dt.datetime(2024, 3, 25, 0, 1, tzinfo=dt.timezone.utc),
                         last=dt.datetime(2024, 4, 1, 0, 0, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The trailing-hour panel evaluated at every whole minute from ``first`` to ``last``.

    Documents are first summed per minute; each minute's partial then feeds the
    60 evaluation moments whose hour covers it. No per-document fan-out and no
    ordered window over the whole series.
    """
    per_minute = (rollup_documents(spark, folder)
                  .groupBy(F.date_trunc("minute", "doc_time").alias("m"))
                  .agg(F.count(F.lit(1)).alias("c"), F.sum("v").alias("s")))
    fed = per_minute.select(F.explode(F.sequence(F.lit(1), F.lit(60))).alias("k"), "m", "c", "s") \
        .select(F.timestamp_micros(F.unix_micros("m") + F.col("k").cast("long") * F.lit(60_000_000)).alias("now"), "c", "s")
    series = fed.groupBy("now").agg(F.sum("c").alias("doc_count"), F.sum("s").alias("v"))
    lo, hi = rel.instant(first), rel.instant(last)
    minutes = int((last - first).total_seconds() // 60) + 1
    grid = spark.range(minutes).select(
        F.timestamp_micros(F.unix_micros(lo) + F.col("id") * F.lit(60_000_000)).alias("now"))
    out = grid.join(series, "now", "left")
    return out.select("now", F.coalesce("doc_count", F.lit(0)).cast("long").alias("doc_count"),
                      F.coalesce("v", F.lit(0)).cast("long").alias("v")).where(F.col("now") <= hi)


def approx_rollup_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: document count and approximate median and 99th percentile of ``v`` (nulls ignored)."""
    docs = rollup_documents(spark, folder).where(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.5, 0.99], 10000)
    return (docs.groupBy(F.date_trunc("hour", "doc_time").alias("hour"))
                .agg(F.count(F.lit(1)).alias("docs"), q.alias("_q"))
                .select("hour", "docs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")))


def stored_rollup_drift(spark: SparkSession, folder: str, index: str = "rollups") -> DataFrame:
    """Seconds where the stored rollups of ``index`` disagree with the rollup recomputed from the topic.

    Stored documents with a ``ts`` on a whole second are compared with
    ``reading_rollup``; one row per second that differs: ``ts``, ``stored_v`` (the
    smallest stored value), ``stored_versions`` (distinct stored values),
    ``recomputed_v`` and ``status`` -- ``missing_stored``, ``missing_recomputed`` or
    ``differs``. Both sides are aggregated to one row per second before a full
    outer join on the second, so the join is one-to-one.
    """
    from eventide.plans.readings import reading_rollup

    docs = tables.rollup_docs(spark, folder).where(
        (F.col("index_name") == index) & F.col("ts").isNotNull() & (F.pmod("ts", F.lit(1000)) == 0))
    stored = docs.groupBy(F.timestamp_millis("ts").alias("ts")).agg(
        F.min("v").alias("stored_v"), F.count_distinct("v").alias("stored_versions"))
    recomputed = reading_rollup(spark, folder).withColumnRenamed("v", "recomputed_v")
    j = stored.join(recomputed, "ts", "full")
    status = (F.when(F.col("stored_versions").isNull(), F.lit("missing_stored"))
               .when(F.col("recomputed_v").isNull(), F.lit("missing_recomputed"))
               .when((F.col("stored_versions") != 1) | (F.col("stored_v") != F.col("recomputed_v")), F.lit("differs")))
    return j.select("ts", "stored_v", "stored_versions", "recomputed_v", status.alias("status")) \
            .where(F.col("status").isNotNull())


def merge_copies(docs: DataFrame) -> DataFrame:
    """Every rollup once: ``(doc_time, ts, v, copies, day)``.

    Documents with the same ``ts`` and ``v`` are copies, whatever their index and id, and the earliest ``doc_time`` counts. The same
    ``ts`` with another ``v`` is another rollup, and a document without ``ts`` is one of its own.
    """
    alone = F.when(F.col("ts").isNull(), F.monotonically_increasing_id())
    merged = docs.select("doc_time", "ts", "v", alone.alias("_alone")).groupBy("ts", "v", "_alone").agg(
        F.min("doc_time").alias("doc_time"), F.count(F.lit(1)).alias("copies"))
    return merged.select("doc_time", "ts", "v", "copies", F.to_date("doc_time").alias("day"))


def rollup_store_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The rollup documents of all indices without the copies that replays left, so that dashboards add each one up once.

    :func:`eventide.plans.publish.rebuild_rollup_store` writes them to a new store.
    """
    return merge_copies(rollup_documents(spark, folder))


def load_documents(messages: DataFrame) -> DataFrame:
    """Rollup messages to stored documents ``(doc_time, ts, v, tags, day)``; null or empty values are skipped."""
    m = messages.where(F.col("value").isNotNull() & (F.length("value") > 0))
    m = m.select(F.col("value").cast("string").alias("text"), "timestamp").withColumn("parsed", one_json_value(F.col("text")))
    d = m.select(rollup_document("text", "timestamp", "parsed").alias("d"))
    return d.select("d.doc_time", "d.ts", "d.v", "d.tags", F.to_date("d.doc_time").alias("day"))


def rollup_loader(spark: SparkSession, folder: str) -> DataFrame:
    """Documents loaded from the ``rollup-output`` topic, with their UTC ``day`` partition value."""
    return load_documents(tables.topics(spark, folder, ROLLUP_TOPIC))


def dashboard_from_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Per-second histogram over the documents loaded from the rollup topic.

    :func:`eventide.streaming.jobs.start_rollup_loader` stores these documents in
    a day-partitioned table; this query computes the panel over the same rows.
    """
    return rel.date_histogram(rollup_loader(spark, folder), "doc_time", "v", "second", DASHBOARD_TZ)
