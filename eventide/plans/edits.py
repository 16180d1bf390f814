"""Queries over the wiki edit feed: net bytes per user per window of arrival time.

Users compare exactly (case, white space and Unicode form matter); edits with no
user are skipped; redelivered events are separate edits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.text import pair_line
from eventide.operators.folds import keyed_arrival_sum, window_fold
from eventide.operators.relational import distinct_estimate
from eventide.plans import tables

EDIT_WINDOW = "5 seconds"


def edits(spark: SparkSession, folder: str) -> DataFrame:
    """Edit events with a user: ``(user, byte_diff, arrived_at, seq)``."""
    return tables.wiki_edits(spark, folder).where(F.col("user").isNotNull()).select(
        "user", "byte_diff", "arrived_at", "seq")


def edit_volume_of(edit_events: DataFrame, size: str = EDIT_WINDOW, time_col: str = "arrived_at") -> DataFrame:
    """``(wstart, user, bytes, value)`` with ``value`` the ``(user,bytes)`` line for the results topic."""
    out = keyed_arrival_sum(edit_events, "user", "byte_diff", time_col, size)
    return out.select("wstart", "user", "bytes", pair_line("user", "bytes").alias("value"))


def edit_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Net bytes per user per 5-second window of arrival time, with the rendered text line."""
    return edit_volume_of(edits(spark, folder))


def edit_volume_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Net bytes per user per UTC day of arrival time."""
    return edit_volume_of(edits(spark, folder), "1 day")


def live_edit_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Edit volume windowed on the job's own clock (processing time), as the live feed job does.

    Every edit is stamped with the moment the query processes it; on a stored
    feed that is one moment for the whole run, so each user gets one window.
    The streaming form, :func:`eventide.streaming.jobs.start_live_edit_volume`,
    stamps each micro-batch as it arrives.
    """
    e = edits(spark, folder).withColumn("processed_at", F.current_timestamp())
    return edit_volume_of(e, EDIT_WINDOW, "processed_at")


def edit_user_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per user over the whole feed: edits, net bytes, first and last arrival."""
    return edits(spark, folder).groupBy("user").agg(
        F.count(F.lit(1)).alias("edits"),
        F.coalesce(F.sum("byte_diff"), F.lit(0)).cast("long").alias("bytes"),
        F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias("last_at"))


def edit_window_fold(spark: SparkSession, folder: str) -> DataFrame:
    """The edit job's fold per user and 5-second window, in (arrived_at, seq) order.

    The accumulator starts as (user '', bytes 0); each edit sets the user and adds
    its byte difference (null adds nothing). Returns the final accumulator and
    the number of steps.
    """
    init = F.struct(F.lit("").alias("user"), F.lit(0).cast("long").alias("bytes"))

    def step(acc, row):
        return F.struct(row["user"].alias("user"),
                        (acc["bytes"] + F.coalesce(row["byte_diff"].cast("long"), F.lit(0).cast("long"))).alias("bytes"))

    folded = window_fold(edits(spark, folder), "user", "arrived_at", ["arrived_at", "seq"], EDIT_WINDOW,
                         init, step, ["user", "byte_diff"])
    return folded.select("wstart", F.col("acc.user").alias("user"), F.col("acc.bytes").alias("bytes"),
                         F.col("steps").alias("edits"))


def approx_distinct_editors_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per UTC hour of arrival (mergeable HLL sketches; exact for small counts)."""
    return (edits(spark, folder).groupBy(F.date_trunc("hour", "arrived_at").alias("hour"))
            .agg(distinct_estimate("user").alias("editors")))


def top_pages_daily(spark: SparkSession, folder: str, most: int = 10) -> DataFrame:
    """The most edited pages of each channel and UTC day; an edit that the feed delivered again counts once, when it first came."""
    feed = tables.wiki_edits(spark, folder)
    same = [c for c in feed.columns if c not in ("seq", "arrived_at")]
    once = feed.groupBy(*same).agg(F.min("arrived_at").alias("arrived_at"))
    pages = once.groupBy(F.to_date("arrived_at").alias("day"), "channel", "title").agg(
        F.count(F.lit(1)).alias("edits"), F.coalesce(F.sum(F.abs(F.col("byte_diff").cast("long"))), F.lit(0)).alias("changed"))
    place = F.row_number().over(Window.partitionBy("day", "channel").orderBy(F.desc("edits"), F.desc("changed"), "title"))
    return pages.withColumn("rank", place).where(F.col("rank") <= most).select("day", "channel", "rank", "title", "edits", "changed")


def edit_job_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition and minute: messages that wait for the live edit job at that moment, and since when the oldest does.

    Messages that wait over the same minutes are counted first, so a long stop of the job costs one row for each minute and
    not one for each message in it.
    """
    minute = 60_000_000
    sent, taken = F.unix_micros("timestamp"), F.unix_micros("processed_at")
    waits = tables.edit_messages(spark, folder).select("partition", "timestamp", F.ceil(sent / F.lit(minute)).alias("first"),
                                                       (F.ceil(taken / F.lit(minute)) - 1).alias("last")).where("first <= last")
    spans = waits.groupBy("partition", "first", "last").agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("oldest"))
    each = spans.select("partition", F.explode(F.sequence("first", "last")).alias("minute"), "n", "oldest")
    return each.groupBy("partition", F.timestamp_micros(F.col("minute") * minute).alias("minute")).agg(
        F.sum("n").alias("waiting"), F.min("oldest").alias("oldest"))
