"""Readings: decode topic messages and landed lines into typed event-time rows.

A reading is a JSON object whose ``timestamp`` is an ISO-8601 instant with an
offset (seconds, optional 1-3 digit fraction, Z or +-HH:MM) and whose ``data`` is
a JSON integer; extra fields are ignored. Messages that are not readings are set
aside, with the first reason that applies, for a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.jsoncodec import parse_reading, reading_fields, reading_reject_reason
from eventide.functions.rows import select_where
from eventide.sources.files import strip_line

READING_TOPICS = ("sensor-input", "mic-input", "raw-records")


def _with_parsed(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumn("_p", parse_reading(F.col(text_col)))


def decode_readings(messages: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset", "key"),
                    with_text: bool = False) -> DataFrame:
    """Readings among topic messages: ``keep..., ts, data`` (plus ``timestamp``, the event time as sent).

    Ask only for the columns a query needs: the scan reads exactly those. The
    JSON is parsed once per message, inside the JVM.
    """
    d = messages.select(*keep, F.col("value").cast("string").alias("_text"))
    d = _with_parsed(d, "_text")
    ok, ts, data = reading_fields(F.col("_p"))
    text = [F.col("_p.m.timestamp").alias("timestamp")] if with_text else []
    return select_where(d, ok, *[F.col(c) for c in keep], ts.alias("ts"), data.alias("data"), *text)


def reading_rejects(messages: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Messages that are not readings, with ``reason``: null, empty, not_json, not_object, bad_timestamp, bad_data."""
    d = messages.select(*keep, F.col("value"), F.col("value").cast("string").alias("_text"))
    d = _with_parsed(d, "_text")
    reason = reading_reject_reason(F.col("_text"), F.col("_p"), is_null=F.col("value").isNull(),
                                   is_empty=F.length(F.col("value")) == 0)
    d = d.select(*keep, reason.alias("reason"))
    return select_where(d, F.col("reason").isNotNull(), *[F.col(c) for c in keep], F.col("reason"))


def decode_line_readings(lines: DataFrame, keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Readings among landed lines (after dropping a byte-order mark and trailing white space)."""
    d = lines.select(*keep, strip_line("line").alias("_text"))
    d = _with_parsed(d, "_text")
    ok, ts, data = reading_fields(F.col("_p"))
    return select_where(d, ok, *[F.col(c) for c in keep], ts.alias("ts"), data.alias("data"))


def line_rejects(lines: DataFrame, keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Lines that are not readings, with ``reason``: blank, not_json, not_object, bad_timestamp, bad_data."""
    d = lines.select(*keep, strip_line("line").alias("_text"), F.col("line"))
    d = _with_parsed(d, "_text")
    reason = reading_reject_reason(F.col("_text"), F.col("_p"), is_null=F.lit(False),
                                   is_empty=F.coalesce(F.length("_text") == 0, F.lit(True)), empty_reason="blank")
    d = d.select(*keep, reason.alias("reason"))
    return select_where(d, F.col("reason").isNotNull(), *[F.col(c) for c in keep], F.col("reason"))
