"""Queries checked against plain Python over the same rows: consumer lines and processing-time edit volume."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.plans import edits, readings


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_consumer_lines(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    expected = {}
    for r in pq.read_table(os.path.join(path, "topic_messages.parquet")).to_pylist():
        if r["topic"] != "sensor-input":
            continue
        key = "null" if r["key"] is None else r["key"].decode("utf-8", "replace")
        value = "null" if r["value"] is None else r["value"].decode("utf-8", "replace")
        expected[(r["partition"], r["offset"])] = f"offset = {r['offset']}, key = {key}, value = {value}"
    got = {(r.partition, r.offset): r.line for r in readings.consumer_lines(spark, path).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_live_edit_volume_puts_each_user_in_one_processing_window(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    live = edits.live_edit_volume(spark, path).collect()
    totals = {r.user: r.bytes for r in edits.edit_user_totals(spark, path).collect()}
    assert len({r.wstart for r in live}) == 1
    assert {r.user: r.bytes for r in live} == totals
    assert all(r.value == f"({r.user},{r.bytes})" for r in live)
