"""Approximate queries stay within their allowed error of the exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from eventide.plans import audio, dashboard, edits, readings
from eventide.operators.readings import decode_readings
from eventide.plans import tables


def _close(estimate, exact):
    return estimate == exact if exact < 10 else abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_devices_per_minute(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    r = decode_readings(tables.topics(spark, path, "sensor-input")).where(F.col("key").isNotNull())
    exact = {row.minute: row.n for row in r.groupBy(F.date_trunc("minute", "ts").alias("minute"))
             .agg(F.countDistinct("key").alias("n")).collect()}
    got = {row.minute: row.devices for row in readings.approx_distinct_devices_per_minute(spark, path).collect()}
    assert got.keys() == exact.keys()
    assert all(_close(got[k], exact[k]) for k in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_editors_per_hour(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    e = edits.edits(spark, path)
    exact = {row.hour: row.n for row in e.groupBy(F.date_trunc("hour", "arrived_at").alias("hour"))
             .agg(F.countDistinct("user").alias("n")).collect()}
    got = {row.hour: row.editors for row in edits.approx_distinct_editors_per_hour(spark, path).collect()}
    assert got.keys() == exact.keys()
    assert all(_close(got[k], exact[k]) for k in exact)


def _rank_ok(values, picked, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == picked]
    return any(abs(r - target) <= tol for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rollup_quantiles(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    docs = dashboard.rollup_documents(spark, path).where(F.col("v").isNotNull())
    groups = {}
    for row in docs.select(F.date_trunc("hour", "doc_time").alias("hour"), "v").collect():
        groups.setdefault(row.hour, []).append(row.v)
    for row in dashboard.approx_rollup_quantiles(spark, path).collect():
        assert row.docs == len(groups[row.hour])
        assert _rank_ok(groups[row.hour], row.p50, 0.5) and _rank_ok(groups[row.hour], row.p99, 0.99)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_level_quantiles(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    groups = {}
    for row in audio.frame_levels(spark, path).select("device", "level").collect():
        groups.setdefault(row.device, []).append(row.level)
    out = audio.approx_level_quantiles(spark, path).collect()
    assert {r.device for r in out} == set(groups)
    for row in out:
        assert row.frames == len(groups[row.device])
        assert _rank_ok(groups[row.device], row.p50, 0.5) and _rank_ok(groups[row.device], row.p95, 0.95)
