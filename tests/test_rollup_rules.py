"""The per-log lateness rule and closed windows, against hand-worked cases and a row-by-row model."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators import eventtime as et
from eventide.operators.readings import decode_readings
from fixtures import SEVEN_EXPECTED, SEVEN_READINGS, envelope_frame, envelope_rows, reading_json


def _ms(rows, col="ts"):
    return {int(r[col].replace(tzinfo=dt.timezone.utc).timestamp() * 1000): r["v"] for r in rows}


def _seven(spark):
    return decode_readings(envelope_frame(spark, envelope_rows([reading_json(t, d) for t, d in SEVEN_READINGS])))


def test_windows_alone_count_every_row(spark):
    sums = et.tumbling_sums(_seven(spark), "ts", "data", "1 second").collect()
    assert _ms(sums) == {1714638610000: 118, 1714638611000: 32, 1714638612000: 4, 1714638620000: 1}


def test_late_row_dropped_then_closed_windows(spark):
    out = et.rollup(_seven(spark), ["partition"], ["offset"]).collect()
    assert _ms(out) == SEVEN_EXPECTED


def test_late_flags_and_watermarks(spark):
    flagged = et.flag_late(_seven(spark), ["partition"], ["offset"]).orderBy("offset").collect()
    assert [r.late for r in flagged] == [False, False, False, False, False, True, False]
    assert flagged[0].wm is None
    assert flagged[5].behind_ms == 1600


def _late_third(spark, times):
    rows = envelope_rows([reading_json(dt.datetime.fromtimestamp(t / 1000, dt.timezone.utc)
                                       .strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z", 1) for t in times])
    flagged = et.flag_late(decode_readings(envelope_frame(spark, rows)), ["partition"], ["offset"])
    return flagged.orderBy("offset").collect()[2].late


def test_boundary_cases(spark):
    assert _late_third(spark, [1000, 2500, 1200]) is False
    assert _late_third(spark, [1000, 2999, 1500]) is True
    assert _late_third(spark, [1000, 3000, 1500]) is True


def _model(logs, size, delay):
    kept = []
    for log, items in logs.items():
        prev = None
        for order, ms, data in sorted(items):
            wend = ms - ms % size + size
            late = prev is not None and wend - 1 <= prev - delay
            if not late:
                kept.append((ms, data))
            prev = ms if prev is None else max(prev, ms)
    if not kept:
        return {}
    latest = max(ms for ms, _ in kept)
    sums = {}
    for ms, data in kept:
        w = ms - ms % size
        sums[w] = sums.get(w, 0) + data
    return {w: v for w, v in sums.items() if w + size <= latest - delay}


events = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20_000), st.integers(-5, 50)), min_size=1, max_size=60)


@settings(max_examples=25, deadline=None)
@given(events=events)
def test_rollup_equals_row_by_row_model_with_tiny_blocks(spark, events):
    rows, logs = [], {}
    for i, (log, ms, data) in enumerate(events):
        rows.append((log, i, ms, data))
        logs.setdefault(log, []).append((i, ms, data))
    df = spark.createDataFrame(rows, "log INT, offset BIGINT, ms BIGINT, data BIGINT").select(
        "log", "offset", F.timestamp_millis("ms").alias("ts"), "data")
    out = et.rollup(df, ["log"], ["offset"], size=1000, delay=700, block_rows=4).collect()
    assert _ms(out) == _model(logs, 1000, 700)


def test_closed_windows_with_keys_use_the_latest_time_over_all_keys(spark):
    rows = [("a", 1000, 1), ("a", 1500, 2), ("b", 2100, 5), ("b", 4100, 7), ("a", 3000, 9)]
    df = spark.createDataFrame(rows, "k string, ms long, data long").select(
        "k", F.timestamp_millis("ms").alias("ts"), "data")
    got = {(r.k, int(r.ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)): r.v
           for r in et.closed_windows(df, "ts", "data", 1000, 1000, keys=["k"]).collect()}
    # The latest time is 4100 ms, so windows ending by 3100 ms are closed; 3000-4000 stays open.
    assert got == {("a", 1000): 3, ("b", 2000): 5}
