"""Streaming jobs: the same answers for any batching, and restarts that neither lose nor repeat output."""

import datetime as dt
import json
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from eventide.schemas import ENVELOPE
from eventide.sinks.topics import write_topic_batch
from eventide.sources.topics import read_topics
from eventide.streaming import jobs
from fixtures import SEVEN_EXPECTED, SEVEN_READINGS, envelope_frame, envelope_rows, reading_json


def _land(spark, rows, folder, per_file=1):
    for i in range(0, len(rows), per_file):
        envelope_frame(spark, rows[i:i + per_file]).coalesce(1).write.mode("append").parquet(folder)


def _rollups(spark, topic_dir):
    out = read_topics(spark, topic_dir, "rollup-output").select(F.col("value").cast("string")).collect()
    return [json.loads(r[0]) for r in out]


def _run(spark, src, out, ckpt, files_per_trigger):
    q = jobs.start_rollup(spark, src, out, ckpt, print_rows=False,
                          source_options={"maxFilesPerTrigger": str(files_per_trigger)},
                          trigger={"availableNow": True})
    q.awaitTermination(300)
    assert q.exception() is None


def test_rollup_stream_matches_rule_for_any_batching(spark, tmp_path):
    rows = envelope_rows([reading_json(t, d) for t, d in SEVEN_READINGS])
    for per_trigger in (1, 3, 100):
        src, out, ckpt = (str(tmp_path / f"{n}{per_trigger}") for n in ("src", "out", "ckpt"))
        _land(spark, rows, src)
        _run(spark, src, out, ckpt, per_trigger)
        got = {m["ts"]: m["v"] for m in _rollups(spark, out)}
        assert got == SEVEN_EXPECTED
        assert len(_rollups(spark, out)) == len(SEVEN_EXPECTED)


def test_rollup_stream_restart_keeps_state_and_writes_once(spark, tmp_path):
    rows = envelope_rows([reading_json(t, d) for t, d in SEVEN_READINGS])
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(spark, rows[:4], src)
    _run(spark, src, out, ckpt, 1)
    assert _rollups(spark, out) == []
    _land(spark, rows[4:], src)
    _run(spark, src, out, ckpt, 1)
    msgs = _rollups(spark, out)
    assert sorted(m["ts"] for m in msgs) == sorted(SEVEN_EXPECTED)
    assert {m["ts"]: m["v"] for m in msgs} == SEVEN_EXPECTED
    # A third run with nothing new changes nothing.
    _run(spark, src, out, ckpt, 1)
    assert len(_rollups(spark, out)) == len(SEVEN_EXPECTED)


def test_line_ingest_sends_each_line_once(spark, tmp_path):
    landing, topic, ckpt = tmp_path / "landing", str(tmp_path / "topic"), str(tmp_path / "ckpt")
    landing.mkdir()
    # Made-up landed files: a byte-order mark, a blank line and carriage returns.
    (landing / "a.jsonl").write_bytes('﻿{"timestamp":"2019-03-06T16:00:01Z","data":5}\r\n\r\nnot json\r\n'.encode())
    q = jobs.start_line_ingest(spark, str(landing), topic, ckpt, trigger={"availableNow": True})
    q.awaitTermination(300)
    (landing / "b.jsonl").write_bytes(b'{"timestamp":"2019-03-06T16:00:02Z","data":1}\n')
    q = jobs.start_line_ingest(spark, str(landing), topic, ckpt, trigger={"availableNow": True})
    q.awaitTermination(300)
    values = sorted(r[0] for r in read_topics(spark, topic).select(F.col("value").cast("string")).collect())
    assert values == sorted(['﻿{"timestamp":"2019-03-06T16:00:01Z","data":5}\r', '\r', 'not json\r',
                             '{"timestamp":"2019-03-06T16:00:02Z","data":1}'])


def test_rollup_loader_stores_by_day_once(spark, tmp_path):
    src, store, ckpt = str(tmp_path / "src"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    # Made-up rollup messages, one unreadable and one empty.
    rows = envelope_rows([b'{"ts":1551884401000,"v":6}', b'{"ts":1551884402000,"v":6}', b"{bad", None],
                         topic="rollup-output")
    _land(spark, rows, src, per_file=2)
    for _ in range(2):
        q = jobs.start_rollup_loader(spark, src, store, "rollups", ckpt, trigger={"availableNow": True})
        q.awaitTermination(300)
    from eventide.sources.store import read_indices
    docs = read_indices(spark, store, "rollups")
    assert docs.count() == 3
    assert {r.day.isoformat() for r in docs.select("day").distinct().collect()} >= {"2019-03-06"}
    bad = docs.where(F.col("ts").isNull()).collect()[0]
    assert bad.tags == ["_jsonparsefailure", "_dateparsefailure"]


def test_topic_archive_writes_csv_and_quarantine(spark, tmp_path):
    src, arch, quar, ckpt = (str(tmp_path / n) for n in ("src", "arch", "quar", "ckpt"))
    # Made-up raw records covering each strict-validation outcome.
    values = [b'{"timestamp":"2019-03-06T16:00:01.000+01:00","data":5}', b'{"timestamp":"a,b","data":"7"}',
              b'{"data":5.7}', b'{"timestamp":"x","data":1,"extra":2}', b"", None]
    _land(spark, envelope_rows(values, topic="raw-records"), src, per_file=3)
    for _ in range(2):
        q = jobs.start_topic_archive(spark, src, arch, quar, ckpt, trigger={"availableNow": True})
        q.awaitTermination(300)
    lines = sorted(r.value for r in spark.read.text(arch).collect())
    assert lines == sorted(['2019-03-06T16:00:01.000+01:00,5', '"a,b",7', ',5'])
    reasons = sorted(r.reason for r in spark.read.parquet(quar).collect())
    assert reasons == ["empty", "null", "unknown_field"]


def test_rollup_stream_equals_batch_on_one_real_log(spark, data_root, tmp_path):
    import os

    from eventide.operators import eventtime as et
    from eventide.operators.readings import decode_readings

    msgs = read_topics(spark, os.path.join(data_root, "sf0.001", "topic_messages.parquet"), "sensor-input") \
        .where(F.col("partition") == 0)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    last = msgs.agg(F.max("offset")).collect()[0][0]
    step = last // 5 + 1
    for lo in range(0, last + 1, step):
        msgs.where((F.col("offset") >= lo) & (F.col("offset") < lo + step)).coalesce(1) \
            .write.mode("append").parquet(src)
    _run(spark, src, out, ckpt, 1)
    streamed = {m["ts"]: m["v"] for m in _rollups(spark, out)}
    batch = et.rollup(decode_readings(msgs), ["partition"], ["offset"])
    expected = {int(r.ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000): r.v for r in batch.collect()}
    assert streamed == expected


def test_replay_refuses_the_live_table_and_resumes_its_own(spark, tmp_path):
    rows = envelope_rows([reading_json(t, d) for t, d in SEVEN_READINGS])
    src, live, new, ckpt = (str(tmp_path / n) for n in ("src", "live", "new", "ckpt"))
    _land(spark, rows, src)
    with pytest.raises(jobs.LiveTableError):
        jobs.start_rollup_replay(spark, src, live, ckpt, live_table=live)
    for _ in range(2):
        q = jobs.start_rollup_replay(spark, src, new, ckpt, live_table=live, print_rows=False,
                                     trigger={"availableNow": True})
        q.awaitTermination(300)
    got = {int(r.ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000): r.v for r in spark.read.parquet(new).collect()}
    assert got == SEVEN_EXPECTED and spark.read.parquet(new).count() == 3
    with pytest.raises(jobs.LiveTableError):
        jobs.start_rollup_replay(spark, src, new, str(tmp_path / "other"), live_table=live)


def test_quarantine_jobs(spark, tmp_path):
    src, quar, ckpt = str(tmp_path / "src"), str(tmp_path / "quar"), str(tmp_path / "ckpt")
    _land(spark, envelope_rows([b"{bad", b'{"timestamp":"2019-03-06T16:00:01Z","data":1}', None]), src, per_file=3)
    q = jobs.start_reading_quarantine(spark, src, quar, ckpt, trigger={"availableNow": True})
    q.awaitTermination(300)
    assert sorted(r.reason for r in spark.read.parquet(quar).collect()) == ["not_json", "null"]
    landing, lquar, lckpt = tmp_path / "landing", str(tmp_path / "lquar"), str(tmp_path / "lckpt")
    landing.mkdir()
    (landing / "a.jsonl").write_bytes(b'{"timestamp":"2019-03-06T16:00:01Z","data":1}\n\n{"data":2}\n')
    q = jobs.start_line_quarantine(spark, str(landing), lquar, lckpt, trigger={"availableNow": True})
    q.awaitTermination(300)
    assert sorted((r.line_no, r.reason) for r in spark.read.parquet(lquar).collect()) == [(2, "blank"),
                                                                                         (3, "bad_timestamp")]


def test_native_rollup_stream_counts_every_reading(spark, tmp_path):
    rows = envelope_rows([reading_json(t, d) for t, d in SEVEN_READINGS])
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(spark, rows, src, per_file=len(rows))
    q = jobs.start_rollup(spark, src, out, ckpt, print_rows=False, native=True, trigger={"availableNow": True})
    q.awaitTermination(300)
    # One micro-batch: nothing is behind the watermark yet, so the late reading counts.
    assert {m["ts"]: m["v"] for m in _rollups(spark, out)} == {1714638610000: 118, 1714638611000: 32,
                                                               1714638612000: 4}


def test_rollup_stream_equals_batch_on_all_partitions_in_arrival_order(spark, data_root, tmp_path):
    import os

    from pyspark.sql import Window

    from eventide.plans import readings

    folder = os.path.join(data_root, "sf0.001")
    msgs = read_topics(spark, os.path.join(folder, "topic_messages.parquet"), "sensor-input")
    chunks = msgs.withColumn("chunk", F.ntile(6).over(Window.orderBy("timestamp", "partition", "offset")))
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for c in range(1, 7):
        chunks.where(F.col("chunk") == c).drop("chunk").coalesce(1).write.mode("append").parquet(src)
    _run(spark, src, out, ckpt, 1)
    streamed = {m["ts"]: m["v"] for m in _rollups(spark, out)}
    # The stream waits for the slowest partition, a stored topic is closed by the most advanced one.
    latest = readings.sensor_readings(spark, folder).groupBy("partition").agg(F.unix_millis(F.max("ts")).alias("ms")).collect()
    batch = {int(r.ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000): r.v
             for r in readings.reading_rollup(spark, folder).collect()}
    assert streamed == {t: v for t, v in batch.items() if t + 1000 <= min(r.ms for r in latest) - 1000}
    assert len(streamed) > 0.8 * len(batch)


def test_held_peaks_stream_equals_batch(spark, data_root, tmp_path):
    import os

    from eventide.plans import audio
    from eventide.schemas import RECORDING

    folder = os.path.join(data_root, "sf0.01")
    rec = spark.read.schema(RECORDING).parquet(os.path.join(folder, "recordings.parquet"))
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    ordered = [r for r in rec.orderBy("started_at").collect()]
    half = len(ordered) // 2
    for part in (ordered[:half], ordered[half:]):
        spark.createDataFrame(part, RECORDING).coalesce(1).write.mode("append").parquet(src)
    q = jobs.start_held_peaks(spark, src, out, ckpt, max_files_per_trigger=1, trigger={"availableNow": True})
    q.awaitTermination(300)
    assert q.exception() is None
    got = {(r.device, r.started_at, r.frame_no): r.held_peak for r in spark.read.parquet(out).collect()}
    expected = {(r.device, r.started_at, r.frame_no): r.held_peak for r in audio.held_peaks(spark, folder).collect()}
    assert got == expected


def test_edit_volume_stream_latest_per_key_equals_batch(spark, data_root, tmp_path):
    import os

    from pyspark.sql import Window

    from eventide.plans import edits
    from eventide.schemas import WIKI_EDIT

    folder = os.path.join(data_root, "sf0.001")
    feed = spark.read.schema(WIKI_EDIT).parquet(os.path.join(folder, "wiki_edits.parquet"))
    landing, topic, ckpt = str(tmp_path / "edits"), str(tmp_path / "topic"), str(tmp_path / "ckpt")
    chunks = feed.withColumn("chunk", F.ntile(3).over(Window.orderBy("arrived_at", "seq")))
    for c in range(1, 4):
        chunks.where(F.col("chunk") == c).drop("chunk").coalesce(1).write.mode("append").parquet(landing)
    for _ in range(2):
        q = jobs.start_live_edit_volume(spark, landing, topic, ckpt, clock="arrival", trigger={"availableNow": True})
        q.awaitTermination(300)
        assert q.exception() is None
    msgs = read_topics(spark, topic, "edit-volume")
    latest = msgs.withColumn("n", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("offset"))))
    got = sorted(r.v for r in latest.where("n = 1").select(F.col("value").cast("string").alias("v")).collect())
    assert got == sorted(r.value for r in edits.edit_volume(spark, folder).collect())


def test_finished_windows_of_processing_time_leave_the_state(spark, tmp_path):
    from eventide.schemas import WIKI_EDIT

    landing, topic, ckpt = str(tmp_path / "edits"), str(tmp_path / "topic"), str(tmp_path / "ckpt")
    held = []
    for users in ("abc", "ad", "e"):  # made-up users, one edit of 5 bytes each
        rows = spark.createDataFrame([(u, 5) for u in users], "user string, byte_diff int")
        missing = [F.lit(None).cast(c.dataType).alias(c.name) for c in WIKI_EDIT if c.name not in rows.columns]
        rows.select("*", *missing).select(*(F.col(c.name).cast(c.dataType) for c in WIKI_EDIT)).coalesce(1).write.mode("append").parquet(landing)
        q = jobs.start_live_edit_volume(spark, landing, topic, ckpt, settle="0 seconds", trigger={"availableNow": True})
        q.awaitTermination(300)
        assert q.exception() is None
        held.append(q.lastProgress["stateOperators"][0]["numRowsTotal"])
        time.sleep(5.5)
    sent = [r.value.decode() for r in read_topics(spark, topic, "edit-volume").collect()]
    assert sorted(sent) == ["(a,5)", "(a,5)", "(b,5)", "(c,5)", "(d,5)", "(e,5)"]
    assert held == [3, 2, 1]


def test_peak_hold_keeps_recordings_of_a_device_that_lags(spark, tmp_path):
    from eventide.schemas import RECORDING

    at = dt.datetime(2024, 3, 25, 12, tzinfo=dt.timezone.utc)
    loud, quiet = b"\x00\x40" * 9000, b"\x00\x08" * 10  # made-up audio: 0.5 in two frames, 0.0625 in one
    landed = [("ahead", at, loud), ("behind", at - dt.timedelta(days=2), loud), ("ahead", at, loud),
              ("behind", at - dt.timedelta(days=1), quiet), ("behind", at - dt.timedelta(days=2), loud)]
    for row in landed:
        spark.createDataFrame([row], RECORDING).coalesce(1).write.mode("append").parquet(str(tmp_path / "src"))
    q = jobs.start_held_peaks(spark, str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt"), max_files_per_trigger=1,
                              trigger={"availableNow": True})
    q.awaitTermination(300)
    assert q.exception() is None
    found = spark.read.parquet(str(tmp_path / "out")).orderBy("device", "started_at", "frame_no").collect()
    assert [(r.device, r.frame_no, r.held_peak) for r in found] == [
        ("ahead", 0, 0.5), ("ahead", 1, 0.5), ("behind", 0, 0.5), ("behind", 1, 0.5), ("behind", 0, 0.4375)]


def _partition_rows(partition, times, first_offset=0):
    # Made-up readings.
    return envelope_rows([reading_json(f"2024-05-02T{t}Z", d) for t, d in times], partition=partition, first_offset=first_offset)


AHEAD = _partition_rows(0, [("08:00:00", 1), ("09:00:00", 10), ("09:30:00", 0)])
BEHIND = _partition_rows(1, [("08:00:00", 100), ("08:10:00", 1000), ("09:30:00", 0)])


def test_partitions_that_land_one_after_the_other_lose_nothing(spark, tmp_path):
    for per_trigger in (1, 2, 100):
        src, out = str(tmp_path / f"src{per_trigger}"), str(tmp_path / f"out{per_trigger}")
        _land(spark, AHEAD + BEHIND, src)
        _run(spark, src, out, str(tmp_path / f"ckpt{per_trigger}"), per_trigger)
        assert {m["ts"] % 86_400_000 // 60_000: m["v"] for m in _rollups(spark, out)} == {480: 101, 490: 1000, 540: 10}


def test_a_partition_that_joins_never_vanishes(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    _land(spark, AHEAD, src)
    with pytest.raises(StreamingQueryException, match="UnknownPartitionError"):
        query = jobs.start_rollup(spark, src, out, ckpt, print_rows=False, partitions=[1], trigger={"availableNow": True})
        query.awaitTermination(300)
    ckpt += "2"
    _run(spark, src, out, ckpt, 100)
    _land(spark, _partition_rows(2, [("09:29:59", 5), ("09:40:00", 0)]) + _partition_rows(0, [("09:40:00", 0)], 3), src)
    _run(spark, src, out, ckpt, 1)
    assert sum(m["v"] for m in _rollups(spark, out)) == 16
    _land(spark, BEHIND, src)
    with pytest.raises(StreamingQueryException, match="ReportedWindowError"):
        _run(spark, src, out, ckpt, 100)


def test_offsets_rise_for_any_batch_number(spark, tmp_path):
    topic, offsets = str(tmp_path / "topic"), {}
    numbers = spark.range(6).selectExpr("cast(id as string) as value").repartition(3)
    for batch in (0, 1, 2_097_152, 20240601, 20240601, 20240602, 5):  # one of them runs twice
        rows = numbers if batch != 1 else numbers.limit(0)
        write_topic_batch(rows, topic, "rollup-output", batch, writer="w")
        found = sorted(r.offset for r in spark.read.parquet(topic).where(F.col("batch") == batch).select("offset").collect())
        assert offsets.setdefault(batch, found) == found
    ranges = [(o[0], o[-1]) for o in offsets.values() if o]
    assert all(a[1] < b[0] for a, b in zip(ranges[:-1], ranges[1:], strict=True)) and len(ranges) == 5


def test_writers_of_one_topic_keep_each_others_messages(spark, tmp_path):
    topic = str(tmp_path / "topic")
    numbers = spark.range(800).selectExpr("cast(id as string) as value").repartition(200)
    for writer in ("one", "two", "two"):  # the second batch of "two" is a retry
        write_topic_batch(numbers, topic, "rollup-output", 0, writer=writer)
    got = read_topics(spark, topic, "rollup-output")
    assert got.count() == got.select("partition", "offset").distinct().count() == 1600


def test_loudness_feed_sends_each_frame_once(spark, tmp_path):
    # Made-up recordings: a second of noise, silence, an odd byte, and copies that arrive before and after a stop.
    import numpy as np

    from eventide.operators import audio as ops
    from eventide.schemas import RECORDING

    noise = np.random.default_rng(1).integers(-30_000, 30_000, 44_100).astype("<i2").tobytes()
    at = dt.datetime(2024, 5, 2, 8)
    rows = [("a", at, noise), ("a", at + dt.timedelta(days=40), noise[:16_385]), ("b", at, bytes(40_000)), ("c", at, None), ("d", at, b""),
            ("e", at, b"x"), ("a", at, noise), ("b", at, bytes(40_000))]
    src, topic, table, ckpt = (str(tmp_path / n) for n in ("src", "topic", "table", "ckpt"))
    for part in (rows[:3], rows[3:7], rows[7:]):
        for row in part:
            spark.createDataFrame([row], RECORDING).coalesce(1).write.mode("append").parquet(src)
        query = jobs.start_loudness_feed(spark, src, topic, ckpt, table=table, max_files_per_trigger=2, trigger={"availableNow": True})
        query.awaitTermination(300)
    levels = ops.frame_levels(spark.createDataFrame(rows, RECORDING))
    expected = sorted((r.device, r.started_at, r.frame_no, '{"timestamp":"%s","data":%d}' % (r.timestamp, r.data))
                      for r in ops.loudness_readings(levels).collect())
    found = spark.read.parquet(table).select("device", "started_at", "frame_no", "value")
    assert sorted(map(tuple, found.collect())) == expected and len(expected) == 10
    sent = read_topics(spark, topic, "mic-input").select("key", F.col("value").cast("string")).collect()
    assert sorted(r.value for r in sent) == sorted(r[3] for r in expected) and not any(r.key for r in sent)


def test_loudness_feed_over_a_stored_table(spark, sf_small):
    from eventide.plans import audio
    levels = audio.loudness_readings(spark, sf_small).collect()
    expected = sorted((r.device, r.started_at, r.frame_no, '{"timestamp":"%s","data":%d}' % (r.timestamp, r.data)) for r in levels)
    assert sorted(map(tuple, audio.live_loudness_readings(spark, sf_small).collect())) == expected
