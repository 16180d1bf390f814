"""Audio: frame cutting, float32 loudness, peaks and the decaying peak hold, against a NumPy model."""

import datetime as dt
import os
import struct
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.functions.kernels import carry_over, frame_samples_batch, hold_peaks, summarise_peaks
from eventide.operators import audio as ops
from eventide.schemas import RECORDING

UTC = dt.timezone.utc


def _rec(spark, pcm_list, device="d"):
    start = dt.datetime(2024, 3, 25, tzinfo=UTC)
    return spark.createDataFrame([(device, start + dt.timedelta(seconds=i), p) for i, p in enumerate(pcm_list)],
                                 RECORDING)


def _frame(sample, n=8192):
    return struct.pack("<h", sample) * n


def test_sample_decoding_and_short_frames(spark):
    pcm = bytes.fromhex("0000 0040 FF7F 0080 FFFF".replace(" ", "")) + b"\x01"
    df = _rec(spark, [pcm])
    from eventide.functions import audio as A
    frames = A.frames(df, frame_bytes=4).select("frame_no", A.frame_samples("pcm").alias("s")).orderBy("frame_no")
    got = [list(r.s) for r in frames.collect()]
    assert got == [[0.0, 0.5], [32767 / 32768, -1.0], [-1 / 32768]]


@pytest.mark.parametrize("sample,rms,peak,level", [
    (0, 0.0, 0.0, 0), (16384, 0.5, 0.5, 50), (-32768, 1.0, 1.0, 100), (32767, 0.99999619, 0.99996948, 99)])
def test_full_frame_levels(spark, sample, rms, peak, level):
    row = ops.frame_levels(_rec(spark, [_frame(sample)])).collect()[0]
    assert row.level == level
    assert row.rms == pytest.approx(rms, abs=1e-7)
    assert row.peak == pytest.approx(peak, abs=1e-7)


def test_sine_frame(spark):
    t = np.arange(8192)
    sine = np.round(16384 * np.sin(2 * np.pi * t / 64)).astype("<i2").tobytes()
    row = ops.frame_levels(_rec(spark, [sine])).collect()[0]
    assert (row.level, row.peak) == (35, 0.5)
    assert row.rms == pytest.approx(0.35355228, abs=1e-7)


def test_peak_hold_sequence():
    held, last = hold_peaks(np.array([1, 0.9, 0.1, 0.8, 0.8, 0], dtype=np.float32), 0.0)
    assert held.tolist() == pytest.approx([1, 0.875, 0.765625, 0.8, 0.8, 0.7], abs=1e-6)
    assert last == pytest.approx(0.7, abs=1e-6)


def _model_frames(table):
    """Model: sequential float32 arithmetic, one recording at a time."""
    seen, out = set(), {}
    for r in table:
        key = (r["device"], r["started_at"])
        if key in seen or not r["pcm"]:
            continue
        seen.add(key)
        pcm = r["pcm"][: len(r["pcm"]) // 2 * 2]
        x = np.frombuffer(pcm, dtype="<i2").astype(np.float32) / np.float32(32768)
        for k in range(0, len(x), 8192):
            f = x[k:k + 8192]
            acc = np.float32(0)
            for v in f:
                acc = np.float32(acc + np.float32(v * v))
            rms = np.float32(np.sqrt(np.float32(acc / np.float32(len(f)))))
            out[(r["device"], r["started_at"].replace(tzinfo=None), k // 8192)] = (
                float(rms), int(np.float32(rms * np.float32(100))), float(np.max(np.abs(f))))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_frame_levels_match_model(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    expected = _model_frames(pq.read_table(os.path.join(path, "recordings.parquet")).to_pylist())
    rec = spark.read.schema(RECORDING).parquet(os.path.join(path, "recordings.parquet"))
    got = {(r.device, r.started_at, r.frame_no): (r.rms, r.level, r.peak)
           for r in ops.frame_levels(rec).collect()}
    assert got.keys() == expected.keys()
    for k, (rms, level, peak) in expected.items():
        assert got[k][1] == level
        assert got[k][0] == pytest.approx(rms, abs=1e-7)
        assert got[k][2] == pytest.approx(peak, abs=1e-7)
    held = {(r.device, r.started_at, r.frame_no): r.held_peak for r in ops.held_peaks(ops.frame_levels(rec)).collect()}
    by_device = {}
    for k in sorted(expected):
        by_device.setdefault(k[0], []).append(k)
    for device, keys in by_device.items():
        h = 0.0
        for k in keys:
            p = np.float32(expected[k][2])
            h = float(np.float32(h * np.float32(0.875))) if h > p else float(p)
            assert held[k] == pytest.approx(h, abs=1e-7)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recording_summary_matches_model(spark, data_root, folder):
    from eventide.plans import audio as plans

    path = os.path.join(data_root, folder)
    table = pq.read_table(os.path.join(path, "recordings.parquet")).to_pylist()
    expected = _model_frames(table)
    samples = {}
    for r in table:
        if r["pcm"]:
            samples[(r["device"], r["started_at"].replace(tzinfo=None))] = len(r["pcm"]) // 2
    held, h, device = {}, 0.0, None
    for k in sorted(expected):
        if k[0] != device:
            device, h = k[0], 0.0
        p = np.float32(expected[k][2])
        h = float(np.float32(h * np.float32(0.875))) if h > p else float(p)
        held[k] = h
    got = {(r.device, r.started_at): r for r in plans.recording_summary(spark, path).collect()}
    assert set(got) == set(samples)
    for rec, row in got.items():
        keys = sorted(k for k in expected if k[:2] == rec)
        levels = [expected[k][1] for k in keys]
        assert row.frames == len(keys) and row.samples == samples[rec]
        assert row.max_level == max(levels)
        assert row.mean_level == pytest.approx(sum(levels) / len(levels))
        assert row.last_held_peak == pytest.approx(held[keys[-1]], abs=1e-7)


def _model_frame_times(table):
    """(device, started_at, frame_no) -> frame end time in microseconds, for distinct non-empty recordings."""
    seen, out = set(), {}
    for r in table:
        key = (r["device"], r["started_at"])
        if key in seen or not r["pcm"]:
            continue
        seen.add(key)
        n = len(r["pcm"]) // 2
        start_us = int(r["started_at"].timestamp() * 1_000_000)
        for k in range((n + 8191) // 8192):
            end = min((k + 1) * 8192, n)
            out[(r["device"], r["started_at"].replace(tzinfo=None), k)] = start_us + end * 1_000_000 // 44100
    return out


def _iso_plus2(ms):
    t = dt.datetime.fromtimestamp(ms // 1000, UTC) + dt.timedelta(hours=2)
    frac = ("." + f"{ms % 1000:03d}".rstrip("0")) if ms % 1000 else ""
    return t.strftime("%Y-%m-%dT%H:%M:%S") + frac + "+02:00"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_frame_samples_and_loudness_readings_match_model(spark, data_root, folder):
    from eventide.plans import audio as plans

    path = os.path.join(data_root, folder)
    table = pq.read_table(os.path.join(path, "recordings.parquet")).to_pylist()
    levels, times = _model_frames(table), _model_frame_times(table)
    pcm = {}
    for r in table:
        if r["pcm"]:
            pcm.setdefault((r["device"], r["started_at"].replace(tzinfo=None)), r["pcm"])
    samples = {(r.device, r.started_at, r.frame_no): r for r in plans.frame_samples(spark, path).collect()}
    assert samples.keys() == levels.keys()
    for (device, started, k), row in samples.items():
        raw = pcm[(device, started)][k * 16384:(k + 1) * 16384]
        x = np.frombuffer(raw[: len(raw) // 2 * 2], dtype="<i2").astype(np.float32) / np.float32(32768)
        assert np.array_equal(np.array(row.samples, dtype=np.float32), x)
        us = times[(device, started, k)]
        assert int(row.ts.replace(tzinfo=UTC).timestamp() * 1_000_000) == us
    readings = {(r.device, r.started_at, r.frame_no): r for r in plans.loudness_readings(spark, path).collect()}
    assert readings.keys() == levels.keys()
    for key, row in readings.items():
        assert row.data == levels[key][1]
        assert row.timestamp == _iso_plus2(times[key] // 1000)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_level_rollups_match_model(spark, data_root, folder):
    from eventide.plans import audio as plans

    path = os.path.join(data_root, folder)
    table = pq.read_table(os.path.join(path, "recordings.parquet")).to_pylist()
    levels, times = _model_frames(table), _model_frame_times(table)
    per_second = {}
    for key, (_, level, _) in levels.items():
        ms = times[key] // 1000
        cell = per_second.setdefault((key[0], ms - ms % 1000), [0, 0])
        cell[0] += 1
        cell[1] += level
    got = {(r.device, int(r.ts.replace(tzinfo=UTC).timestamp() * 1000)): [r.frames, r.v]
           for r in plans.device_level_rollup(spark, path).collect()}
    assert got == per_second
    # Flagship rule per device (a log), in (started_at, frame_no) order.
    kept, by_device = [], {}
    for key in sorted(levels):
        by_device.setdefault(key[0], []).append(key)
    for device, keys in by_device.items():
        prev = None
        for key in keys:
            ms = times[key] // 1000
            late = prev is not None and ms - ms % 1000 + 999 <= prev - 1000
            if not late:
                kept.append((ms, levels[key][1]))
            prev = ms if prev is None else max(prev, ms)
    latest = max(ms for ms, _ in kept)
    sums = {}
    for ms, level in kept:
        sums[ms - ms % 1000] = sums.get(ms - ms % 1000, 0) + level
    expected = {w: v for w, v in sums.items() if w + 1000 <= latest - 1000}
    got = {int(r.ts.replace(tzinfo=UTC).timestamp() * 1000): r.v for r in plans.loudness_rollup(spark, path).collect()}
    assert got == expected


def _frames_of_one_device(count=4000):
    """Made-up peaks with loud, quiet and silent stretches, in steps of a 16-bit sample."""
    pick = np.random.default_rng(6)
    loud = np.repeat(pick.choice([0, 0, 3, 200, 32768], count // 40 + 1), 40)[:count]
    peaks = (pick.integers(0, loud + 1) / 32768).astype(np.float32)
    peaks[1000:3000] = 0
    return peaks


@pytest.mark.parametrize("size", [1, 7, 100, 1900])
def test_block_summaries_carry_the_held_value(size):
    peaks = _frames_of_one_device()
    held, _ = hold_peaks(peaks, 0.0)
    value = 0.0
    for at in range(0, len(peaks), size):
        value = carry_over(*summarise_peaks(peaks[at:at + size]), value)
        assert value == held[min(at + size, len(peaks)) - 1]


def test_peak_hold_of_one_device_in_many_tasks(spark):
    peaks = _frames_of_one_device()
    rows = [(d, i, float(p)) for d in ("a", None) for i, p in enumerate(peaks)]
    levels = spark.createDataFrame(rows, "device string, frame_no int, peak float")
    blocks = F.lpad((F.col("frame_no") / 90).cast("int").cast("string"), 5, "0")
    found = ops.held_peaks(levels, order=["frame_no"], block=blocks).orderBy("frame_no").collect()
    expected = hold_peaks(peaks, 0.0)[0].tolist()
    assert [r.held_peak for r in found if r.device == "a"] == expected
    assert [r.held_peak for r in found if r.device is None] == expected


def test_decoding_a_batch_takes_little_more_than_its_samples():
    frames = pa.array([_frame(k, 8192) for k in range(400)] + [None, b"", b"\x00\x40\x01"])
    tracemalloc.start()
    found = frame_samples_batch(frames)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[7].as_py() == [7 / 32768] * 8192 and found[-3:].to_pylist() == [None, [], [0.5]]
    assert peak < 1.2 * 4 * 400 * 8192
