"""Python code that runs inside Spark's Python workers (pandas UDFs, ``mapInPandas``, stateful streams).

This module is pickled by value, so workers need only NumPy, pandas and PyArrow, not
this package. Keep it self-contained: no imports from the rest of the library.
"""

from __future__ import annotations

import sys
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECAY = 0.875
SETTLED = 1500  # frames after which any float32 has decayed to a value that rounding keeps


def decode_pcm(buf: bytes) -> np.ndarray:
    """Signed 16-bit little-endian samples divided by 32768, as float32 (odd final byte ignored)."""
    usable = len(buf) - (len(buf) % 2)
    return np.frombuffer(buf, dtype="<i2", count=usable // 2).astype(np.float32) / np.float32(32768.0)


def pcm_stats(x: np.ndarray) -> tuple:
    """(samples, rms, level, peak) with float32 arithmetic: squares summed in order, mean, sqrt, int(rms*100f)."""
    n = x.shape[0]
    if n == 0:
        return 0, None, None, None
    acc = np.cumsum(x * x, dtype=np.float32)[-1]
    mean = np.float32(acc) / np.float32(n)
    rms = np.float32(np.sqrt(np.float64(mean)))
    level = int(np.float32(rms * np.float32(100.0)))
    peak = np.float32(np.max(np.abs(x)))
    return n, float(rms), level, float(peak)


def frame_stats_batch(pcm: pd.Series) -> pd.DataFrame:
    rows = [pcm_stats(decode_pcm(b)) if b is not None else (0, None, None, None) for b in pcm]
    return pd.DataFrame(rows, columns=["samples", "rms", "level", "peak"])


def recording_levels_batch(pcm: pd.Series, frame_bytes: int) -> pd.Series:
    """The loudness level of each frame of whole recordings."""
    def levels(buf: bytes) -> list[int]:
        whole = len(buf) - len(buf) % 2
        return [pcm_stats(decode_pcm(buf[at:min(at + frame_bytes, whole)]))[2] for at in range(0, whole, frame_bytes)]
    return pd.Series([[] if b is None else levels(b) for b in pcm])


def recording_peaks_batch(pcm: pd.Series, frame_bytes: int) -> pd.Series:
    """The peak of each frame of whole recordings."""
    def peaks(buf: bytes) -> list[float]:
        samples = np.abs(decode_pcm(buf))
        return np.maximum.reduceat(samples, np.arange(0, len(samples), frame_bytes // 2)).tolist() if len(samples) else []
    return pd.Series([[] if b is None else peaks(b) for b in pcm])


def frame_samples_batch(pcm: pa.Array) -> pa.Array:
    """The samples of each frame, decoded into one array, so that a batch takes little more than its result."""
    counts = pc.binary_length(pcm).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) // 2
    ends = np.cumsum(counts)
    samples = np.empty(counts.sum(), np.float32)
    for k in np.flatnonzero(counts):
        samples[ends[k] - counts[k]:ends[k]] = np.frombuffer(pcm[int(k)].as_buffer(), dtype="<i2", count=counts[k])
    samples /= np.float32(32768.0)
    offsets = pa.array(np.append(0, ends), pa.int32(), mask=np.append(pcm.is_null().to_numpy(zero_copy_only=False), False))
    return pa.ListArray.from_arrays(offsets, pa.array(samples))


def hold_peaks(peaks: np.ndarray, held: float) -> tuple[np.ndarray, float]:
    """Decaying peak hold: if the held value exceeds this peak it becomes held * 0.875, else this peak.

    float32 arithmetic. Returns the held values and the last one.
    """
    out = np.empty(len(peaks), dtype=np.float32)
    cell = array("f", [0.0])
    h = float(held)
    for i, p in enumerate(peaks.tolist()):
        if h > p:
            cell[0] = h * DECAY  # exact in double, rounded to float32 on store
            h = cell[0]
        else:
            h = p
        out[i] = h
    return out, h


def _follow(peaks: list[float], at: int, held: float) -> tuple[int, float]:
    """Carry a held value from frame ``at`` on: the frame that replaces it, or the number of frames, and the value then."""
    cell = array("f", [held])
    while at < len(peaks) and cell[0] > peaks[at]:
        cell[0] = cell[0] * DECAY
        at += 1
    return at, cell[0] if at == len(peaks) else peaks[at]


def summarise_peaks(peaks: np.ndarray) -> tuple[list[float], list[float]]:
    """A block of frames as a function of the value carried into it, for :func:`carry_over`.

    Returns the peaks of the first frames, up to the one that replaces even the greatest value, and for each of them the
    value at the block's end if that frame is the first to replace the carried one. In silence beyond ``SETTLED`` frames a
    carried value does not change any more, so that such frames are left out.
    """
    values = np.asarray(peaks, dtype=np.float32).tolist()
    last, _ = _follow(values, 0, float(np.finfo(np.float32).max))
    head = [i for i in range(min(last + 1, len(values))) if i < SETTLED or values[i] != 0]
    ends: dict[int, float] = {}
    for first in head:
        path, at, held = [], first, values[first]
        while at < len(values) and at not in ends:
            path.append(at)
            at, held = _follow(values, at + 1, held)
        ends.update(dict.fromkeys(path, ends.get(at, held)))
    return [values[i] for i in head], [ends[i] for i in head]


def carry_over(head: list[float], ends: list[float], held: float) -> float:
    """The held value after a block that :func:`summarise_peaks` describes, given the value before it."""
    at, left = _follow(head, 0, held)
    return ends[at] if at < len(head) else left


def _runs(batches: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[tuple[pd.DataFrame, bool]]:
    """Cut sorted batches where ``columns`` change; the flag tells whether a part starts a new run."""
    last = None
    for pdf in batches:
        if len(pdf):
            keys = pdf[columns]
            starts = np.flatnonzero((keys != keys.shift()).any(axis=1).to_numpy())
            for start, stop in zip(starts, [*starts[1:], len(pdf)], strict=True):
                key = tuple(keys.iloc[start])
                yield pdf.iloc[start:stop], key != last
                last = key


def summarise_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per block of a partition sorted by log, block and time."""
    def row(parts: list[pd.DataFrame]) -> pd.DataFrame:
        head, ends = summarise_peaks(np.concatenate([p["peak"].to_numpy(dtype=np.float32) for p in parts]))
        return parts[0][["_log", "_block"]].head(1).assign(head=[head], ends=[ends])
    parts: list[pd.DataFrame] = []
    for part, new in _runs(batches, ["_log", "_block"]):
        if new and parts:
            yield row(parts)
            parts = []
        parts.append(part)
    if parts:
        yield row(parts)


def carry_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The value carried into each block, from block summaries sorted by log and block."""
    held = 0.0
    for part, new in _runs(batches, ["_log"]):
        held, carried = 0.0 if new else held, []
        for head, ends in zip(part["head"], part["ends"], strict=True):
            carried.append(held)
            held = carry_over(head.tolist(), ends.tolist(), held)
        yield part[["_log", "_block"]].assign(carried=np.array(carried, dtype=np.float32))


def hold_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Peak hold over a partition sorted by log, block and time, each block from the value carried into it."""
    held = 0.0
    for part, new in _runs(batches, ["_log", "_block"]):
        out, held = hold_peaks(part["peak"].to_numpy(dtype=np.float32), part["carried"].iloc[0] if new else held)
        yield part.drop(columns=["_log", "_block", "carried"]).assign(held_peak=out)


def late_filter_state(key, chunks: Iterator[pd.DataFrame], state, size_ms: int, delay_ms: int,
                      order_col: str, ms_col: str) -> Iterator[pd.DataFrame]:
    """Streaming per-log late filter: rows of one log in arrival order, running maximum kept in state.

    A row is dropped when its window's last millisecond is at or before the
    running maximum of earlier rows minus the delay.
    """
    prev = state.get[0] if state.exists else None
    pdf = pd.concat(list(chunks), ignore_index=True)
    if pdf.empty:
        return
    pdf = pdf.sort_values(order_col, kind="stable")
    ms = pdf[ms_col].to_numpy(dtype=np.int64)
    running = np.maximum.accumulate(ms)
    before = np.empty(len(ms), dtype=np.float64)
    before[0] = np.nan if prev is None else prev
    if len(ms) > 1:
        before[1:] = running[:-1]
        if prev is not None:
            before[1:] = np.maximum(before[1:], prev)
    wend = ms - np.mod(ms, size_ms) + size_ms
    late = ~np.isnan(before) & (wend - 1 <= before - delay_ms)
    newest = int(running[-1]) if prev is None else max(int(prev), int(running[-1]))
    state.update((newest,))
    yield pdf.loc[~late]


def hold_state(key, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Streaming peak hold for one device: frames of this micro-batch in time order, held value kept in state."""
    held = state.get[0] if state.exists else 0.0
    pdf = pd.concat(list(chunks), ignore_index=True)
    if pdf.empty:
        return
    pdf = pdf.sort_values(["started_at", "frame_no"], kind="stable")
    out, last = hold_peaks(pdf["peak"].to_numpy(dtype=np.float32), held)
    state.update((float(last),))
    yield pdf.assign(held_peak=out)
