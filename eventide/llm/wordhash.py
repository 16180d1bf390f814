"""Words and word n-grams of whole text columns as 64-bit hashes, computed on the UTF-8 bytes with NumPy.

A word is a maximal run of word bytes. Every byte of a non-ASCII character is at or above 0x80, so classes that
treat all non-ASCII characters alike can be applied byte by byte.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
PIECE = 1 << 19  # bytes hashed at once, so that the 64-bit work arrays stay small for texts of any length


class Words(NamedTuple):
    """Words of a batch of texts: those of text i are rows first[i] to first[i + 1]."""

    first: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def _inverse(odd: int) -> int:
    return pow(odd, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = ~byte_class((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _CODES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_POWERS = _powers(int(BASE), PIECE + 1)
_INVERSES = _powers(_inverse(int(BASE)), PIECE + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_UNDO = np.uint64(_inverse(0xD6E8FEB86659FD93))


def unmix(x: np.ndarray) -> np.ndarray:
    """The numbers that ``mix`` was given."""
    x = x ^ (x >> np.uint64(32))
    x *= _UNDO
    x ^= x >> np.uint64(32)
    x *= _UNDO
    x ^= x >> np.uint64(32)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each text; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """Hashes of the byte strings ``data[starts[i]:ends[i]]``, which follow one another without overlap."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + PIECE, side="right")))
        low, high = int(starts[i]), int(ends[j - 1])
        powers, inverses = _POWERS, _INVERSES
        if high - low > PIECE:  # a single very long span
            powers, inverses = _powers(int(BASE), high - low + 1), _powers(_inverse(int(BASE)), high - low + 1)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(codes[data[low:high]] * powers[:high - low], out=sums[1:])
        begin = starts[i:j] - low
        hashes[i:j] = (sums[ends[i:j] - low] - sums[begin]) * inverses[begin]
        i = j
    return mix(hashes)


def spans_text(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> pa.Array:
    """The UTF-8 strings ``data[starts[i]:ends[i]]``; ``fold_case`` turns A-Z into a-z."""
    lengths = ends - starts
    offsets = np.append(0, np.cumsum(lengths))
    taken = data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
    if fold_case:
        taken = np.where((taken >= ord("A")) & (taken <= ord("Z")), taken | 0x20, taken)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(taken.astype(np.uint8)))


def split_words(texts: pa.Array, letters: np.ndarray = NOT_SPACE, fold_case: bool = False) -> Words:
    """Cut texts into words and hash them; ``fold_case`` makes A-Z equal to a-z."""
    data, at = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(len(at), np.int64), np.zeros(0, np.uint64), none, none, data)
    inside = letters[data]
    edge = np.empty(len(data) + 1, dtype=bool)
    edge[0], edge[-1] = inside[0], inside[-1]
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    cuts = np.unique(at[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = cuts[inside[cuts] & inside[cuts - 1]]  # one text ends in a word and the next begins with one
    edges = np.flatnonzero(edge)
    if len(joined):
        edges = np.sort(np.concatenate([edges, joined, joined]))
    starts, ends = edges[0::2], edges[1::2]
    hashes = hash_spans(data, starts, ends, _FOLDED if fold_case else _CODES)
    return Words(np.searchsorted(starts, at), hashes, starts, ends, data)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` neighbouring words, by doubling; windows across texts are the caller's to drop."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, done, power, width = np.zeros(count, np.uint64), 0, hashes, 1
    while width <= n:
        if n & width:
            total = total * np.uint64(pow(int(BASE), width, 1 << 64)) + power[done:done + count]
            done += width
        if width * 2 <= n:
            power = power[:len(power) - width] * np.uint64(pow(int(BASE), width, 1 << 64)) + power[width:]
        width *= 2
    return mix(total)


def window_starts(first: np.ndarray, n: int) -> np.ndarray:
    """Positions in the word table where a window of ``n`` words lies within one text."""
    length = np.diff(first)
    counts = np.maximum(length - n + 1, 0)
    begin = np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    return begin + np.arange(counts.sum())
