"""Counting quotient filters for keys of several 64-bit words, without loss.

A key is permuted invertibly. The leading bits of the result, the quotient, are not stored: how many entries each quotient
has tells them. The remainder keeps all other bits, so that an entry is the whole key and its count is exact. Entries are
sorted, so filters merge like sorted lists.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from eventide.llm.wordhash import mix, unmix

PER_QUOTIENT = 4  # entries, about


def permute(words: list[np.ndarray]) -> list[np.ndarray]:
    """Keys, given as one array for each of their words, with the first word spread by all others."""
    first = mix(words[0])
    for other in words[1:]:
        first = mix(first ^ other)
    return [first, *words[1:]]


def restore(permuted: list[np.ndarray]) -> list[np.ndarray]:
    """The keys that ``permute`` was given."""
    first = unmix(permuted[0])
    for other in permuted[:0:-1]:
        first = unmix(first ^ other)
    return [first, *permuted[1:]]


def sum_counts(permuted: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Sorted distinct keys and the sum of each one's counts."""
    order = np.argsort(permuted[0], kind="stable")
    keys = [x[order] for x in permuted]
    same_first = keys[0][1:] == keys[0][:-1]
    if any((same_first & (x[1:] != x[:-1])).any() for x in keys[1:]):  # different keys agree in all 64 leading bits
        order = np.lexsort(permuted[::-1])
        keys = [x[order] for x in permuted]
    new = np.zeros(len(order), bool)
    new[:1] = True
    for x in keys:
        new[1:] |= x[1:] != x[:-1]
    at = np.flatnonzero(new)
    return [x[at] for x in keys], np.add.reduceat(counts[order], at) if len(at) else counts[:0]


class CountingFilter(NamedTuple):
    """Part ``part`` of the ``2 ** part_bits`` equal parts of a filter."""

    part: int
    part_bits: int
    runs: np.ndarray  # entries of each quotient
    remainders: np.ndarray  # a row of bytes for each entry
    counters: np.ndarray  # counts below 255 in a byte; 255 stands for the next of ``large``
    large: np.ndarray


def build_filters(permuted: list[np.ndarray], counts: np.ndarray, part_bits: int) -> list[CountingFilter]:
    """Filters of sorted distinct permuted keys, one for each part of the key range that has any."""
    first = permuted[0]
    parts = (first >> np.uint64(64 - part_bits)).astype(np.int64) if part_bits else np.zeros(len(first), np.int64)
    edges = np.append(np.flatnonzero(np.diff(parts, prepend=-1)), len(parts))
    found = []
    for low, high in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        own = [x[low:high] for x in permuted]
        bits = max(1, ((high - low) // PER_QUOTIENT).bit_length())
        quotients = (own[0] << np.uint64(part_bits)) >> np.uint64(64 - bits)
        rest = (64 - part_bits - bits + 7) // 8
        remainders = np.concatenate([own[0].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :rest],
                                     *(x.astype("<u8").view(np.uint8).reshape(-1, 8) for x in own[1:])], axis=1)
        n = counts[low:high]
        found.append(CountingFilter(int(parts[low]), part_bits, np.bincount(quotients.astype(np.int64), minlength=1 << bits).astype("<u4"),
                                    remainders, np.minimum(n, 255).astype(np.uint8), n[n >= 255].astype("<i8")))
    return found


def read_filter(stored: CountingFilter) -> tuple[list[np.ndarray], np.ndarray]:
    """The permuted keys of a filter and their counts."""
    bits, entries = len(stored.runs).bit_length() - 1, len(stored.counters)
    used = stored.part_bits + bits
    rest = (64 - used + 7) // 8
    low = np.zeros((entries, 8), np.uint8)
    low[:, :rest] = stored.remainders[:, :rest]
    below = np.uint64((1 << (64 - used)) - 1)
    quotients = np.repeat(np.arange(1 << bits, dtype=np.uint64), stored.runs) | np.uint64(stored.part << bits)
    first = (quotients << np.uint64(64 - used)) | (low.view("<u8").ravel() & below)
    others = np.ascontiguousarray(stored.remainders[:, rest:]).view("<u8")
    counts = stored.counters.astype(np.int64)
    counts[stored.counters == 255] = stored.large
    return [first, *(others[:, i] for i in range(others.shape[1]))], counts


def merge_filters(stored: list[CountingFilter]) -> tuple[list[np.ndarray], np.ndarray]:
    """Permuted keys and total counts of several filters of one part."""
    read = [read_filter(x) for x in stored]
    return sum_counts([np.concatenate(x) for x in zip(*(keys for keys, _ in read), strict=True)], np.concatenate([n for _, n in read]))
