"""Simple-8b: unsigned integers packed into 64-bit words, coded and decoded with NumPy.

The top 4 bits of a word are its selector: how many values follow, each with an equal share of the other 60 bits.
Values are coded in blocks of ``BLOCK``; each block begins with a new word, and the list of first words lets blocks be
decoded at once or alone. A value over 60 bits is an escape: the words hold 0, and its place and value are kept apart.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 512
# Values per word, by selector; each takes 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
_LIMITS = np.uint64(1) << np.arange(60, dtype=np.uint64)


class Packed(NamedTuple):
    count: int
    words: np.ndarray  # uint64
    blocks: np.ndarray  # int32, the first word of each block
    escapes: np.ndarray  # uint64, pairs of place and value


def _fits(bits: np.ndarray) -> np.ndarray:
    """For each value, the selector that packs the most of the values from there on."""
    widest, width = {1: bits}, 1
    while width * 2 <= COUNTS[0]:
        last = widest[width]
        longer = last.copy()
        np.maximum(last[:, :-width], last[:, width:], out=longer[:, :-width])
        width *= 2
        widest[width] = longer
    choice = np.full(bits.shape, len(COUNTS) - 1, np.int8)
    for selector in range(len(COUNTS) - 2, -1, -1):
        n = int(COUNTS[selector])
        part = 1 << (n.bit_length() - 1)
        most = widest[part].copy()
        if n > part:
            np.maximum(most[:, :part - n], widest[part][:, n - part:], out=most[:, :part - n])
        choice[most <= WIDTHS[selector]] = selector
    return choice


def pack(values: np.ndarray) -> Packed:
    """Code any unsigned integers."""
    count = len(values)
    blocks = -(-count // BLOCK)
    table = np.zeros((blocks, BLOCK + int(COUNTS[0])), np.uint64)  # zeros fill up the last word of a block
    whole = count // BLOCK
    table[:whole, :BLOCK] = values[:whole * BLOCK].reshape(whole, BLOCK)
    if blocks > whole:
        table[-1, :count - whole * BLOCK] = values[whole * BLOCK:]
    row, column = np.nonzero(table >> np.uint64(60))
    escapes = np.stack([(row * BLOCK + column).astype(np.uint64), table[row, column]], axis=1).ravel()
    table[row, column] = 0
    bits = np.searchsorted(_LIMITS, table.ravel(), side="right").astype(np.int8).reshape(table.shape)
    choice = _fits(bits)
    size = np.full(blocks, BLOCK)
    if blocks > whole:
        size[-1] = count - whole * BLOCK
    active, at = np.arange(blocks), np.zeros(blocks, np.int64)
    owners, places = [], []
    while len(active):  # one word of every unfinished block at a time
        owners.append(active)
        places.append(at)
        at = at + COUNTS[choice[active, at]]
        left = at < size[active]
        active, at = active[left], at[left]
    owner = np.concatenate(owners) if owners else np.zeros(0, np.int64)
    place = np.concatenate(places) if places else np.zeros(0, np.int64)
    order = np.lexsort((place, owner))
    owner, place = owner[order], place[order]
    selectors = choice[owner, place]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        for k in range(COUNTS[selector]):
            words[mine] |= table[owner[mine], place[mine] + k] << np.uint64(k * WIDTHS[selector])
    return Packed(count, words, np.searchsorted(owner, np.arange(blocks)).astype(np.int32), escapes)


def unpack(packed: Packed) -> np.ndarray:
    """The coded values, as uint64."""
    count, words, blocks, escapes = packed
    selectors = (words >> np.uint64(60)).astype(np.int64)
    sizes = COUNTS[selectors]
    before = np.cumsum(sizes) - sizes
    in_block = np.diff(np.append(blocks, len(words)))
    places = before + np.repeat(np.arange(len(blocks)) * BLOCK - before[blocks], in_block)
    limits = np.repeat(np.minimum((np.arange(len(blocks)) + 1) * BLOCK, count), in_block)
    out = np.zeros(count, np.uint64)
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for k in range(COUNTS[selector]):
            inside = mine[places[mine] + k < limits[mine]]
            out[places[inside] + k] = words[inside] >> np.uint64(k * WIDTHS[selector]) & mask
    out[escapes[0::2].astype(np.int64)] = escapes[1::2]
    return out
