"""Pack documents into fixed-length training sequences by Karmarkar-Karp multiway differencing.

A document's ids are cut into pieces. Whole sequences' worth goes out as it is; what remains is shared among a number
of windows. Differencing starts from one partial partition per piece and always merges the two with the widest spread,
largest sum against smallest, so that imbalances cancel and all windows end up nearly equal. A small excess over the
capacity is cut off and moved; if a window still exceeds the capacity, the pieces are shared among more windows.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.shipping import ship_package
from eventide.llm.textmap import slices
from eventide.llm.tokenids import TokenCoder, append_id

CAPACITY = 2048
GROUP = 1024  # pieces that share windows; more pieces leave less padding and take longer to merge


def balance(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Assign each size to one of ``windows`` windows so that the windows' sums are nearly equal."""
    n = len(sizes)
    parents: list[tuple[np.ndarray, np.ndarray, int]] = []  # nodes merged into the nodes numbered from an int on
    count = n
    # Partial partitions: sums in descending order and their nodes; windows without a piece are left out.
    heap = [(-int(s), i, np.array([s]), np.array([i])) for i, s in enumerate(sizes.tolist())]
    heapq.heapify(heap)
    tie = n
    while len(heap) > 1:
        _, _, sums, nodes = heapq.heappop(heap)
        _, _, other, other_nodes = heapq.heappop(heap)
        both = max(0, len(sums) + len(other) - windows)
        a, b = len(sums) - both, len(other) - both
        if both:  # the smallest sums of one meet the largest of the other's smallest, reversed
            met = np.arange(count, count + both)
            parents.append((nodes[a:], other_nodes[b:][::-1], count))
            count += both
            joined = [sums[:a], other[:b], sums[a:] + other[b:][::-1]]
            joined_nodes = [nodes[:a], other_nodes[:b], met]
        else:
            joined, joined_nodes = [sums, other], [nodes, other_nodes]
        sums, nodes = np.concatenate(joined), np.concatenate(joined_nodes)
        order = np.argsort(-sums, kind="stable")
        sums, nodes = sums[order], nodes[order]
        spread = sums[0] - (sums[-1] if len(sums) == windows else 0)
        heapq.heappush(heap, (-int(spread), tie, sums, nodes))
        tie += 1
    window = np.zeros(count, np.int64)
    if heap:
        window[heap[0][3]] = np.arange(len(heap[0][3]))
    for left, right, first in reversed(parents):
        window[left] = window[right] = window[first:first + len(left)]
    return window[:n]


def fill_windows(sizes: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Share pieces among as few nearly equal windows as possible, none over the capacity.

    What a window holds beyond the capacity is cut from the end of its longest piece and moved to windows with room;
    where one cut is not enough, the pieces are shared among more windows. Returns pieces as (index in ``sizes``,
    start in that piece, length, window).
    """
    count = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = balance(sizes, count)
        sums = np.bincount(window, sizes, count).astype(np.int64)
        order = np.lexsort((sizes, window))
        longest = order[np.flatnonzero(np.diff(window[order], append=-1))]  # of each window that has a piece
        excess = np.maximum(sums[window[longest]] - capacity, 0)
        if (excess < sizes[longest]).all():
            break
        count += 1
    cut, excess = longest[excess > 0], excess[excess > 0]
    room = np.maximum(capacity - sums, 0)
    cut_ends, room_ends = np.cumsum(excess), np.cumsum(room)
    # Lay the cut-off ends side by side over the free room; they are cut again where a window is full.
    ends = np.union1d(cut_ends, room_ends[room_ends < excess.sum()])
    ends = ends[ends > 0]
    begins = np.append(0, ends[:-1])[:len(ends)]
    source, target = np.searchsorted(cut_ends, begins, side="right"), np.searchsorted(room_ends, begins, side="right")
    left = sizes.copy()
    left[cut] -= excess
    start = left[cut][source] + begins - (cut_ends - excess)[source]
    return (np.append(np.arange(len(sizes)), cut[source]), np.append(np.zeros(len(sizes), np.int64), start),
            np.append(left, ends - begins), np.append(window, target))


def cut_documents(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents of the given lengths into pieces (document, start, length, window)."""
    full, rest = lengths // capacity, lengths % capacity
    document = np.repeat(np.arange(len(lengths)), full)
    start = (np.arange(len(document)) - np.repeat(np.cumsum(full) - full, full)) * capacity
    found = [(document, start, np.full(len(document), capacity), np.arange(len(document)))]
    used, partly = len(document), np.flatnonzero(rest)
    for at in range(0, len(partly), GROUP):
        own = partly[at:at + GROUP]
        piece, begin, size, window = fill_windows(rest[own], capacity)
        found.append((own[piece], full[own[piece]] * capacity + begin, size, window + used))
        used += int(window.max()) + 1
    document, start, size, window = (np.concatenate(x) for x in zip(*found, strict=True))
    return document, start, size, window


def pack_documents(documents: DataFrame, *, text: str = "text", doc_id: str = "doc_id", capacity: int = CAPACITY,
                   end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """Sequences of at most ``capacity`` token ids that hold every id of every document once.

    One row per piece: ``doc_id``, ``start`` and ``length`` in the document's ids (its text's ids and ``end_id``),
    ``ids_crc32``, ``doc_tokens``, and the piece's place: ``sequence_id`` and ``offset``. Null counts as empty text,
    which is packed as its closing id. Sequences are shared by documents of one slice of an input partition, so nothing
    is shuffled and a lost task is repeated alone. No rows give no rows.
    """
    ship_package(documents.sparkSession)
    coder = TokenCoder(documents.sparkSession, tokenizer)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        for part in slices(batches):
            ids, first = append_id(*coder.encode(part["text"]), end_id)
            document, start, size, window = cut_documents(np.diff(first), capacity)
            order = np.lexsort((start, document, window))
            document, start, size, window = document[order], start[order], size[order], window[order]
            begin = (first[document] + start).tolist()
            raw = memoryview(ids.astype("<u4"))
            sums = [zlib.crc32(raw[a:a + n]) for a, n in zip(begin, size.tolist(), strict=True)]
            before = np.cumsum(size) - size
            opens = np.diff(window, prepend=-1) > 0
            offset = before - before[opens][np.cumsum(opens) - 1]
            yield pa.RecordBatch.from_arrays([
                part["doc_id"].take(pa.array(document)), pa.array(start), pa.array(size), pa.array(sums, pa.int64()),
                pa.array(np.diff(first)[document]), pa.array(window + sequence), pa.array(offset)], names=names)
            sequence += int(window[-1]) + 1

    rows = documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"),
                            F.col(f"`{text}`").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                "sequence_id long, offset long")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 token ids."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
