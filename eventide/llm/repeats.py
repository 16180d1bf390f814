"""Remove passages that repeat earlier text, found through fixed-block anchors.

Every document is indexed by its non-overlapping blocks of ``BLOCK`` words and probed with its rolling windows of as many
words. A passage of at least twice that length that stands in two places holds a whole block of one, which a window of the
other hits. Around the hits, windows of the full length are compared exactly, so that they cover maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.shipping import ship_package
from eventide.llm.storage import stored
from eventide.llm.textmap import list_array, map_texts, slices
from eventide.llm.wordhash import ngrams, split_words, text_bytes, window_starts

PART_BYTES = 2 << 20  # text whose windows are sent together
FRAGMENT_BYTES = 12 << 20  # text for each fragment of the hash range, which one task compares
MOST_SENT = 4_000_000  # ranges that are sent to every executor; more are joined by a shuffle


def _send(fragments: int, block: int):
    """Per fragment of the hash range and part of the texts: 32-bit prints of all windows, and where they stand."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=PART_BYTES):
            words = split_words(part["text"])
            at = window_starts(words.first, block)
            grams = ngrams(words.hashes, block)[at]
            text = np.repeat(np.arange(len(part)), np.maximum(np.diff(words.first) - block + 1, 0))
            place = (at - words.first[text]).astype(np.uint32)
            fragment = ((grams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(fragment, kind="stable")
            edges = np.searchsorted(fragment[order], np.arange(fragments + 1))
            keys, prints = part["key"].to_numpy(), grams.astype(np.uint32)
            for k in np.flatnonzero(np.diff(edges)):
                own = order[edges[k]:edges[k + 1]]
                texts, counts = np.unique(text[own], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k], pa.int32()), pa.array([keys[texts].tobytes()]), pa.array([counts.astype(np.uint32).tobytes()]),
                     pa.array([prints[own].tobytes()]), pa.array([place[own].tobytes()])],
                    names=["fragment", "keys", "counts", "prints", "places"])
    return run


def _hits(block: int):
    """Windows of one fragment that stand in several places, one of which is a block."""
    def run(table: pa.Table) -> pa.Table:
        keys, counts, prints, places = (
            np.frombuffer(b"".join(table[c].to_pylist()), kind)
            for c, kind in (("keys", np.int64), ("counts", np.uint32), ("prints", np.uint32), ("places", np.uint32)))
        order = np.argsort(prints, kind="stable")
        first = np.flatnonzero(np.diff(prints[order], prepend=prints[order[:1]] + np.uint32(1)))
        blocks = np.add.reduceat((places[order] % block == 0).astype(np.int64), first)
        sizes = np.diff(np.append(first, len(order)))
        hit = np.zeros(len(order), bool)
        hit[order] = np.repeat((sizes > 1) & (blocks > 0), sizes)
        owner = np.repeat(np.arange(len(keys)), counts)[hit]
        per_key = np.bincount(owner, minlength=len(keys))
        some = per_key > 0
        return pa.table({"key": pa.array(keys[some]), "places": list_array(per_key[some], pa.array(places[hit].astype(np.int32)))})
    return run


def _ranges(found: DataFrame, places: Column, before: int, after: int) -> DataFrame:
    """Per key, the merged ranges from ``before`` words before each place to ``after`` words after it."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch["places"].flatten().to_numpy()
            row = np.repeat(np.arange(len(batch)), batch["places"].value_lengths().to_numpy())
            new = np.ones(len(place) + 1, bool)
            new[1:-1] = (row[1:] != row[:-1]) | (place[1:] - before > place[:-1] + after)
            sizes = np.bincount(row[new[:-1]], minlength=len(batch))
            ends = [list_array(sizes, pa.array(x.astype(np.int32))) for x in
                    (np.maximum(place[new[:-1]] - before, 0), place[new[1:]] + after)]
            yield pa.RecordBatch.from_arrays([batch["key"], *ends], names=["key", "starts", "ends"])

    sorted_places = found.groupBy("key").agg(F.sort_array(places).alias("places"))
    ranges = stored(sorted_places.mapInArrow(merge, "key long, starts array<int>, ends array<int>"), "ranges")
    total = ranges.agg(F.sum(F.size("starts") + 1)).first()[0] or 0
    return F.broadcast(ranges) if total <= MOST_SENT else ranges


def _inside(part: pa.RecordBatch, first: np.ndarray) -> np.ndarray:
    """Which words of a batch lie in the ranges of their text."""
    counts = part["starts"].fill_null([]).value_lengths().to_numpy()
    text = np.repeat(np.arange(len(part)), counts)
    edges = np.zeros(first[-1] + 1, np.int64)
    for name, sign in (("starts", 1), ("ends", -1)):
        place = part[name].fill_null([]).flatten().to_numpy().astype(np.int64)
        np.add.at(edges, np.minimum(first[text] + place, first[text + 1]), sign)
    return np.cumsum(edges[:-1]) > 0


def _windows(window: int):
    """The windows that start inside the ranges of their text, by hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part["text"])
            at = window_starts(words.first, window)
            at = at[_inside(part, words.first)[at]]
            text = np.searchsorted(words.first, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(ngrams(words.hashes, window)[at].view(np.int64)), part["doc_id"].take(pa.array(text)),
                 part["key"].take(pa.array(text)), pa.array((at - words.first[text]).astype(np.int32))],
                names=["gram", "doc_id", "key", "place"])
    return run


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of windows sorted by hash and position, all but the first of each hash."""
    head = None  # the first window of the last hash; rows that repeat a document repeat it
    for batch in batches:
        if not len(batch):
            continue
        gram, key, place = (batch[c].to_numpy() for c in ("gram", "key", "place"))
        opens = np.append(head is None or gram[0] != head[0], gram[1:] != gram[:-1])
        at = np.maximum.accumulate(np.where(opens, np.arange(len(gram)), -1))
        head_key = np.where(at < 0, head[1] if head else 0, key[at])
        head_place = np.where(at < 0, head[2] if head else 0, place[at])
        head = gram[-1], head_key[-1], head_place[-1]
        yield batch.select(["key", "place"]).filter(pa.array((key != head_key) | (place != head_place)))


def _cut_repeats(part: pa.RecordBatch) -> list[pa.Array]:
    """Word counts, removed words and the texts without them.

    A removed run takes the white space on one side with it, so that its neighbours stay apart; the side with more line
    breaks stays. All other white space is left as it is.
    """
    words = split_words(part["text"])
    data, at = text_bytes(part["text"])
    gone = _inside(part, words.first)
    removed = np.diff(np.append(0, np.cumsum(gone))[words.first])
    counts = [pa.array(np.diff(words.first)), pa.array(removed)]
    if not removed.any():
        return [*counts, part["text"]]
    heads = np.zeros(len(gone) + 1, bool)  # first words of texts
    heads[words.first] = True
    padded = np.concatenate([[False], gone, [False]])
    first = np.flatnonzero(gone & (heads[:-1] | ~padded[:-2]))
    last = np.flatnonzero(gone & (heads[1:] | ~padded[2:]))
    text = np.searchsorted(words.first, first, side="right") - 1
    opens, closes = heads[first], heads[last + 1]
    low = np.where(opens, at[text], words.ends[first - 1])
    high = np.where(closes, at[text + 1], np.append(words.starts, 0)[last + 1])
    breaks = np.flatnonzero(data == ord("\n"))
    before, begin, end, after = (np.searchsorted(breaks, x) for x in (low, words.starts[first], words.ends[last], high))
    keep_after = ~opens & (closes | (after - end > begin - before))
    low = np.where(keep_after | (opens & closes), low, words.starts[first])
    high = np.where(keep_after, words.ends[last], high)
    edges = np.zeros(len(data) + 1, np.int8)
    edges[low] += 1
    edges[high] -= 1
    kept = data[np.cumsum(edges[:-1], dtype=np.int8) == 0]
    lost = np.zeros(len(part), np.int64)
    np.add.at(lost, text, high - low)
    offsets = (at - np.append(0, np.cumsum(lost))).astype(np.int32)
    texts = pa.StringArray.from_buffers(len(part), pa.py_buffer(offsets), pa.py_buffer(kept))
    return [*counts, pc.if_else(part["text"].is_valid(), texts, None)]


def remove_repeats(documents: DataFrame, *, text: str = "text", doc_id: str = "doc_id", window: int = 20,
                   keep: list[str] | None = None) -> DataFrame:
    """Take out every word that lies in a run of ``window`` words which also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same document. Words are runs without white space,
    compared as they are. ``text`` keeps the white space between the remaining words, and texts without repeats stay as they
    are; ``n_words`` and ``n_removed`` are added to the columns ``keep`` (by default all). A null id comes before
    all others; different texts under one id come in the order of their hashes, and rows that repeat both id and text count
    as one document and are treated alike. An empty table gives no rows.
    """
    spark = documents.sparkSession
    ship_package(spark)
    block = window // 2
    columns = [c for c in (documents.columns if keep is None else keep) if c not in (text, "n_words", "n_removed")]
    identity = F.col(f"`{doc_id}`").cast("long")
    words = F.col(f"`{text}`").cast("string")
    rows = documents.select(F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in columns)).alias("row"),
                            identity.alias("doc_id"), words.alias("text"), F.xxhash64(identity, words).alias("key"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sent = rows.select("text", "key").mapInArrow(
        _send(max(16, size // FRAGMENT_BYTES), block), "fragment int, keys binary, counts binary, prints binary, places binary")
    hits = sent.groupBy("fragment").applyInArrow(_hits(block), "key long, places array<int>")
    near = rows.select("doc_id", "key", "text").join(_ranges(hits, F.flatten(F.collect_list("places")), window - block, 1), "key")
    windows = near.mapInArrow(_windows(window), "gram long, doc_id long, key long, place int")
    once = windows.repartition("gram").sortWithinPartitions("gram", "doc_id", "key", "place")
    later = once.mapInArrow(_later, "key long, place int")
    marked = rows.join(_ranges(later, F.collect_list("place"), 0, window), "key", "left")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part["row"], *_cut_repeats(part)], names=["row", "n_words", "n_removed", "text"])

    out = marked.select("row", "text", "starts", "ends").limit(0).select(
        "row", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), "text").schema
    done = marked.select("row", "text", "starts", "ends").mapInArrow(rewrite, out)
    return done.select(*(F.col("row").getField(c).alias(c) for c in columns), "n_words", "n_removed", F.col("text").alias(text))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many repeat earlier text, and the SHA-256 of the remaining words, joined by one space."""
    kept = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"), keep=["doc_id"])
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"\s+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
