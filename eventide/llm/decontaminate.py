"""Find benchmark passages in documents with a prefix-filtered join.

Every benchmark item is cut into windows of ``window`` neighbouring words (a shorter item is one window). A document
that holds a window also holds each of its words, so the rarest word of a window over the whole corpus is a
sufficient prefix: documents are probed for these prefix words only. The word's position in the window fixes where
the window would have to start, the text's bounds are checked, and what remains is compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.shipping import ship_package
from eventide.llm.textmap import list_array, map_texts, slices
from eventide.llm.wordhash import ALPHANUMERIC, split_words

FILTER_BITS = 22


class _Vocabulary:
    """A sorted set of word hashes behind a small bitmap that turns most words away."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self.bitmap = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.bitmap[hashes >> np.uint64(64 - FILTER_BITS)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words that are in the set, and their places in it."""
        at = np.flatnonzero(self.bitmap[words >> np.uint64(64 - FILTER_BITS)])
        place = np.minimum(np.searchsorted(self.hashes, words[at]), len(self.hashes) - 1)
        same = self.hashes[place] == words[at]
        return at[same], place[same]


class PassageIndex:
    """Windows of one block of benchmark items, grouped by their prefix word."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.items = np.array([i for i, _ in items], dtype=object)
        words = split_words(pa.array([t for _, t in items], pa.string()), ALPHANUMERIC, fold_case=True)
        rows, lengths, owners = [], [], []
        for i in range(len(items)):
            own = words.hashes[words.first[i]:words.first[i + 1]]
            size = min(window, len(own))
            if size:
                cut = np.zeros((len(own) - size + 1, window), np.uint64)
                cut[:, :size] = np.lib.stride_tricks.sliding_window_view(own, size)
                rows.append(cut)
                lengths.append(np.full(len(cut), size))
                owners.append(np.full(len(cut), i))
        windows = np.concatenate(rows) if rows else np.zeros((0, window), np.uint64)
        lengths = np.concatenate(lengths) if rows else np.zeros(0, np.int64)
        owners = np.concatenate(owners) if rows else np.zeros(0, np.int64)
        self.windows, first, same = np.unique(windows, axis=0, return_index=True, return_inverse=True)
        self.lengths = lengths[first]
        order = np.argsort(same.ravel(), kind="stable")
        self.owners = owners[order]
        self.owner_counts = np.bincount(same.ravel(), minlength=len(first))
        self.owner_starts = np.cumsum(self.owner_counts) - self.owner_counts
        inside = np.arange(window) < self.lengths[:, None]
        self.vocabulary = _Vocabulary(np.unique(self.windows[inside]))

    def order_by_rarity(self, counts: np.ndarray) -> None:
        """Choose each window's rarest word, by its count in the corpus, as its prefix."""
        inside = np.arange(self.windows.shape[1]) < self.lengths[:, None]
        place = np.minimum(np.searchsorted(self.vocabulary.hashes, self.windows), len(counts) - 1)
        self.offsets = np.where(inside, counts[place], np.iinfo(np.int64).max).argmin(axis=1)
        prefix = self.windows[np.arange(len(self.windows)), self.offsets]
        self.order = np.argsort(prefix, kind="stable")
        words, self.prefix_counts = np.unique(prefix, return_counts=True)
        self.prefix_starts = np.cumsum(self.prefix_counts) - self.prefix_counts
        self.prefixes = _Vocabulary(words)

    def search(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Word counts, and per text the item passages found, as word ranges."""
        words = split_words(texts, ALPHANUMERIC, fold_case=True)
        at, place = self.prefixes.find(words.hashes)
        counts = self.prefix_counts[place]
        at = np.repeat(at, counts)
        inner = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
        window = self.order[np.repeat(self.prefix_starts[place], counts) + inner]
        begin = at - self.offsets[window]
        text = np.searchsorted(words.first, at, side="right") - 1
        fits = (begin >= words.first[text]) & (begin + self.lengths[window] <= words.first[text + 1])
        begin, text, window = begin[fits], text[fits], window[fits]
        for k in range(self.windows.shape[1]):
            same = self.lengths[window] <= k
            same |= words.hashes[np.minimum(begin + k, len(words.hashes) - 1)] == self.windows[window, k]
            begin, text, window = begin[same], text[same], window[same]
        owned = self.owner_counts[window]
        inner = np.arange(owned.sum()) - np.repeat(np.cumsum(owned) - owned, owned)
        item = self.owners[np.repeat(self.owner_starts[window], owned) + inner]
        begin, text = np.repeat(begin, owned), np.repeat(text, owned)
        end = begin + np.repeat(self.lengths[window], owned)
        order = np.lexsort((begin, item, text))
        begin, end, text, item = begin[order], end[order], text[order], item[order]
        new = np.ones(len(begin), dtype=bool)  # neighbouring windows of one item make one passage
        new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (begin[1:] > end[:-1])
        last = np.flatnonzero(np.append(new[1:], True)) if len(new) else np.zeros(0, np.int64)
        base = words.first[text[new]]
        found = pa.StructArray.from_arrays(
            [pa.array(self.items[item[new]], pa.string()), pa.array(begin[new] - base, pa.int64()),
             pa.array(end[last] - base, pa.int64())], names=["item_id", "first", "last"])
        per_text = np.bincount(text[new], minlength=len(texts))
        return pa.array(np.diff(words.first), pa.int64()), list_array(per_text, found)


def _blocks(benchmark: DataFrame, item_id: str, text: str, limit: int) -> Iterator[list[tuple[str, str]]]:
    """Items in blocks of at most ``limit`` bytes of text (or one longer item), read one after the other."""
    block, size = [], 0
    rows = benchmark.select(F.col(f"`{item_id}`").cast("string"), F.col(f"`{text}`").cast("string"))
    for item, words in rows.where(F.col(rows.columns[0]).isNotNull() & F.col(rows.columns[1]).isNotNull()) \
            .toDF("item", "words").toLocalIterator():
        if block and size + len(words) > limit:
            yield block
            block, size = [], 0
        block.append((item, words))
        size += len(words)
    if block:
        yield block


def _count_words(documents: DataFrame, text: str, vocabulary: _Vocabulary, spark: SparkSession) -> np.ndarray:
    """How often each word of the vocabulary occurs in all documents."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary)

    def count(batches):
        known = shared.value
        total = np.zeros(len(known.hashes), np.int64)
        for part in slices(batches):
            words = split_words(part["text"], ALPHANUMERIC, fold_case=True)
            total += np.bincount(known.find(words.hashes)[1], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen])], names=["word", "n"])

    rows = documents.select(F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(count, "word long, n long")
    out = np.zeros(len(vocabulary.hashes), np.int64)
    for word, n in rows.groupBy("word").agg(F.sum("n")).collect():  # at most one row per benchmark word
        out[word] = n
    return out


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, *, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = 10, keep: list[str] | None = None,
                       block_bytes: int = 8 << 20) -> DataFrame:
    """Benchmark passages of at least ``window`` words (or whole shorter items) in each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared without case for A-Z. Adds ``n_words``
    (long) and ``passages``, an array of (item_id string, first, last): words ``first`` to ``last - 1`` of the
    document repeat that item. Documents with null or empty text have no words and no passages; items with a null id
    or text are ignored; an item id given twice counts with all its texts. The benchmark is searched in blocks of
    ``block_bytes`` of text, so that what executors hold does not grow with it; each block is one more pass.
    """
    spark = documents.sparkSession
    found, out, columns = [], documents, documents.columns if keep is None else keep
    for n, block in enumerate(_blocks(benchmark, item_id, item_text, block_bytes)):
        index = PassageIndex(block, window)
        if not len(index.windows):
            continue
        index.order_by_rarity(_count_words(documents, text, index.vocabulary, spark))
        shared = spark.sparkContext.broadcast(index)
        carried = [*dict.fromkeys([*columns, text]), *found] if n else columns
        out = map_texts(out, text, lambda texts, shared=shared: shared.value.search(texts),
                        f"n_words long, passages_{n} array<struct<item_id:string,first:long,last:long>>", carried)
        found.append(f"passages_{n}")
    if not found:
        nothing = map_texts(out, text, _only_count, "n_words long", columns)
        return nothing.withColumn("passages", F.array().cast("array<struct<item_id:string,first:long,last:long>>"))
    kept = [c for c in columns if c not in ("n_words", "passages")]
    return out.select(*kept, "n_words", F.flatten(F.array(*found)).alias("passages"))


def _only_count(texts: pa.Array) -> tuple[pa.Array]:
    return (pa.array(np.diff(split_words(texts, ALPHANUMERIC).first), pa.int64()),)


def covered_words(passages: Column) -> Column:
    """Number of words that lie in at least one passage."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("end"))
    ranges = F.array_sort(F.transform(passages, lambda p: F.struct(p["first"], p["last"])))
    return F.aggregate(ranges, start, lambda a, p: F.struct(
        (a["total"] + F.greatest(F.lit(0).cast("long"), p["last"] - F.greatest(p["first"], a["end"]))).alias("total"),
        F.greatest(a["end"], p["last"]).alias("end")), lambda a: a["total"])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items they come from."""
    found = benchmark_passages(spark.read.parquet(f"{folder}/documents.parquet"),
                               spark.read.parquet(f"{folder}/benchmark.parquet"), keep=["doc_id"])
    items = F.array_sort(F.array_distinct(F.col("passages.item_id")))
    hit = covered_words(F.col("passages"))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
