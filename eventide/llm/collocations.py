"""Phrases whose words occur together more often than apart, counted exactly in counting quotient filters.

Each slice of texts counts its phrases in a filter of its own; filters of one part of the key range meet and are merged.
A phrase cannot be more frequent than the words and shorter phrases in it, so only phrases of frequent ones are counted.
What is frequent is sent to the tasks as a bitmap of fixed size: where two keys share a bit, a phrase too many is counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.quotientfilter import CountingFilter, build_filters, merge_filters, permute, restore, sum_counts
from eventide.llm.shipping import ship_package
from eventide.llm.storage import stored
from eventide.llm.textmap import slices
from eventide.llm.wordhash import byte_class, mix, spans_text, split_words

SLICE_BYTES = 8 << 20  # text counted in one filter
PART_WORDS = 4_000_000  # words of text for each part of the key range, which one task merges
SIEVE_BITS = 26  # the bitmap of frequent keys has 2 ** 26 bits, 8 MB
BLOCK_BITS = 18  # of which a task fills 2 ** 18 at a time
GROUPS = 32  # that each language's phrases are ranked in before they meet

BREAK = byte_class((0x0A, 0x0D), *((ord(c), ord(c)) for c in ".,;:!?"))
WORD = ~(BREAK | byte_class((0x09, 0x09), (0x20, 0x20)))
FILTER = "part int, part_bits int, runs binary, remainders binary, counters binary, large binary"


class WordIdError(ValueError):
    """Two words have the same 64-bit id, so counts would be wrong; another ``seed`` gives other ids."""


def _words(part: pa.RecordBatch, seed: int):
    """Words of a slice, their ids, which differ by language, and whether each one follows another in its piece."""
    words = split_words(part["text"], WORD, fold_case=True)
    text = np.repeat(np.arange(len(part)), np.diff(words.first))
    language = mix(part["language_key"].to_numpy().view(np.uint64) + np.uint64(seed))
    breaks = np.append(0, np.cumsum(BREAK[words.data]))
    joined = np.zeros(len(text), bool)
    joined[1:] = (text[1:] == text[:-1]) & (breaks[words.starts[1:]] == breaks[words.ends[:-1]])
    return words, mix(words.hashes ^ language[text]), joined, text


def _count_words(seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SLICE_BYTES):
            words, ids, _, text = _words(part, seed)
            distinct, at, n = np.unique(ids, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [part["lang"].take(pa.array(text[at])), pa.array(distinct.view(np.int64)),
                 spans_text(words.data, words.starts[at], words.ends[at], fold_case=True), pa.array(n, pa.int64())],
                names=["lang", "id", "word", "n"])
    return run


def _sieve(keys: DataFrame) -> np.ndarray:
    """A bitmap with the bits of the keys in column ``key``, put together from blocks that tasks have filled."""
    def fill(table: pa.Table) -> pa.Table:
        place = table["key"].to_numpy().view(np.uint64) & np.uint64((1 << SIEVE_BITS) - 1)
        bits = np.zeros(1 << BLOCK_BITS, np.uint8)
        bits[(place & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)] = 1
        return pa.table({"block": pa.array([int(place[0]) >> BLOCK_BITS], pa.int32()), "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    block = F.shiftright(F.col("key").bitwiseAND(F.lit((1 << SIEVE_BITS) - 1)), BLOCK_BITS)
    found = np.zeros((1 << SIEVE_BITS - BLOCK_BITS, 1 << BLOCK_BITS - 3), np.uint8)
    for row in keys.select("key", block.cast("int").alias("block")).groupBy("block").applyInArrow(fill, "block int, bits binary").toLocalIterator():
        found[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def _passes(sieve: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64((1 << SIEVE_BITS) - 1)
    return (sieve[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _count_phrases(rows: DataFrame, size: int, frequent: np.ndarray, least: int, part_bits: int, seed: int) -> DataFrame:
    """Phrases of ``size`` words that occur ``least`` times or more: columns w0, w1, ..., key and n.

    ``frequent`` is the bitmap of phrases that are one word shorter.
    """
    shared = rows.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SLICE_BYTES):
            _, ids, joined, _ = _words(part, seed)
            shorter = ids if size == 2 else permute([ids[:-1], ids[1:]])[0]
            passed = _passes(shared.value, shorter)
            at = np.flatnonzero(passed[:-1] & passed[1:] & np.all([joined[k:len(joined) - size + 1 + k] for k in range(1, size)], axis=0)) \
                if len(ids) >= size else np.zeros(0, np.int64)
            keys, n = sum_counts(permute([ids[at + k] for k in range(size)]), np.ones(len(at), np.int64))
            filters = build_filters(keys, n, part_bits)
            if filters:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f.part for f in filters], pa.int32()), pa.array([f.part_bits for f in filters], pa.int32()),
                     *(pa.array([getattr(f, c).tobytes() for f in filters], pa.binary()) for c in CountingFilter._fields[2:])],
                    names=CountingFilter._fields)

    def merge(table: pa.Table) -> pa.Table:
        def read(row: dict) -> CountingFilter:
            counters = np.frombuffer(row["counters"], np.uint8)
            return CountingFilter(row["part"], row["part_bits"], np.frombuffer(row["runs"], "<u4"),
                                  np.frombuffer(row["remainders"], np.uint8).reshape(len(counters), -1), counters,
                                  np.frombuffer(row["large"], "<i8"))
        keys, n = merge_filters([read(row) for row in table.to_pylist()])
        often = n >= least
        keys = [x[often] for x in keys]
        return pa.table([*(pa.array(x.view(np.int64)) for x in (*restore(keys), keys[0])), pa.array(n[often])], names=names)

    names = [*(f"w{k}" for k in range(size)), "key", "n"]
    return rows.mapInArrow(count, FILTER).groupBy("part").applyInArrow(merge, ", ".join(f"{c} long" for c in names))


def _score(both: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * both * both / (left * right)) without rounding, for counts below 10 ** 15."""
    both, left, right = (x.cast("decimal(15,0)") for x in (both, left, right))
    return F.call_function("div", both * both * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def _first(phrases: DataFrame, most: int, *order: Column) -> DataFrame:
    """Of each language the first ``most`` phrases, all that tie with the last one included."""
    for groups in (["lang", F.pmod(F.xxhash64("w0", "w1", "w2"), F.lit(GROUPS))], ["lang"]):
        place = F.rank().over(Window.partitionBy(*groups).orderBy(*order))
        phrases = phrases.withColumn("place", place).where(F.col("place") <= most).drop("place")
    return phrases


def collocations(documents: DataFrame, *, text: str = "text", lang: str = "lang", least: int = 10, most: int = 2000,
                 inside_percent: int = 50, seed: int = 0) -> DataFrame:
    """Each language's ``most`` firmest phrases of two and three words.

    Returns lang, rank, phrase, a (its occurrences), l and r (those of its two parts), n (words of that language) and score.

    A phrase lies between punctuation marks and line ends; A-Z count as a-z. It needs ``least`` occurrences. It is cut in
    two where that gives the lowest score, a million times ``a * a / (l * r)`` rounded down, or the first such place. A
    pair is left out if a frequent phrase of three words holds it in ``inside_percent`` hundredths of its occurrences or
    more. Equal scores are ranked by ``a``, then by the phrase's bytes. A null language is ``und``, a null text has no
    words, repeated rows count each time, and an empty table gives no rows. Other columns do not matter.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"),
                            F.col(f"`{text}`").cast("string").alias("text")).withColumn("language_key", F.xxhash64("lang"))
    counted = rows.mapInArrow(_count_words(seed), "lang string, id long, word string, n long")
    counted = stored(counted.groupBy("id", "lang", "word").agg(F.sum("n").alias("n")), "words")
    if counted.groupBy("id").count().where("count > 1").limit(1).count():
        raise WordIdError(f"seed {seed} gives two words one id")
    languages = counted.groupBy("lang").agg(F.sum("n").alias("words"))
    total = languages.agg(F.sum("words")).first()[0] or 0
    part_bits = (total // PART_WORDS).bit_length()

    words = counted.where(F.col("n") >= least)
    pairs = stored(_count_phrases(rows, 2, _sieve(words.select(F.col("id").alias("key"))), least, part_bits, seed), "pairs")
    triples = stored(_count_phrases(rows, 3, _sieve(pairs.select("key")), least, part_bits, seed), "triples")

    def word(k: int) -> DataFrame:
        return words.select(F.col("id").alias(f"w{k}"), F.col("n").alias(f"n{k}"), "lang")

    def pair(a: int, b: int) -> DataFrame:
        return pairs.select(F.col("w0").alias(f"w{a}"), F.col("w1").alias(f"w{b}"), F.col("n").alias(f"n{a}{b}"))

    inside = triples.select("w0", "w1", "n").union(triples.select("w1", "w2", "n")).groupBy("w0", "w1").agg(F.max("n").alias("longer"))
    two = pairs.join(inside, ["w0", "w1"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("n") * inside_percent))
    two = two.join(word(0), "w0").join(word(1).drop("lang"), "w1").select(
        "lang", "w0", "w1", F.lit(None).cast("long").alias("w2"), F.col("n").alias("a"), F.col("n0").alias("l"), F.col("n1").alias("r"),
        _score(F.col("n"), F.col("n0"), F.col("n1")).alias("score"))
    three = triples.join(word(0), "w0").join(word(2).drop("lang"), "w2").join(pair(0, 1), ["w0", "w1"]).join(pair(1, 2), ["w1", "w2"])
    cuts = F.array(*(F.struct(_score(F.col("n"), F.col(a), F.col(b)).alias("score"), F.lit(k).alias("k"), F.col(a).alias("l"),
                              F.col(b).alias("r")) for k, (a, b) in enumerate([("n0", "n12"), ("n01", "n2")])))
    three = three.withColumn("cut", F.array_min(cuts)).select(
        "lang", "w0", "w1", "w2", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")

    best = _first(two.union(three), most, F.desc("score"), F.desc("a"))
    for k in range(3):
        best = best.join(words.select(F.col("id").alias(f"w{k}"), F.col("word").alias(f"word{k}")), f"w{k}", "left")
    best = best.withColumn("phrase", F.concat_ws(" ", "word0", "word1", "word2")).join(languages, "lang")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return best.withColumn("rank", place.cast("long")).where(F.col("rank") <= most).select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The firmest phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
