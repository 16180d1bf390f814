"""Near duplicates: a Jaccard join of word n-gram sets over vertical fragments of the global n-gram order.

Similar sets share many n-grams near the beginning of both, in any global order. By hashes, this leaves out nearly all sets
that resemble no other, with a few bytes for each n-gram. For those that remain, the order is made anew: rare n-grams by
hash, then the common ones by rising frequency. An n-gram that two of their beginnings share makes them a candidate pair.
The order is cut into fragments; the overlap of a pair is counted in each fragment on its own and summed. Equal sets are one
record throughout, and records that are linked to a common neighbour are not compared with each other again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.shipping import ship_package
from eventide.llm.storage import discard, stored
from eventide.llm.textmap import list_array, map_texts, slices
from eventide.llm.wordhash import NOT_SPACE, mix, ngrams, split_words, window_starts

FRAGMENTS_LOG2 = 2  # the order is cut into 4 fragments
BITS = 2048  # of the bitmap that stands for a set in a first comparison
COMMON = 16  # an n-gram is common if more sets than this, of those that may resemble others, have it
MOST_COMMON = 4_000_000  # n-grams that are ordered by their frequency
CENTRES = 4  # records at each n-gram that all others are compared with first
LEADING = 32  # by the n-grams at so many first places
SPARE = 32  # sets' beginnings hold one n-gram more for every so many in the set, and must share as many more
FIRST_SPARE = 8  # the same when sets that resemble no other are left out
TOGETHER = 2_000_000  # n-grams of whole sets for each part of the hash range, which one task looks through
KEY = (1 << 48) - 1  # bits of a record's number that go with its n-grams
MOST_SENT = 1_000_000  # records whose keys are sent to every executor; more are joined by a shuffle


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word n-grams with repeats, and where each text's begin; a shorter text is one n-gram."""
    words = split_words(texts, NOT_SPACE, fold_case=True)
    lengths = np.diff(words.first)
    counts = np.where(lengths >= size, lengths - size + 1, lengths > 0)
    first = np.append(0, np.cumsum(counts))
    out = np.zeros(first[-1], np.uint64)
    long = np.repeat(lengths >= size, counts)
    out[long] = ngrams(words.hashes, size)[window_starts(words.first, size)]
    for n in range(1, size):
        own = np.flatnonzero(lengths == n)
        if len(own):
            out[first[own]] = ngrams(words.hashes, n)[words.first[own]]
    return out, first


class GramOrder:
    """The global order as numbers: a frequent n-gram gets one of the highest numbers, any other its hash."""

    def __init__(self, frequent: np.ndarray):
        """``frequent`` holds hashes by rising frequency."""
        numbers = np.arange(len(frequent), dtype=np.uint64) - np.uint64(len(frequent))
        order = np.argsort(frequent)
        self.hashes, self.numbers = frequent[order], numbers[order]

    def sets(self, texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Each text's distinct n-grams in global order, and where each text's begin."""
        grams, first = _shingles(texts, size)
        if len(self.hashes):
            place = np.minimum(np.searchsorted(self.hashes, grams), len(self.hashes) - 1)
            grams = np.where(self.hashes[place] == grams, self.numbers[place], grams)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            grams[a:b].sort()
        new = np.ones(len(grams), bool)
        new[1:] = grams[1:] != grams[:-1]
        new[first[:-1][first[:-1] < len(grams)]] = True
        return grams[new], np.append(0, np.cumsum(new))[first]


BY_HASH = GramOrder(np.zeros(0, np.uint64))


def _records(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A number for each text's set, equal for equal sets."""
    total = np.append(np.uint64(0), np.cumsum(mix(grams ^ np.uint64(0x5DEECE66D)), dtype=np.uint64))
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _beginnings(n: np.ndarray, percent: int, spare: int) -> np.ndarray:
    """How many of a set's ``n`` n-grams are its beginning."""
    return np.where(n > 0, n + (-n * percent // 100) + 1 + n // spare, 0)


def _least_shared(n: Column, percent: int, spare: int) -> Column:
    """N-grams of its beginning that a set of ``n`` shares with that of any similar set, which is at least ``percent`` hundredths as large."""
    return 1 + F.floor(F.ceil(n * percent / 100) / spare)


def _deal(texts: DataFrame, sizes: DataFrame, send: Callable[[pa.Array], tuple[np.ndarray, ...]],
          look: Callable[..., pa.RecordBatch], schema: str) -> DataFrame:
    """Deal n-grams by hash to tasks that see all equal ones together.

    ``send`` makes hashes and arrays that go with them from a slice of texts, ``look`` gets these arrays for one part of the
    hash range. They travel as bytes, so that an n-gram takes no more than its own. ``sizes`` has the size ``n`` of each set.
    """
    ship_package(texts.sparkSession)
    parts = max(16, (sizes.agg(F.sum("n")).first()[0] or 0) // TOGETHER)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, *values = send(batch["text"])
            part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            values = [x[order] for x in values]
            for k in np.flatnonzero(np.diff(edges)):
                data = [pa.array([x[edges[k]:edges[k + 1]].tobytes() for x in values], pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), list_array(np.array([len(values)]), data[0])],
                                                 names=["part", "values"])

    def gather(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([look(*(b"".join(x) for x in zip(*table["values"].to_pylist(), strict=True)))])

    return texts.select("text").mapInArrow(deal, "part int, values array<binary>").groupBy("part").applyInArrow(gather, schema)


def _first_of_each(record: np.ndarray) -> np.ndarray:
    new = np.zeros(len(record), bool)
    new[np.unique(record, return_index=True)[1]] = True
    return new


def _resembling(texts: DataFrame, found: DataFrame, size: int, percent: int) -> DataFrame:
    """The records whose beginnings, by hash, share enough n-grams with other records; no similar pair is lost."""
    def send(texts: pa.Array) -> tuple[np.ndarray, ...]:
        grams, first = BY_HASH.sets(texts, size)
        record = _records(grams, first)
        taken = np.where(_first_of_each(record), _beginnings(np.diff(first), percent, FIRST_SPARE), 0)
        at = np.repeat(first[:-1] - (np.cumsum(taken) - taken), taken) + np.arange(taken.sum())
        hashes = mix(grams[at])
        keys = np.repeat(record, taken)
        return hashes, hashes.astype(np.uint32), keys.astype(np.uint32), (keys >> 32).astype(np.uint16)

    def look(prints: bytes, low: bytes, high: bytes) -> pa.RecordBatch:
        prints = np.frombuffer(prints, np.uint32)
        keys = np.frombuffer(low, np.uint32) | np.frombuffer(high, np.uint16).astype(np.int64) << 32
        order = np.lexsort((keys, prints))
        prints, keys = prints[order], keys[order]
        new = np.append(True, (prints[1:] != prints[:-1]) | (keys[1:] != keys[:-1]))  # copies of a set come once
        prints, keys = prints[new], keys[new]
        same = prints[1:] == prints[:-1]
        keys, counts = np.unique(keys[np.append(False, same) | np.append(same, False)], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["key", "shared"])

    records = found.where("record is not null").select("record", "n").distinct().withColumn("key", F.col("record").bitwiseAND(F.lit(KEY)))
    shared = _deal(texts, records, send, look, "key long, shared long").groupBy("key").agg(F.sum("shared").alias("shared"))
    # In a very large set, two n-grams may have the same print and count as one.
    least = _least_shared(F.col("n"), percent, FIRST_SPARE) - F.floor(F.col("n") / 1024)
    return records.join(shared, "key").where(F.col("shared") >= least).select("record", "n")


def common_ngrams(texts: DataFrame, sizes: DataFrame, size: int) -> np.ndarray:
    """Hashes of the n-grams that more than ``COMMON`` texts have, by rising frequency.

    Only the ``MOST_COMMON`` most frequent are returned. An n-gram that is missed only makes the join slower.
    """
    def send(texts: pa.Array) -> tuple[np.ndarray, ...]:
        grams = BY_HASH.sets(texts, size)[0]
        return grams, grams

    def look(grams: bytes) -> pa.RecordBatch:
        grams, counts = np.unique(np.frombuffer(grams, np.int64), return_counts=True)
        often = counts > COMMON
        return pa.RecordBatch.from_arrays([pa.array(grams[often]), pa.array(counts[often])], names=["gram", "n"])

    found = _deal(texts, sizes, send, look, "gram long, n long").orderBy(F.desc("n"), "gram").limit(MOST_COMMON)
    found = found.toPandas().sort_values(["n", "gram"])
    return found["gram"].to_numpy(np.int64).view(np.uint64)


def _shared_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by n-gram and record, those whose n-gram several records have; repeated rows go."""
    last, met = None, False  # the row that waits for its successor, and whether its predecessor has the same n-gram
    for batch in batches:
        rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        gram, record = rows["gram"].to_numpy(), rows["record"].to_numpy()
        if not len(gram):
            continue
        new = np.ones(len(gram), bool)
        new[1:] = (gram[1:] != gram[:-1]) | (record[1:] != record[:-1])
        at = np.flatnonzero(new)
        same = gram[at][1:] == gram[at][:-1]
        shared = np.append(met, same) | np.append(same, False)
        yield from rows.take(pa.array(at[:-1][shared[:-1]])).to_batches()
        last, met = rows.slice(int(at[-1]), 1).combine_chunks().to_batches()[0], bool(shared[-1])
    if met:
        yield last


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the pairs (a, b), those that are similar enough: overlaps are counted by fragment and summed by pair.

    Bitmaps go first: two sets differ in at least as many n-grams as their bitmaps do in bits. Then the first fragment is
    counted, and only pairs that could still share enough in the others go on to these. Pairs are stored before whole sets
    meet them, so that Spark knows how few they are.
    """
    maps = {k: sets.select(F.col("record").alias(k), F.col("n").alias(f"n_{k}"), F.col("bits").alias(f"bits_{k}")) for k in "ab"}
    apart = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    total = F.col("n_a") + F.col("n_b")

    def grams(parts: DataFrame, pairs: DataFrame, side: str) -> DataFrame:
        """The sets of one side of the pairs, so that no other set moves."""
        own = pairs.select(F.col(side).alias("record")).distinct()
        return parts.join(F.broadcast(own) if few else own, "record", "left_semi").withColumnsRenamed(
            {"record": side, "grams": f"grams_{side}"})

    def enough(most: Column) -> Column:
        return most * (100 + percent) >= total * percent

    near = pairs.join(maps["b"], "b").join(maps["a"], "a").where(enough((total - apart) / 2)).select("a", "b", "n_a", "n_b")
    near = stored(near, "near")
    few = near.count() <= MOST_SENT
    first = sets.select("record", F.col("parts")[0].alias("grams"))
    counted = near.join(grams(first, near, "b"), "b").join(grams(first, near, "a"), "a").withColumn("both", _shared("grams_a", "grams_b"))
    others = F.least(*(F.col(f"n_{k}") - F.size(f"grams_{k}") for k in "ab"))
    able = stored(counted.where(enough(F.col("both") + others)).select(*near.columns, "both"), "able")

    rest = sets.select("record", F.posexplode("parts").alias("fragment", "grams")).where("fragment > 0")
    counted = able.select("a", "b").join(grams(rest, able, "b"), "b").join(grams(rest, able, "a"), ["a", "fragment"])
    counted = counted.select("a", "b", _shared("grams_a", "grams_b").alias("both")).union(able.select("a", "b", "both"))
    found = counted.groupBy("a", "b").agg(F.sum("both").alias("both")).join(able.drop("both"), ["a", "b"])
    return found.where(enough(F.col("both"))).select("a", "b")


def _shared(left: str, right: str) -> Column:
    return F.size(F.array_intersect(left, right)).cast("long")


def _sent(table: DataFrame) -> DataFrame:
    """A table that is stored or quick to make, to be sent to every executor unless it has too many rows."""
    return F.broadcast(table) if table.count() <= MOST_SENT else table


def _open(shared: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """The rows of n-grams that records of several components have, with their components.

    Components only grow, so rows that are left out here are not needed later either.
    """
    known = _sent(components.select(F.col("node").alias("record"), "component"))
    rows = shared.drop("component").join(known, "record", "left").withColumn("component", F.coalesce("component", "record"))
    groups = rows.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("n").alias("least"))
    met = rows.join(groups.where("low < high"), "gram")
    smallest = F.greatest("least", _smallest(F.col("n"), percent))  # set that a record could be similar to here
    return stored(met.where(_can_be_similar(F.col("n"), F.col("place"), smallest, percent)).select(rows.columns), "open")


def _smallest(n: Column, percent: int) -> Column:
    """The size of the smallest set that one of ``n`` n-grams can be similar to."""
    return F.ceil(n * percent / 100)


def _can_be_similar(n: Column, place: Column, other: Column, percent: int) -> Column:
    """Whether enough of a set's ``n`` n-grams follow from ``place`` on, if that is the first one shared with the other."""
    return n - place >= _overlap(n, other, percent)


def _overlap(n: Column, other: Column, percent: int) -> Column:
    """N-grams that similar sets of these sizes share at least."""
    return F.ceil((n + other) * percent / (100 + percent))


def _pairs(met: DataFrame, percent: int) -> DataFrame:
    """Of records a and b that met at an n-gram, the distinct pairs that can be similar."""
    a, b = ([F.col(f"n_{k}"), F.col(f"place_{k}")] for k in "ab")
    able = met.where(_can_be_similar(*a, b[0], percent) & _can_be_similar(*b, a[0], percent))
    return able.select(F.least("record_a", "record_b").alias("a"), F.greatest("record_a", "record_b").alias("b")).distinct()


def _side(rows: DataFrame, side: str) -> DataFrame:
    return rows.select("gram", *(F.col(c).alias(f"{c}_{side}") for c in ("component", "record", "place", "n")))


def _star_pairs(rows: DataFrame, percent: int, typical: bool = True) -> DataFrame:
    """Each record with up to ``CENTRES`` records of other components at each of its n-grams.

    Centres are chosen by a hash of the record, so that n-grams of a group mostly agree on them. ``typical`` ones have the
    fewest n-grams before this one. As these are rarer, such a set holds little that others lack: whatever is similar to
    any set of a group is mostly similar to its typical ones.
    """
    rank = F.col("place") if typical else F.lit(0)
    orders = (F.min(F.struct(rank.alias("rank"), F.xxhash64("record", F.lit(k)), "component", "record", "place", "n")) for k in range(CENTRES))
    centres = rows.groupBy("gram").agg(F.array_distinct(F.transform(F.array(*orders), lambda c: F.struct(
        *(c[name].alias(name) for name in ("component", "record", "place", "n"))))).alias("centre"))
    centres = centres.select("gram", F.explode("centre").alias("centre")).select("gram", "centre.*")
    return _pairs(_side(rows, "b").join(_side(centres, "a"), "gram").where("component_a != component_b"), percent)


def _other_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """All pairs of records that met and are not yet connected.

    Components meet first, then the records of one meet the other component, and only what could be similar goes on: by
    the component's smallest set at the n-gram, and by the most n-grams that follow there in any of its sets.
    """
    sets = {k: rows.groupBy("gram", F.col("component").alias(f"component_{k}")).agg(
        F.min("n").alias(f"least_{k}"), F.max(F.col("n") - F.col("place")).alias(f"rest_{k}")) for k in "ab"}
    least = _overlap(F.col("least_a"), F.col("least_b"), percent)
    met = sets["a"].join(sets["b"], "gram").where("component_a < component_b").where(F.least("rest_a", "rest_b") >= least)
    able = F.least(F.col("n_a") - F.col("place_a"), "rest_b") >= _overlap(F.col("n_a"), F.col("least_b"), percent)
    return _pairs(met.join(_side(rows, "a"), ["gram", "component_a"]).where(able).join(_side(rows, "b"), ["gram", "component_b"]), percent)


def near_duplicates(documents: DataFrame, *, text: str = "text", doc_id: str = "doc_id", size: int = 5,
                    percent: int = 75) -> DataFrame:
    """Groups of documents whose sets of ``size``-word n-grams are similar.

    Returns doc_id, n_shingles, component_id, and two hashes: ``text_key`` tells texts apart, ``group_key`` groups.

    Two documents are linked when their sets' Jaccard similarity is at least ``percent`` hundredths;
    ``component_id`` is the smallest id that links lead to. Words are runs without white space, compared without case
    for A-Z. A text with fewer words is one n-gram; one without words, empty or null has no set and is alone. Rows that
    repeat an id stay separate rows; a null id is never the smallest. An empty table gives no rows.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text")) \
        .withColumn("text_key", F.xxhash64("text"))

    def sizes(texts: pa.Array) -> list[pa.Array]:
        grams, first = BY_HASH.sets(texts, size)
        return [pa.array(np.diff(first)), pa.array(_records(grams, first), mask=np.diff(first) == 0)]

    # Sets are made again from the texts, which takes less than keeping them.
    found = stored(map_texts(rows, "text", sizes, "n long, record long", ["doc_id", "text_key"]), "sets")
    resembling = stored(_resembling(rows, found, size, percent), "resembling")

    # The whole sets of the records that may resemble others, from one document of each.
    wanted = stored(resembling.select("record").join(
        found.groupBy("record").agg(F.min(F.struct("doc_id", "text_key")).alias("one")), "record").select("one.*", "record"), "wanted")
    records, wanted = wanted.count(), _sent(wanted)
    chosen = rows.join(wanted.withColumnRenamed("doc_id", "id"),
                       F.col("doc_id").eqNullSafe(F.col("id")) & (rows["text_key"] == wanted["text_key"])).select("record", "text")
    order = spark.sparkContext.broadcast(GramOrder(common_ngrams(chosen, resembling, size)))

    def cut(texts: pa.Array) -> list[pa.Array]:
        grams, first = order.value.sets(texts, size)
        n = np.diff(first)
        text_of = np.repeat(np.arange(len(texts)), n)
        fragment = (grams >> np.uint64(64 - FRAGMENTS_LOG2)).astype(np.int64)
        sizes = np.bincount((text_of << FRAGMENTS_LOG2) + fragment, minlength=len(texts) << FRAGMENTS_LOG2)
        parts = list_array(np.full(len(texts), 1 << FRAGMENTS_LOG2), list_array(sizes, pa.array(grams.view(np.int64))))
        bits = np.zeros((len(texts), BITS), bool)
        bits[text_of, (grams % np.uint64(BITS)).astype(np.int64)] = True
        bits = list_array(np.full(len(texts), BITS // 64), pa.array(np.packbits(bits, axis=1).ravel().view(np.int64)))
        return [pa.array(n), pa.array(_beginnings(n, percent, SPARE)), bits, parts]

    whole = stored(map_texts(chosen, "text", cut, "n long, beginning long, bits array<long>, parts array<array<long>>", ["record"]), "whole")
    if whole.count() > records:  # a chosen document's row comes several times
        whole = stored(whole.dropDuplicates(["record"]), "whole")

    postings = whole.select("record", F.col("n").cast("int").alias("n"), F.posexplode(
        F.slice(F.flatten("parts"), F.lit(1), F.col("beginning").cast("int"))).alias("place", "gram"))
    met = stored(postings.select("gram", "record", "place", "n").repartition("gram").sortWithinPartitions("gram", "record")
                 .mapInArrow(_shared_only, "gram long, record long, place int, n int"), "met")
    able = met.groupBy("record", "n").count().where(F.col("count") >= _least_shared(F.col("n"), percent, SPARE)).select("record")
    # The spare n-grams have been counted; no similar pair has its first shared one among them.
    first = met.where(_can_be_similar(F.col("n"), F.col("place"), _smallest(F.col("n"), percent), percent))
    shared = stored(first.join(_sent(stored(able, "able")), "record").select(met.columns), "shared")
    discard(met)

    # Stars join most similar records with few comparisons; only what they leave apart is compared pair by pair.
    alone = shared.where(F.col("place") < LEADING).withColumn("component", F.col("record"))
    links = stored(_linked(_star_pairs(alone, percent, typical=False), whole, percent), "links")
    for pairs in (_star_pairs, _other_pairs):
        shared = _open(shared, connected_components(links), percent)
        links = stored(links.union(_linked(pairs(shared, percent), whole, percent)), "links")
    components = connected_components(links)

    own = found.groupBy("record").agg(F.min("doc_id").alias("least")).where("record is not null")
    own = own.join(components.withColumnRenamed("node", "record"), "record", "left") \
        .withColumn("component", F.coalesce("component", "record"))
    named = own.join(own.groupBy("component").agg(F.min("least").alias("component_id")), "component")
    return found.join(named.select("record", "component_id", "component"), "record", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "text_key",
        F.coalesce("component", F.xxhash64("doc_id", "text_key")).alias("group_key"))


def keep_one_of_each(documents: DataFrame, *, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id stays, in one row.

    Columns stay as they are. A text without words is a group of its own, as is each such text under another id.
    """
    found = near_duplicates(documents, text=text, doc_id=doc_id)
    texts = stored(found.groupBy("group_key", "doc_id", "text_key").count(), "texts")
    first = texts.groupBy("group_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"))
    goes = ~(F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.text_key") == F.col("text_key")))
    marks = stored(texts.join(first, "group_key").select(F.col("doc_id").alias("mark_id"), F.col("text_key").alias("mark_key"),
                                                         goes.alias("goes"), "count").where("goes or count > 1"), "marks")
    marks = _sent(marks)
    # The rows travel in one column, so that their columns may have any names.
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row")
    rows = documents.select(row, F.col(f"`{doc_id}`").alias("own_id"), F.xxhash64(F.col(f"`{text}`").cast("string")).alias("own_key"))
    marked = rows.join(marks, F.col("own_id").eqNullSafe(F.col("mark_id")) & (F.col("own_key") == F.col("mark_key")), "left")
    repeated = marked.where("not goes").dropDuplicates(["mark_id", "mark_key"])
    return marked.where("goes is null").union(repeated).select("row.*")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
