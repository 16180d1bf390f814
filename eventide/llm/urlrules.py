"""Allow and block rules for URLs, held in Bloom filter cascades.

A rule names a host and the beginning of a path, such as ``example.com/en/``, and covers the host's subdomains. The keys
that a URL can match are its host's endings joined with its path's beginnings. Level 0 of a cascade is a Bloom filter
of the listed keys; level 1 holds the keys of the corpus that level 0 takes for listed but are not; level 2 the listed
keys that level 1 takes for such errors; and so on, until no key is wrong. Over all keys of the corpus the cascade is
exact, it takes a few bits for each listed key, and no table of rules has to be joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.shipping import ship_package
from eventide.llm.storage import stored
from eventide.llm.wordhash import BASE, mix

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MOST_LEVELS = 60

# Rules of the standard judgement: (host, beginning of the path, action).
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]


class Level(NamedTuple):
    """A Bloom filter of ``len(bits)`` cells with ``probes`` probes for a key."""

    number: int
    probes: int
    bits: np.ndarray

    def holds(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether keys with these two hashes may be in the filter."""
        found = np.ones(len(one), bool)
        for place in self.places(one, two):
            found &= self.bits[place]
        return found

    def places(self, one: np.ndarray, two: np.ndarray) -> Iterator[np.ndarray]:
        start = mix(one + np.uint64(int(BASE) * (2 * self.number + 1) % (1 << 64)))
        step = mix(two ^ start) | np.uint64(1)
        for k in range(self.probes):
            yield ((start + np.uint64(k) * step) % np.uint64(len(self.bits))).astype(np.int64)


class Cascade(NamedTuple):
    levels: list[Level]

    def lists(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether each key is listed: it is if the first filter that does not hold it has an odd number."""
        listed = np.zeros(len(one), bool)
        left = np.arange(len(one))
        for level in self.levels:
            inside = level.holds(one[left], two[left])
            listed[left[~inside]] = level.number % 2 == 1
            left = left[inside]
        listed[left] = len(self.levels) % 2 == 1
        return listed


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("one"), F.xxhash64(key, F.lit(1)).alias("two")]


def _unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).view(np.uint64)


def _filter(keys: DataFrame, number: int, count: int, wrong: float) -> Level:
    """Build a filter of ``count`` keys in the tasks that hold them; only its set cells come together."""
    probes = max(1, round(-np.log2(wrong)))
    empty = Level(number, probes, np.zeros(max(64, int(count * probes * 1.45) + 1), bool))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in empty.places(_unsigned(batch["one"]), _unsigned(batch["two"])):
                yield pa.RecordBatch.from_arrays([pa.array(place)], names=["cell"])

    set_cells = keys.select("one", "two").mapInArrow(cells, "cell long").distinct().toPandas()["cell"].to_numpy()
    empty.bits[set_cells] = True
    return empty


def _held(keys: DataFrame, level: Level) -> DataFrame:
    """The keys that a filter takes for its own."""
    shared = keys.sparkSession.sparkContext.broadcast(level)

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.holds(_unsigned(batch["one"]), _unsigned(batch["two"]))))

    return keys.mapInArrow(test, keys.schema)


def build_cascade(listed: DataFrame, others: DataFrame) -> Cascade:
    """A cascade that tells the keys of ``listed`` from those of ``others``; both have the hash columns one and two.

    The first filter is made so selective that about as many other keys pass it as are listed, so every further level
    and what reaches this process is bounded by the number of listed keys.
    """
    ship_package(listed.sparkSession)
    levels: list[Level] = []
    own, other = listed, others
    own_count, other_count = own.count(), other.count()
    while own_count and len(levels) < MOST_LEVELS:
        wrong = min(0.25, own_count / max(other_count, 1)) if not levels else 0.25
        levels.append(_filter(own, len(levels), own_count, wrong))
        passed = stored(_held(other, levels[-1]), "cascade")
        own, other, own_count, other_count = passed, own, passed.count(), own_count
    if own_count:
        raise ValueError("two different keys have equal hashes")
    return Cascade(levels)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path without query and fragment; empty for a null url or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def _candidates(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """Keys that rules of the given shapes (labels of the host, characters of the path) can have, longest first."""
    labels = F.split(host, r"\.")
    keys = [F.when((F.size(labels) >= n) & (F.length(path) >= size),
                   F.concat(F.array_join(F.slice(labels, -n, n), "."), F.substring(path, 1, size)))
            for n, size in shapes]
    known = F.filter(F.array(*keys), lambda k: k.isNotNull())
    ranked = F.transform(known, lambda k: F.struct(F.length(k).alias("size"), k.alias("key")))
    return F.transform(F.sort_array(ranked, asc=False), lambda k: k["key"])


def judge_urls(pages: DataFrame, rules: DataFrame, *, url: str = "url", keep: list[str] | None = None) -> DataFrame:
    """Add ``host``, ``path``, the longest fitting ``rule`` and the ``verdict`` to each page.

    ``rules`` has the columns host, path and action (allow or block). A rule fits its host and all subdomains of it if
    the path begins with the rule's. Where no rule fits, ``rule`` is null and the page is allowed, as its url is not
    listed. A rule that is given with both actions blocks. Without rules everything is allowed.
    """
    ship_package(pages.sparkSession)
    columns = [c for c in (pages.columns if keep is None else keep) if c not in ("host", "path", "rule", "verdict")]
    host, path = url_parts(F.col(f"`{url}`"))
    keyed = rules.where("host is not null and path is not null").select(
        F.concat(F.translate("host", UPPER, LOWER), "path").alias("key"), "action",
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("size"))
    shapes = sorted((r.labels, r.size) for r in keyed.select("labels", "size").distinct().collect())
    judged = pages.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), host.alias("host"), path.alias("path"))
    if not shapes:
        return judged.select("row.*", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    judged = judged.withColumn("keys", _candidates(F.col("host"), F.col("path"), shapes))
    universe = stored(judged.select(F.explode("keys").alias("key")).distinct().select("key", *_hashes(F.col("key"))), "keys")
    cascades = {}
    for action in ("block", "allow"):
        listed = keyed.where(F.col("action") == action).select("key").distinct()
        others = universe.join(listed, "key", "left_anti")
        cascades[action] = build_cascade(listed.select(*_hashes(F.col("key"))), others.select("one", "two"))
    shared = pages.sparkSession.sparkContext.broadcast(cascades)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, first = batch["keys"].flatten(), np.append(0, np.cumsum(batch["keys"].value_lengths()))
            one, two = _unsigned(keys.field("one")), _unsigned(keys.field("two"))
            block = shared.value["block"].lists(one, two)
            hit = np.flatnonzero(block | shared.value["allow"].lists(one, two))
            page, at = np.unique(np.searchsorted(first, hit, side="right") - 1, return_index=True)
            best = np.full(len(batch), -1)
            best[page] = hit[at]
            chosen = pa.array(best, mask=best < 0)
            blocked = np.zeros(len(batch), bool)
            blocked[page] = block[hit[at]]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["host"], batch["path"], keys.field("key").take(chosen),
                 pa.array(np.where(blocked, "block", "allow"))], names=["row", "host", "path", "rule", "verdict"])

    hashed = judged.withColumn("keys", F.transform("keys", lambda k: F.struct(k.alias("key"), *_hashes(k))))
    schema = hashed.drop("keys").withColumns({"rule": F.lit("").cast("string"), "verdict": F.lit("")}).schema
    for field in schema:
        field.nullable = True
    return hashed.mapInArrow(decide, schema).select("row.*", "host", "path", "rule", "verdict")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page under the standard rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules, keep=["page_id"])
