"""Approximate nearest neighbours by cosine with an inverted multi-index.

Unit vectors are cut into halves, and each half is quantised by its own centroids, so that a pair of centroids names a
cell. A query visits cells in order of the summed distance of its halves to the cell's centroids, until the cells hold
enough entries, and is compared exactly with the entries of those cells only. How much is enough is measured on the
vectors that the centroids are fitted on: little where vectors lie in clusters, much where they do not. Equal vectors are
one entry.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.shipping import ship_package
from eventide.llm.storage import stored

ENTRY_BLOCK, QUERY_BLOCK = 4096, 2048  # the most that is compared at once


class Codebook(NamedTuple):
    """Centroids of the vectors' first and second halves."""

    first: np.ndarray
    second: np.ndarray

    def distances(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of both halves to their centroids."""
        half = self.first.shape[1]
        return tuple((part ** 2).sum(axis=1)[:, None] - 2 * part @ centres.T + (centres ** 2).sum(axis=1)
                     for part, centres in ((unit[:, :half], self.first), (unit[:, half:], self.second)))


def _centres(points: np.ndarray, count: int, rounds: int = 15) -> np.ndarray:
    chosen = np.random.default_rng(7).choice(len(points), min(count, len(points)), replace=False)
    centres = points[chosen].copy()
    for _ in range(rounds):
        own = (2 * points @ centres.T - (centres ** 2).sum(axis=1)).argmax(axis=1)
        for k in np.unique(own):
            centres[k] = points[own == k].mean(axis=0)
    return centres


def visit_order(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[tuple[int, int]]:
    """Cells in ascending order of ``first[i] + second[j]``, until they hold ``wanted`` entries."""
    one, two = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, found, held = [(first[one[0]] + second[two[0]], 0, 0)], [], 0
    while heap and held < wanted:
        _, a, b = heapq.heappop(heap)
        i, j = int(one[a]), int(two[b])
        found.append((i, j))
        held += sizes[i, j]
        if b + 1 < len(two):
            heapq.heappush(heap, (first[i] + second[two[b + 1]], a, b + 1))
        if b == 0 and a + 1 < len(one):
            heapq.heappush(heap, (first[one[a + 1]] + second[two[0]], a + 1, 0))
    return found


def share_to_visit(points: np.ndarray, book: Codebook, k: int, recall: float, queries: int = 500) -> float:
    """The share of all entries that queries must visit to find the share ``recall`` of their ``k`` nearest.

    Measured by a full search among ``points``. In a larger table the nearest are nearer, and found earlier.
    """
    one, two = book.distances(points)
    first, second = one.argmin(axis=1), two.argmin(axis=1)
    sizes = np.zeros((len(book.first), len(book.second)), np.int64)
    np.add.at(sizes, (first, second), 1)
    needed = []
    for q in range(0, len(points), -(-len(points) // queries)):
        score = points @ points[q]
        score[q] = -2
        near = np.argsort(-score, kind="stable")[:min(k, len(points) - 1)]
        order = np.argsort((one[q][:, None] + two[q]).ravel(), kind="stable")
        reached = np.empty(len(order))
        reached[order] = np.cumsum(sizes.ravel()[order])
        needed.extend(reached[first[near] * len(book.second) + second[near]] / len(points))
    return float(np.quantile(needed, recall, method="higher")) if needed else 1.0


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column if isinstance(column, pd.Series) else column.to_pylist()),
                         np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return scaled / np.sqrt((scaled ** 2).sum(axis=1, keepdims=True))


def usable_vectors(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Ids with their vectors as little-endian doubles, without those that have no direction.

    Null ids, and vectors that are null, empty, zero or hold null or non-finite components, are left out.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch["vector"].flatten()
            sizes = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
            values = flat.to_numpy(zero_copy_only=False).astype("<f8") + 0.0
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array([values[e - n:e].tobytes() for e, n in zip(ends, sizes, strict=True)], pa.binary())],
                names=["vec_id", "vector"])

    numbers = F.col(f"`{vector}`").cast("array<double>")
    rows = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), numbers.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(finite)
    return rows.where(F.exists("vector", lambda x: x != 0)).mapInArrow(pack, "vec_id long, vector binary")


def nearest_neighbours(vectors: DataFrame, is_query: Column, *, vec_id: str = "vec_id", vector: str = "embedding",
                       k: int = 5, recall: float = 0.97, sample: int = 10_000) -> DataFrame:
    """The ``k`` nearest other rows of each query row: query_id, rank from 1, vec_id, score (cosine).

    Equal scores go to the smaller id. ``is_query`` is a condition on ``vec_id``. Queries visit as many entries as
    it takes to find the share ``recall`` of the nearest (see ``share_to_visit``). Centroids are fitted on at most
    ``sample`` vectors, chosen by hash; every vector is indexed, in about 4 * sqrt(rows) cells. Vectors of another
    dimension than the first sampled one and unusable vectors (see ``usable_vectors``) take no part. A row that is
    given twice counts once. A query without other rows has no neighbours.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = stored(usable_vectors(vectors, vec_id, vector).withColumn("key", F.md5("vector")), "vectors")
    drawn = [r.vector for r in rows.orderBy("key").select("vector").limit(sample).collect()]
    empty = "query_id long, rank int, vec_id long, score double"
    if not drawn:
        return spark.createDataFrame([], empty)
    width = len(drawn[0])
    points = _unit(np.frombuffer(b"".join(v for v in drawn if len(v) == width), np.float64).reshape(-1, width // 8))
    half = (points.shape[1] + 1) // 2
    centroids = math.ceil(2 * rows.count() ** 0.25)
    book = Codebook(_centres(points[:, :half], centroids), _centres(points[:, half:], centroids))
    visited = share_to_visit(np.unique(points, axis=0), book, k, recall)
    rows = rows.where(F.octet_length("vector") == width)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = book.distances(_unit(_matrix(batch["vector"]))) if len(batch) else (np.zeros((0, 1)),) * 2
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(one.argmin(axis=1), pa.int32()), pa.array(two.argmin(axis=1), pa.int32())],
                names=[*batch.schema.names, "first", "second"])

    # Of equal vectors only the k + 1 smallest ids can be among the nearest, one of them the query's own.
    distinct = rows.select("key", "vec_id", "vector").distinct()
    smallest = F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))
    entries = distinct.withColumn("n", smallest).where(F.col("n") <= k + 1).groupBy("key", "vector").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids"))
    entries = stored(entries.mapInArrow(assign, "key string, vector binary, ids array<long>, first int, second int"), "entries")
    sizes = np.zeros((len(book.first), len(book.second)), np.int64)
    for i, j, n in entries.groupBy("first", "second").count().collect():
        sizes[i, j] = n
    wanted = math.ceil(visited * sizes.sum())

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [], [], []
            if len(batch):
                one, two = book.distances(_unit(_matrix(batch["vector"])))
                for q in range(len(batch)):
                    cells: dict[int, list[int]] = {}
                    for i, j in visit_order(one[q], two[q], sizes, wanted):
                        cells.setdefault(i, []).append(j)
                    out[0].extend([q] * len(cells))
                    out[1].extend(cells)
                    out[2].extend(cells.values())
            at = pa.array(out[0], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["key"].take(at), batch["vector"].take(at), pa.array(out[1], pa.int32()),
                                              pa.array(out[2], pa.list_(pa.int32()))], names=["key", "vector", "first", "cells"])

    def compare(entries: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(entries) or not len(queries):
            return pd.DataFrame({"key": [], "ids": [], "score": []}, dtype=object)
        own, asked = _unit(_matrix(entries.vector)), _unit(_matrix(queries.vector))
        visits = np.repeat(np.arange(len(queries)), queries.cells.str.len()), np.concatenate(queries.cells.to_numpy())
        found = []
        for cell, held in entries.groupby("second").indices.items():
            here = visits[0][visits[1] == cell]
            if len(here):
                score = asked[here] @ own[held].T
                most = min(k + 4, len(held))  # a few more than needed, as rounding may order equal ones differently
                best = np.argpartition(-score, most - 1, axis=1)[:, :most]
                found.append((np.repeat(here, most), held[best].ravel(), np.take_along_axis(score, best, axis=1).ravel()))
        if not found:
            return pd.DataFrame({"key": [], "ids": [], "score": []}, dtype=object)
        query, entry, score = map(np.concatenate, zip(*found, strict=True))
        order = np.lexsort((-score, query))
        query, entry = query[order], entry[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k + 4
        query, entry = query[best], entry[best]
        exact = (asked[query] * own[entry]).sum(axis=1)
        return pd.DataFrame({"key": queries.key.to_numpy()[query], "ids": entries.ids.to_numpy()[entry], "score": exact})

    members = rows.where(is_query).select("vec_id", "key").distinct()
    asked = rows.where(is_query).select("key", "vector").distinct()
    query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    blocks = F.element_at(F.array(*(F.lit(max(1, -(-int(n) // ENTRY_BLOCK))) for n in sizes.sum(axis=1))), F.col("first") + 1)
    hashed = F.xxhash64("key")
    left = entries.withColumn("entry_block", F.pmod(hashed, blocks).cast("int")) \
        .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    right = asked.mapInArrow(visit, "key string, vector binary, first int, cells array<int>") \
        .withColumn("query_block", F.pmod(hashed, F.lit(query_blocks)).cast("int")) \
        .withColumn("entry_block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    tile = ["first", "entry_block", "query_block"]  # of equal types on both sides, as Spark hashes them by type
    near = left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInPandas(compare, "key string, ids array<long>, score double")
    order = [F.col("score").desc(), F.col("vec_id")]
    near = near.withColumn("vec_id", F.explode("ids")).drop("ids")
    near = near.withColumn("n", F.row_number().over(Window.partitionBy("key").orderBy(*order))).where(F.col("n") <= k + 1)
    found = near.drop("n").join(members.select(F.col("vec_id").alias("query_id"), "key"), "key").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest other embeddings of every 50th one."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
