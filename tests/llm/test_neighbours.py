"""Vector search against a full search; all vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import neighbours
from eventide.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>, key string, ids int"


def _clustered(count, clusters=60, width=16):
    pick = np.random.default_rng(8)
    return pick.normal(size=(clusters, width))[pick.integers(0, clusters, count)] + 0.15 * pick.normal(size=(count, width))


def _recall(spark, vectors):
    rows = spark.createDataFrame([(i, v.tolist(), "k", 1) for i, v in enumerate(vectors)], SCHEMA)
    found = {}
    for r in nearest_neighbours(rows, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = [len(found[q] & set(_best(unit, q))) for q in range(0, len(unit), 50)]
    assert all(len(f) == 5 for f in found.values())
    return sum(hits) / (5 * len(hits))


def _best(unit, q):
    return [int(i) for i in np.argsort(-(unit @ unit[q]), kind="stable") if i != q][:5]


def test_clusters_are_searched_in_few_cells(spark, monkeypatch):
    shares, measure = [], neighbours.share_to_visit
    monkeypatch.setattr(neighbours, "share_to_visit", lambda *a: shares.append(measure(*a)) or shares[-1])
    assert _recall(spark, _clustered(5000)) >= 0.9
    assert shares[0] < 0.2


def test_vectors_without_clusters_are_found_too(spark):
    assert _recall(spark, np.random.default_rng(9).normal(size=(3000, 32))) >= 0.9


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0], None, [0.0, 0.0]]])
def test_without_other_vectors_nothing_is_near(spark, vectors):
    rows = spark.createDataFrame([(50 * i, v, "k", 1) for i, v in enumerate(vectors)], SCHEMA)
    assert nearest_neighbours(rows, F.col("vec_id") % 50 == 0).count() == 0


def test_equal_vectors_go_by_id_and_repeated_rows_count_once(spark):
    rows = spark.createDataFrame([(i, [1.0, 3.0], "k", 1) for i in [*range(20), *range(20)]], SCHEMA)
    found = nearest_neighbours(rows, F.col("vec_id") == 2).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in found] == [(1, 0), (2, 1), (3, 3), (4, 4), (5, 5)]
