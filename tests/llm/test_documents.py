"""Operations on small document tables against brute-force versions; all texts are made up for the tests."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import repeats, similarity
from eventide.llm.components import connected_components
from eventide.llm.decontaminate import benchmark_passages, covered_words
from eventide.llm.repeats import remove_repeats
from eventide.llm.similarity import keep_one_of_each, near_duplicates

SCHEMA = "doc_id long, text string, row string, fragment int"


def _texts():
    """Random texts with copies, near copies, shared passages and odd rows."""
    pick = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    base = [[pick.choice(words) for _ in range(pick.randint(1, 120))] for _ in range(40)]
    out = [" ".join(x) for x in base]
    for x in base[:12]:
        near = x[:]
        near[pick.randrange(len(near))] = "Changed"
        out += [" ".join(near), " ".join(x).upper(), "  ".join(x[:60] + base[30] + x[:60])]
    return [*out, None, "", " \n", "one", "one", "Ünï ß two"]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(_texts())], SCHEMA)


def _words(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def test_components(spark):
    links = spark.createDataFrame([(1, 2), (3, 2), (3, 4), (9, 8), (7, 7), (None, 1)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {1: 1, 2: 1, 3: 1, 4: 1, 8: 8, 9: 8}


def test_near_duplicates_equal_all_pairs(documents):
    sets = []
    for text in _texts():
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in _words(text)]
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if 100 * len(x & y) >= 75 * len(x | y) > 0:
                low, high = sorted((label[a], label[b]))
                label = [low if k == high else k for k in label]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_only_sets_that_may_resemble_others_are_compared(spark):
    """Made-up texts that all share a long passage, and one near copy; passages alone make no candidates."""
    pick = random.Random(5)
    shared = [f"s{i}" for i in range(12)]
    texts = [[f"w{pick.randrange(10**6)}" for _ in range(200)] + shared for _ in range(60)]
    texts.append(["other", *texts[7][1:]])
    documents = spark.createDataFrame([(i, " ".join(t), 1) for i, t in enumerate(texts)], "doc_id long, text string, text_key long")

    def numbers(texts):
        grams, first = similarity.BY_HASH.sets(texts, 5)
        return [pa.array(np.diff(first)), pa.array(similarity._records(grams, first))]

    sets = similarity.map_texts(documents, "text", numbers, "n long, record long", ["doc_id"]).cache()
    able = similarity._resembling(documents, sets, 5, 75)
    assert {r.doc_id for r in sets.join(able, "record").collect()} == {7, 60}


def test_a_groups_sets_meet_its_typical_one(spark):
    """Made-up sets that share one n-gram; only set 7 has no rarer ones. No pair is compared that could not be similar."""
    rows = [(1, k, 0 if k == 7 else 10, 100, k) for k in range(300)] + [(1, k, 20, 100, k) for k in range(300, 400)]
    rows = spark.createDataFrame(rows, "gram long, record long, place int, n int, component long")
    stars = {(r.a, r.b) for r in similarity._star_pairs(rows, 75).collect()}
    assert {(min(7, k), max(7, k)) for k in range(300) if k != 7} <= stars and len(stars) < 300 * similarity.CENTRES
    one = rows.withColumn("component", F.when(F.col("record") < 299, 0).otherwise(F.col("component")))
    assert {(r.a, r.b) for r in similarity._other_pairs(one, 75).collect()} == {(k, 299) for k in range(299)}


def test_later_rounds_need_only_what_was_open(spark):
    """Made-up sets: those at n-gram 11 are connected from the start, those at 12 later; set 5 comes too late at 10 to be similar."""
    at = {10: {1: 0, 2: 1, 3: 0, 4: 2, 5: 30}, 11: {1: 3, 2: 3}, 12: {1: 4, 3: 4}}
    shared = spark.createDataFrame([(g, r, p, 100) for g, sets in at.items() for r, p in sets.items()], "gram long, record long, place int, n int")
    few, more = (spark.createDataFrame([(k, 1) for k in range(1, top)], "node long, component long") for top in (3, 4))
    first = similarity._open(shared, few, 75)
    assert {(r.gram, r.record) for r in first.collect()} == {(10, 1), (10, 2), (10, 3), (10, 4), (12, 1), (12, 3)}
    second = sorted(similarity._open(first, more, 75).collect())
    assert second == sorted(similarity._open(shared, more, 75).collect())
    assert [(r.gram, r.record, r.component) for r in second] == [(10, 1, 1), (10, 2, 1), (10, 3, 1), (10, 4, 4)]


def test_near_duplicates_of_rows_that_come_twice(documents):
    once = sorted(map(str, near_duplicates(documents).collect()))
    assert sorted(map(str, near_duplicates(documents.union(documents)).collect())) == sorted(once * 2)


def test_windows_are_sent_in_little_memory():
    """Made-up text; what a task holds at once does not depend on how much it reads."""
    text = " ".join(f"w{k % 9973}" for k in range(2_000_000))
    size = len(text) // 40
    batch = pa.record_batch({"text": [text[k * size:(k + 1) * size] for k in range(40)], "key": list(range(40))})
    tracemalloc.start()
    for _ in repeats._send(16, 10)([batch]):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80 << 20


def test_one_of_each_group_stays(spark):
    text = "a b c d e f g h"
    rows = [(3, text), (2, text), (2, text), (2, "other words"), (None, text), (None, None), (None, None), (4, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(kept, key=str) == sorted([(2, text), (2, "other words"), (None, None), (4, None)], key=str)


def test_repeats_equal_a_scan_of_all_windows(documents):
    seen, expected = set(), {}
    for i, text in enumerate(_texts()):
        w = _words(text)
        gone = [False] * len(w)
        for k in range(len(w) - 19):
            run = tuple(w[k:k + 20])
            if run in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(run)
        expected[i] = len(w), sum(gone), " ".join(x for x, g in zip(w, gone, strict=True) if not g), "r", 1
    found = remove_repeats(documents).collect()
    got = {r.doc_id: (r.n_words, r.n_removed, " ".join(_words(r.text)), r.row, r.fragment) for r in found}
    assert got == expected and sum(v[1] for v in expected.values()) > 100
    assert all(r.text == _texts()[r.doc_id] for r in found if not r.n_removed)


def test_white_space_around_repeats_stays(spark):
    run = " ".join(map(str, range(20)))
    texts = [f"{run}\n", f"def f():\n    é  = 1\n\n{run} next\n\tline\n", f"a  b {run}\n\nc\n", f"{run}\n d  e\n", f"d\n{run}\n", f" {run} "]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in remove_repeats(rows).orderBy("doc_id").collect()] == [
        texts[0], "def f():\n    é  = 1\n\nnext\n\tline\n", "a  b\n\nc\n", "d  e\n", "d\n", ""]


def test_repeated_rows_count_once(spark):
    text = " ".join(map(str, range(30)))
    rows = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeats(rows).collect()) == [(1, 0), (1, 0), (2, 30)]


def test_benchmark_passages(spark):
    item = "the quick brown fox jumps over the lazy dog and then sleeps"
    bench = spark.createDataFrame([("a", item), ("b", "short one"), ("c", None), (None, "x"), ("d", "")], "item_id string, text string")
    docs = spark.createDataFrame([(1, f"So: {item.upper()}!"), (2, "a short, one"), (3, "the quick brown fox"), (4, None)],
                                 "doc_id long, text string")
    found = benchmark_passages(docs, bench).withColumn("n", covered_words(F.col("passages"))).collect()
    assert {r.doc_id: (r.n_words, r.n, [p.item_id for p in r.passages]) for r in found} == {
        1: (13, 12, ["a"]), 2: (3, 2, ["b"]), 3: (4, 0, []), 4: (0, 0, [])}


@pytest.mark.parametrize("operation", [near_duplicates, keep_one_of_each, remove_repeats])
def test_empty_tables(spark, operation):
    assert operation(spark.createDataFrame([], SCHEMA)).count() == 0
