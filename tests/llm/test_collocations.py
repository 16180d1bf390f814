"""Phrases against a count of all phrases in plain Python, and the filters' round trip; all texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from eventide.llm.collocations import collocations
from eventide.llm.quotientfilter import build_filters, merge_filters, permute, read_filter, restore, sum_counts

ODD = [(None, "en", 1), ("", "en", 1), ("...,;\n\n", "en", 1), ("a b É É", None, 1), ("one. Two", "xx", 1)]


@pytest.mark.parametrize(("words", "part_bits"), [(1, 0), (2, 0), (2, 5), (3, 3)])
def test_filters_keep_every_key_and_count(words, part_bits):
    pick = np.random.default_rng(words)
    keys = [pick.integers(0, 1 << 63, 900, np.uint64)[pick.integers(0, 900, 4000)] for _ in range(words)]
    counts = pick.integers(1, 400, 4000)
    assert all((a == b).all() for a, b in zip(restore(permute(keys)), keys, strict=True))
    expected = Counter()
    for key, n in zip(zip(*(x.tolist() for x in keys), strict=True), counts.tolist(), strict=True):
        expected[key] += n
    halves = [build_filters(*sum_counts([x[part] for x in permute(keys)], counts[part]), part_bits)
              for part in (slice(0, 1500), slice(1500, None))]
    found = Counter()
    for part in range(1 << part_bits):
        own = [f for half in halves for f in half if f.part == part]
        if own:
            merged, n = merge_filters(own)
            found.update(dict(zip(zip(*(x.tolist() for x in restore(merged)), strict=True), n.tolist(), strict=True)))
    assert found == expected
    assert read_filter(halves[0][0])[1].sum() > 0


def test_keys_that_agree_in_their_first_word_stay_apart():
    keys, n = sum_counts([np.full(4, 7, np.uint64), np.array([2, 1, 2, 1], np.uint64)], np.ones(4, np.int64))
    assert keys[1].tolist() == [1, 2] and n.tolist() == [2, 2]


def _expected(rows, least, most, percent=50):
    counts, total = {}, Counter()
    for text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                for k in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[k:k + size])] += 1
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            if any(phrase in (longer[:2], longer[1:]) and 100 * n >= percent * a and n >= least
                   for longer, n in f.items() if len(longer) == 3 and len(phrase) == 2):
                continue
            score, k = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return out


@pytest.mark.parametrize("most", [2000, 7])
def test_phrases_equal_a_full_count(spark, most):
    pick = random.Random(3)
    vocabulary = [f"W{i}" for i in range(12)] + ["ß", "É", "ice", "cream"]
    rows = [("".join(pick.choice(vocabulary) + pick.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(pick.randint(0, 80)))
             + " New york city" * (i % 3), pick.choice(["en", "fr", None]), i) for i in range(120)] + ODD + ODD
    documents = spark.createDataFrame(rows, "text string, lang string, n int").repartition(5)
    found = collocations(documents, least=4, most=most)
    assert sorted(map(tuple, found.collect())) == sorted(_expected(rows, 4, most))
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
