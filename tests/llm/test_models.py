"""Codes, packing, search, URL rules, pages and models; all inputs are made up for the tests."""

import json
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm.language import identify_languages, learn_languages
from eventide.llm.neighbours import nearest_neighbours
from eventide.llm.packing import CAPACITY, cut_documents
from eventide.llm.pagetext import extract_pages, page_blocks, page_layout
from eventide.llm.simple8b import pack, unpack
from eventide.llm.tokenids import TokenCoder
from eventide.llm.toxicity import learn_toxicity, score_toxicity
from eventide.llm.urlrules import judge_urls


@pytest.mark.parametrize("top", [1, 2, 50_000, 1 << 59, 1 << 63])
def test_codes_round_trip(top):
    values = np.random.default_rng(1).integers(0, top, 3001, dtype=np.uint64)
    for part in (values, values[:0], values[:1], np.full(700, top, np.uint64)):
        assert (unpack(pack(part)) == part).all()


def test_pieces_cover_documents_and_fill_sequences():
    lengths = np.random.default_rng(2).integers(1, 6000, 3000)
    document, start, size, window = cut_documents(lengths)
    assert np.bincount(window, size).max() <= CAPACITY
    assert (np.bincount(document, size) == lengths).all()
    order = np.lexsort((start, document))
    follows = document[order][1:] == document[order][:-1]
    assert (start[order][1:][follows] == (start + size)[order][:-1][follows]).all()
    assert lengths.sum() / (CAPACITY * (window.max() + 1)) > 0.99


def test_a_worker_remembers_little_of_many_pieces(spark):
    """Made-up words that never come again; a worker keeps what it remembers between tasks."""
    coder = TokenCoder(spark)
    coder._tokenizer()[2].clear()
    for k in range(14):
        coder.encode(pa.array([" ".join(f"{n**9 % (10**40 + 1):040d}" for n in range(k * 20_000 + 1, k * 20_000 + 20_001))]))
    assert coder._tokenizer()[2].nbytes() < 20 << 20


def test_neighbours_equal_a_full_search(spark):
    vectors = np.random.default_rng(3).normal(size=(200, 8))
    vectors[7] = vectors[11]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None] * 4), (None, [1.0] * 8)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for q in (0, 50, 100, 150):
        own = sorted((-float(unit[q] @ unit[i]), i) for i in range(200) if i != q)[:5]
        assert [r.vec_id for r in found.where(F.col("query_id") == q).orderBy("rank").collect()] == [i for _, i in own]


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/x/", "allow")],
                                  "host string, path string, action string")
    urls = ["http://c.A.com/x/1?q", "http://b.a.com/x/", "http://a.com/X/", "http://xa.com/x/", "a.com/x/", None]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id int, url string")
    got = [(r.rule, r.verdict) for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    assert got == [("a.com/x/", "block"), ("b.a.com/x/", "allow"), ("com/", "allow"), ("com/", "allow"),
                   (None, "allow"), (None, "allow")]


def test_article_without_its_surroundings(spark):
    page = ("<html><head><title>T</title></head><body><nav><a>Menu</a></nav><article><h1>Head &amp; tail</h1>"
            "<p>First  <b>text</b>.</p>{}</article><footer>Foot</footer><script>x()</script></body></html>")
    rows = [(i, f"http://h.org/{i}", page.format("<p>More.</p>" * i)) for i in range(4)] + [(4, None, None)]
    found = extract_pages(spark.createDataFrame(rows, "page_id int, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in found] == ["\n".join(["Head & tail", "First text.", *["More."] * i]) for i in range(4)] + [""]


def _articles(spark, *sources):
    rows = [(i, "http://h.org/", s) for i, s in enumerate(sources)]
    found = extract_pages(spark.createDataFrame(rows, "page_id int, url string, html string"))
    return [r.text.split("\n") for r in found.orderBy("page_id").collect()]


def test_pages_of_one_host_with_different_boxes_before_the_article(spark):
    page = "<body><div class={}>Box</div><article><h1>Head</h1><p>Text.</p></article></body>"
    assert _articles(spark, page.format("ad"), page.format("cookie"), page.format("ad")) == [["Head", "Text."]] * 3


def test_articles_without_mark_are_whole_in_every_layout(spark):
    story = ("<body><nav>Menu</nav><div class=story><h1>Head</h1><p>First text.</p><ul><li>One<li>Two</ul><table><tr><td>Cell"
             "<tr><td>Next</table><section><p>Nested text.</p></section></div><footer>Foot</footer></body>")
    other = "<body><div class=top>Top</div><div class=entry><p>Another layout with a longer text than the box above it.</p></div></body>"
    marked = "<body><div>Beside</div><main><p>Marked.</p></main></body>"
    assert _articles(spark, story, other, marked, story) == [
        whole := ["Head", "First text.", "One", "Two", "Cell", "Next", "Nested text."],
        ["Another layout with a longer text than the box above it."], ["Marked."], whole]


def test_wrappers_do_not_grow_with_the_order_of_parts():
    parts = ["<h2>a</h2>", "<p>b</p>", "<ul><li>c</ul>", "<div class=quote>d</div>", "<div class=note>e</div>"]
    pages = ["<body><div class=text>" + "".join(p) + "</div></body>" for p in permutations(parts)]
    assert len({json.dumps(page_layout(*page_blocks(p))[0]) for p in pages}) == 1


def test_languages_and_toxicity_on_unseen_texts(spark):
    pick = np.random.default_rng(5)
    speech = {"xa": ["kala", "mano", "tiri", "sola", "pema"], "xb": ["grosch", "twelft", "krump", "schlink", "dworf"]}
    def text(words, n=30):
        return " ".join(pick.choice(words, n))
    rows = [(i, text(speech[x]) + (" vile nasty." if i % 4 < 2 else "."), x) for i in range(400) for x in [("xa", "xb")[i % 2]]]
    docs = spark.createDataFrame(rows + [(900, None, "xa"), (901, "123", None)], "doc_id long, text string, lang string")
    found = identify_languages(docs, learn_languages(docs.where("doc_id < 300"))).where("doc_id >= 300").collect()
    assert all(r.lang_pred == ("und" if r.doc_id >= 900 else r.lang) for r in found)
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 < 2).cast("int").alias("toxic"))
    scored = score_toxicity(docs, learn_toxicity(docs, labels)).where("doc_id >= 300").collect()
    assert all((r.score >= 0.7) == (r.doc_id < 900 and r.doc_id % 4 < 2) for r in scored)


def test_copies_of_one_text_leave_room_for_others(spark):
    texts = [f"{a}{b}la {b}{a}no" for a in ("ka", "ti", "so", "pe") for b in ("ma", "ri", "lu", "do")]
    first, *others = [r.text for r in spark.createDataFrame([(t,) for t in texts], "text string").orderBy(F.xxhash64("text")).collect()]
    rows = [(t, "xa") for t in [first] * 500 + others] + [(f"grosch{c} twelft krump{c}", "xb") for c in "abcdefgh"]
    models = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    found = identify_languages(spark.createDataFrame([(t,) for t in others], "text string"), models).collect()
    assert [(r.lang_pred, r.rejected) for r in found] == [("xa", False)] * len(others)
