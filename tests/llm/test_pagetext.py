"""Articles and wrappers of small sites; all pages are made up for the tests."""

import pytest

from eventide.llm.pagetext import extract_pages, infer_wrappers

SCHEMA = "page_id int, url string, html string, layout string, slot int"
STORY = "<h1>Head {0}</h1><p>The first text of page {0}.</p><p>It goes on for page {0}, a little longer.</p>"


def _site(spark, *sources, host="h.org"):
    return spark.createDataFrame([(i, f"http://{host}/{i}", s, "l", 1) for i, s in enumerate(sources)], SCHEMA)


def _texts(spark, *sources):
    return [r.text for r in extract_pages(_site(spark, *sources)).orderBy("page_id").collect()]


def _story(k):
    return f"Head {k}\nThe first text of page {k}.\nIt goes on for page {k}, a little longer."


@pytest.mark.parametrize("page", [
    "<body class='single has-sidebar'><article>{}</article></body>",
    "<body class='single has-sidebar'><div class=text>{}</div></body>",
    "<body><article class='post comments-open'>{}</article></body>",
    "<body><form action=/all><nav>Menu</nav><article>{}</article></form></body>",
    "<body><form action=/all><div class=text>{}</div><div class=top>Site</div></form></body>",
    "<body><article>{}</article><div class=comments><article class=comment><p>Me too.</p></article></div></body>",
    "<body><div id=name>Our site</div><div class=text>{}</div><div class=site-footer>Written by us.</div></body>",
])
def test_names_around_an_article_do_not_drop_it(spark, page):
    assert _texts(spark, *(page.format(STORY.format(k)) for k in range(3))) == [_story(k) for k in range(3)]


def test_parts_of_an_article_stay(spark):
    page = ("<body><article>" + STORY + "<div class=related-work><p>Others found {0} too.</p></div><section id=menu><p>Soup {0}</p>"
            "</section><p>Press <button>OK</button> to go on.</p><button>Share</button></article></body>")
    more = "\nOthers found {0} too.\nSoup {0}\nPress OK to go on."
    assert _texts(spark, *(page.format(k) for k in range(3))) == [_story(k) + more.format(k) for k in range(3)]


def test_closing_paragraph_in_its_own_element_stays(spark):
    page = "<body><div class=top>Our site</div><div class=text>" + STORY + "</div><div class=end><p>Page {0} ends here.</p></div></body>"
    assert _texts(spark, *(page.format(k) for k in range(3))) == [f"{_story(k)}\nPage {k} ends here." for k in range(3)]


def test_text_that_all_pages_share_is_template(spark):
    page = "<body><div class=a><p>We wrote this on every page.</p></div><div class=b>" + STORY + "</div></body>"
    assert _texts(spark, *(page.format(k) for k in range(3))) == [_story(k) for k in range(3)]
    whole = "We wrote this on every page.\n" + _story(1)
    assert _texts(spark, page.format(1), page.format(1)) == [whole, whole]  # copies tell nothing about the template


def test_hosts_that_mix_layouts_keep_every_article(spark):
    layouts = ["<body><div class=ad>Buy</div><article>{}</article></body>", "<body><div class=cookie>Yes?</div><div class=t>{}</div></body>",
               "<body><main><div>{}</div></main><footer>Foot</footer></body>", "<div><table><tr><td>{}</table></div>"]
    pages = [layouts[k % 4].format(STORY.format(k)) for k in range(12)]
    assert _texts(spark, *pages) == [_story(k) for k in range(12)]


def test_odd_pages_and_clashing_columns(spark):
    deep = "<div>" * 3000 + "<p>Deep text." + "</div>" * 3000
    found = extract_pages(_site(spark, None, "", "<", "plain &amp; text", "<nav>Only a menu</nav>", deep, "<p>" + "long " * 100_000)).collect()
    assert [(r.layout, r.slot) for r in found] == [("l", 1)] * 7
    assert [r.text for r in sorted(found)] == ["", "", "<", "plain & text", "", "Deep text.", ("long " * 100_000).strip()]
    assert extract_pages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_wrapper_of_a_host(spark):
    pages = ["<body><div class=top>Site</div><div class=text><p>One.</p></div></body>",
             "<body><div class=top>Site</div><div class=text><p>Two.</p></div><div class=text><p>Three.</p></div><div class=end>End</div></body>"]
    found = infer_wrappers(_site(spark, *pages).repartition(2)).where("label like 'div%'").collect()
    assert {r.label: (r.pages, r.optional, r.repeated, r.literal) for r in found} == {
        "div top": (2, False, False, True), "div text": (2, False, True, False), "div end": (1, True, False, False)}
