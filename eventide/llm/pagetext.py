"""Main text of web pages, with wrappers inferred from the pages of each host.

The pages of a host are aligned element by element: whole elements with the same name and class below aligned elements
match. What the others lack is an optional group, what occurs several times in one place a repeated group. An element's
text is part of the template if all pages share it, else a text slot. Such a wrapper is a union-free expression. Merging
two only adds up counts and compares hashes, so parts of a host combine in any order, and no task sees a whole host.

Each page is then read through the wrapper of its host: slots of the article stay, the template and what stands beside
the article go. Names of classes alone decide only where they are plain, such as ``comments``.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.shipping import ship_package
from eventide.llm.storage import stored
from eventide.llm.textmap import slices
from eventide.llm.urlrules import url_parts

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/a-z][^>]*>", re.S | re.I)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
SENTENCE = re.compile(r"""[.!?…。！？:;]["'»”’)\]]*\Z""")

# Elements that hold other blocks; they are part of a page's structure.
CONTAINERS = frozenset("html head body main article section div nav header footer aside form fieldset ul ol dl menu table "
                       "thead tbody tfoot tr figure details dialog".split())
# Elements that hold one block of text; their end tags may be left out.
LEAVES = frozenset("p li h1 h2 h3 h4 h5 h6 td th dt dd blockquote pre address caption figcaption summary legend hr".split())
CONTROLS = frozenset(["button", "label", "option"])  # a block of nothing else is no text of the article
# Without a class, these belong to the element around them; lists do so only in an article, as menus are lists too.
PARTS = frozenset("dl table thead tbody tfoot tr figure details".split())
LISTS = frozenset(["ul", "ol"])
MAIN_TAGS = frozenset(["article", "main"])

# Elements, and whole names in class, id or role, that stand beside an article.
BESIDE_TAGS = frozenset("head nav footer aside menu dialog".split())
BESIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsored promo promotion cookie cookies consent cookie-banner "
    "cookie-notice notice notices newsletter popup modal sidebar widget navbar navigation breadcrumb breadcrumbs pagination "
    "pager share sharing comment comments comment-list comment-body disqus complementary contentinfo".split())
# Words in such names that count only together with what the wrapper tells about the element.
HINTS = frozenset(
    "ad ads advert banner sponsor sponsored promo cookie cookies consent notice alert popup newsletter subscribe signup login "
    "sidebar widget nav menu footer header masthead topbar toolbar share social related recommended comment comments respond "
    "replies search copyright".split())
# Table rows and sections whose end tags may be left out, with what their start ends.
ENDED = {"tr": {"tr"}, **dict.fromkeys(("thead", "tbody", "tfoot"), {"tr", "thead", "tbody", "tfoot"})}
HELD_SLOTS = 50_000  # slots that a task adds up before it passes them on


def _label(name: str, attributes: str) -> str:
    """An element's name and the names in its class, id and role, without numbers, which differ by page."""
    names = {re.sub(r"\d+", "", w) for m in NAMES.finditer(attributes) for w in "".join(filter(None, m.groups())).lower().split()}
    return " ".join([name, *sorted(names - {""})])


class Open(NamedTuple):
    """An element that is open, with what holds for the text in it."""

    name: str
    box: int
    main: bool
    beside: bool


def _enter(around: Open, label: str, box: int) -> Open:
    name, *names = label.split(" ")
    plain = name not in ("html", "body") and not BESIDE_NAMES.isdisjoint(names)
    return Open(name, box, around.main or name in MAIN_TAGS,
                around.beside or name in BESIDE_TAGS or plain or (name == "header" and not around.main))


class Block(NamedTuple):
    """A block of text, the box that it stands in, and how many of its characters are links."""

    box: int
    text: str
    links: int


def page_blocks(source: str) -> tuple[list[Block], dict[tuple[int, str], int]]:
    """Blocks of text that are not plainly beside the article, and how often each box, named (parent, label), was opened.

    Elements of the same label in the same box are one box.
    """
    boxes, times = {(-1, ""): 0}, [1]
    stack, found_blocks, block = [Open("", 0, False, False)], [], []
    leaf, at, inline, size = "", 0, "", {"": 0, "a": 0, "control": 0}

    def add(piece: str) -> None:
        block.append(piece)
        size[inline] += len(piece.strip())

    def close() -> None:
        text = " ".join(html.unescape("".join(block)).split())
        if text and (size[""] or size["a"]):
            own = _enter(stack[-1], leaf, stack[-1].box) if leaf else stack[-1]
            if not own.beside:
                found_blocks.append(Block(own.box, text, len(text) * size["a"] // sum(size.values())))
        block.clear()
        size.update({"": 0, "a": 0, "control": 0})

    for found in MARKUP.finditer(source):
        add(source[at:found.start()])
        at = found.end()
        name = (found[3] or "").lower()
        if name in CONTAINERS:
            close()
            leaf = inline = ""
            if found[2]:
                k = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].name == name), len(stack))
                del stack[k:]
                continue
            while stack[-1].name in ENDED.get(name, ()):
                stack.pop()
            label, around = _label(name, found[4]), stack[-1]
            box = around.box
            if not (label in PARTS or (label in LISTS and around.main)):
                box = boxes.setdefault((box, label), len(boxes))
                if box == len(times):
                    times.append(0)
                times[box] += 1
            stack.append(_enter(around, label, box))
        elif name in LEAVES:
            close()
            leaf, inline = "" if found[2] else _label(name, found[4]), ""
        elif name == "a" or name in CONTROLS:
            inline = "" if found[2] else "a" if name == "a" else "control"
        elif name == "br":
            block.append(" ")
    add(source[at:])
    close()
    return found_blocks, dict(zip(boxes, times, strict=True))


def page_layout(blocks: list[Block], boxes: dict[tuple[int, str], int]) -> tuple[list[tuple[int, str]], dict[int, int]]:
    """The boxes around a page's blocks, in an order that does not depend on theirs, and the new number of each."""
    names, used = list(boxes), set()
    for box in {b.box for b in blocks}:
        while box >= 0 and box not in used:
            used.add(box)
            box = names[box][0]
    inner = defaultdict(list)
    for box in sorted(used, key=lambda b: names[b][1], reverse=True):
        inner[names[box][0]].append(box)
    layout, number, todo = [], {-1: -1}, inner[-1]
    while todo:
        box = todo.pop()
        number[box] = len(layout)
        layout.append((number[names[box][0]], names[box][1]))
        todo += inner[box]
    return layout, number


class Slot(NamedTuple):
    """An element of a wrapper, added up over the pages that have it. Each comes after the one around it."""

    parent: int
    label: str
    pages: int
    chars: int  # directly in it
    inner: int  # in it and the elements in it
    links: int  # of ``inner``
    prose: int  # of ``chars``, in blocks that end like sentences
    literal: bool  # all of these pages, which are not copies of each other, have the same text here


def article_slots(slots: list[Slot]) -> list[int]:
    """The slots of a page's wrapper that hold its article.

    Where ``article`` or ``main`` marks it, what is marked stays. Elsewhere the article is the innermost element with over
    half of the text around it, and all other slots of running text; what all pages share is template.
    """
    beside, main, article = [], [], []
    for slot in slots:
        name, *names = slot.label.split(" ")
        around = slot.parent
        main.append(name in MAIN_TAGS or (around >= 0 and main[around]))
        article.append(name == "article" or (around >= 0 and article[around]))
        small = slot.inner * slots[0].pages * 2 < slots[0].inner * slot.pages  # under half of an average page
        hinted = name not in ("html", "body", *MAIN_TAGS) and not HINTS.isdisjoint(w for n in names for w in re.split("[-_]+", n))
        told = slot.literal or slot.links * 2 >= slot.inner
        beside.append((around >= 0 and beside[around]) or (name in ("form", "fieldset") and small)
                      or (hinted and (told or (small and not article[-1]))))
    open_ = [k for k, slot in enumerate(slots) if slot.chars and not beside[k]]
    if any(main[k] for k in open_):
        return [k for k in open_ if main[k]]

    average = [slot.chars / slot.pages for slot in slots]
    template = {k for k in open_ if slots[k].literal}
    if sum(average[k] for k in template) * 2 > sum(average[k] for k in open_):
        template = set()  # pages that differ in little else than their surroundings
    core = 0
    for k, slot in enumerate(slots):
        if slot.parent == core and not beside[k] and slot.inner * slots[core].pages * 2 > slots[core].inner * slot.pages:
            core = k
    in_core = [k == core for k in range(len(slots))]
    for k, slot in enumerate(slots):
        in_core[k] |= slot.parent >= 0 and in_core[slot.parent]
    return [k for k in open_ if k not in template
            and (in_core[k] or (slots[k].prose * 2 >= slots[k].chars and slots[k].links * 2 < slots[k].inner))]


def _hash(value: bytes) -> int:
    return int.from_bytes(hashlib.md5(value).digest()[:8], signed=True)


def _read(host: str | None, source: str | None) -> tuple[bytes, list[tuple[int, str]], list[Block], list[int]]:
    """A page's layout, as a hash with the host and as boxes, its blocks, and how often each box was opened."""
    blocks, boxes = page_blocks(source or "")
    layout, number = page_layout(blocks, boxes)
    times = dict(zip((number.get(k) for k in range(len(boxes))), boxes.values(), strict=True))
    return (hashlib.md5(json.dumps([host, layout]).encode()).digest(), layout, [b._replace(box=number[b.box]) for b in blocks],
            [times[k] for k in range(len(layout))])


# What is added up for each slot: sums, then greatest values, then least values.
SUMS, GREATEST, LEAST = ("pages", "chars", "inner", "links", "prose"), ("times", "high", "page_high"), ("low", "page_low")
KEY = "layout binary, box int, parent int, label string, host string, slot binary"
KEYS = [k.split(" ")[0] for k in KEY.split(", ")]
MEASURED = f"{KEY}, {', '.join(f'{c} long' for c in SUMS + GREATEST + LEAST)}"


def _page_slots(layout: list[tuple[int, str]], blocks: list[Block], times: list[int]) -> list[tuple[int, ...]]:
    """The values of one page for each of its boxes, in the order of ``MEASURED``."""
    chars, inner, links, prose = ([0] * len(layout) for _ in range(4))
    texts = [[] for _ in layout]
    for box, text, linked in blocks:
        chars[box] += len(text)
        inner[box] += len(text)
        links[box] += linked
        prose[box] += len(text) if SENTENCE.search(text) else 0
        texts[box].append(text)
    marks = [_hash("\n".join(t).encode("utf-8", "surrogatepass")) for t in texts]
    for box in range(len(layout) - 1, 0, -1):
        parent = layout[box][0]
        inner[parent] += inner[box]
        links[parent] += links[box]
    page = _hash(json.dumps(marks).encode())
    return [(1, chars[k], inner[k], links[k], prose[k], times[k], marks[k], page, marks[k], page) for k in range(len(layout))]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The slots of this task's pages, added up by layout."""
    kinds = {"binary": pa.binary(), "int": pa.int32(), "string": pa.string(), "long": pa.int64()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split(" ") for c in MEASURED.split(", "))])
    seen: dict[tuple, tuple] = {}

    def batch() -> pa.RecordBatch:
        rows = [(*key, *values) for key, values in seen.items()]
        seen.clear()
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    sums, greatest = len(SUMS), len(SUMS + GREATEST)
    for part in slices(batches):
        for host, source in zip(part["host"].to_pylist(), part["text"].to_pylist(), strict=True):
            key, layout, blocks, times = _read(host, source)
            slots = []
            for k, (own, (parent, label)) in enumerate(zip(_page_slots(layout, blocks, times), layout, strict=True)):
                slots.append(hashlib.md5((slots[parent] if k else (host or "").encode()) + label.encode("utf-8", "replace")).digest())
                place = key, k, parent, label.encode("utf-8", "replace").decode(), host, slots[k]
                old = seen.get(place)
                seen[place] = own if old is None else (
                    *(a + b for a, b in zip(old[:sums], own[:sums], strict=True)),
                    *map(max, old[sums:greatest], own[sums:greatest]), *map(min, old[greatest:], own[greatest:]))
        if len(seen) > HELD_SLOTS:
            yield batch()
    yield batch()


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chosen = [article_slots([Slot(*(s[f] for f in Slot._fields)) for s in slots]) for slots in batch["slots"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["layout"], pa.array(chosen, pa.list_(pa.int32()))], names=["layout", "chosen"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's layout and blocks."""
    kind = pa.list_(pa.struct([("box", pa.int32()), ("text", pa.string())]))
    for part in slices(batches):
        keys, out = [], []
        for host, source in zip(part["host"].to_pylist(), part["text"].to_pylist(), strict=True):
            key, _, blocks, _ = _read(host, source)
            keys.append(key)
            out.append([{"box": b.box, "text": b.text} for b in blocks])
        yield pa.RecordBatch.from_arrays([part["row"], pa.array(keys, pa.binary()), pa.array(out, kind)],
                                         names=["row", "layout", "blocks"])


def _sources(pages: DataFrame, url: str, source: str) -> DataFrame:
    return pages.select(url_parts(F.col(f"`{url}`"))[0].alias("host"), F.col(f"`{source}`").alias("text"))


def _merged(measured: DataFrame, *keys: str) -> DataFrame:
    return measured.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in SUMS), *(F.max(c).alias(c) for c in GREATEST),
                                       *(F.min(c).alias(c) for c in LEAST))


def _literal() -> Column:
    return (F.col("low") == F.col("high")) & (F.col("page_low") != F.col("page_high")) & (F.col("chars") > 0)


def infer_wrappers(pages: DataFrame, *, url: str = "url", source: str = "html") -> DataFrame:
    """The wrapper of each host, one row per element: host, slot, parent (the slot around it), label, pages, optional,
    repeated, literal.

    An element is optional if some page with the element around it lacks it, and repeated if a page has it more than
    once there. Its text is literal if all its pages share it. Elements plainly beside an article are left out.
    """
    ship_package(pages.sparkSession)
    measured = _sources(pages, url, source).mapInArrow(_measure, MEASURED)
    layouts = stored(_merged(measured, *KEYS), "layouts")
    around = layouts.select("layout", F.col("box").alias("parent"), F.col("slot").alias("around"))
    parents = layouts.select("layout", "parent", "slot").join(around, ["layout", "parent"]).select("slot", "around").distinct()
    slots = _merged(layouts, "host", "slot", "label")
    outer = slots.select(F.col("slot").alias("around"), F.col("pages").alias("most"))
    return slots.join(parents, "slot", "left").join(outer, "around", "left").select(
        "host", "slot", F.col("around").alias("parent"), "label", "pages",
        F.coalesce(F.col("pages") < F.col("most"), F.lit(False)).alias("optional"), (F.col("times") > 1).alias("repeated"),
        _literal().alias("literal"))


def extract_pages(pages: DataFrame, *, url: str = "url", source: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the article of each page, to the columns ``keep`` (by default all).

    Character references are decoded, white space within a block becomes one space, and blocks are joined by line
    breaks. Null or empty html and pages without an article give an empty text. Pages whose url has no host count as one
    host. Each page is joined, by its layout, to its own part of the host's wrapper only.
    """
    ship_package(pages.sparkSession)
    columns = [c for c in (pages.columns if keep is None else keep) if c != "text"]
    rows = pages.select(F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in columns)).alias("row"),
                        url_parts(F.col(f"`{url}`"))[0].alias("host"), F.col(f"`{source}`").alias("text"))
    layouts = stored(_merged(_sources(pages, url, source).mapInArrow(_measure, MEASURED), *KEYS), "layouts")
    slots = _merged(layouts, "slot").withColumn("literal", _literal())
    parts = layouts.select("layout", "box", "parent", "label", "slot").join(slots, "slot")
    wrappers = parts.groupBy("layout").agg(F.sort_array(F.collect_list(F.struct("box", *Slot._fields))).alias("slots"))
    wrappers = stored(wrappers.mapInArrow(_choose, "layout binary, chosen array<int>"), "wrappers")

    schema = rows.select("row", F.lit(b"").alias("layout"), F.expr("array(struct(0 as box, '' as text))").alias("blocks")).schema
    found = rows.mapInArrow(_blocks, schema).join(wrappers, "layout", "left")
    own = F.filter("blocks", lambda b: F.array_contains("chosen", b["box"]))
    text = F.coalesce(F.array_join(own["text"], "\n"), F.lit(""))
    return found.select(*(F.col("row").getField(c).alias(c) for c in columns), text.alias("text"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    found = extract_pages(spark.read.parquet(f"{folder}/pages.parquet"), keep=["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))
