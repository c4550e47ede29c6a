"""Main text of web pages by the template that a host's pages share.

Elements are told apart by their path.  Those that a good part of a host's
pages hold form its template and nest as their paths do, and so do blocks of
text that most pages repeat, after Arasu and Garcia-Molina, "Extracting
structured data from web pages" (2003).  The text between them is what differs
from page to page.  Of that, a page's main text is what lies in the innermost
template element that encloses the bulk of it and every main headline.

Names such as "related" mark clutter only where the host's pages repeat the
element; those for comments, adverts and cookie notices do so on any page.  No
name takes out an element that holds most of the text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection, Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsurge.llm.tables import store
from wordsurge.llm.url_rules import url_parts
from wordsurge.operators.joins import broadcast_if_small

# Comments, elements whose content is no text, and tags; a tag may be cut off by the page's end or have an open quote.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)"
    r"|<[/a-zA-Z][^>]*(?:>|\Z)", re.S | re.I)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that never hold the article.
NOISE_TAGS = frozenset("head nav header footer aside form menu dialog button select object".split())
# Words in a class, id or role that mark such an element, if the host's pages repeat it.
NOISE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs header masthead footer notice cookie cookies consent popup modal newsletter subscribe share sharing "
    "social related recommended comment comments reply replies disqus widget complementary contentinfo search login".split())
# Those of them that are never used for a part of an article.
SURE_NAMES = frozenset("ad ads advert adverts advertisement sponsored comment comments disqus cookie cookies consent".split())
# Names that only say what a wrapper goes with, like "has-sidebar", and elements too wide to be noise.
_GOES_WITH = re.compile(r"(?<![\w-])(?:has|with|without|no)-[\w-]+", re.I)
WIDE_TAGS = frozenset(("html", "body", "main"))
MAIN_TAGS = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
# Elements within a line of text; any other tag ends a block.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that pages often leave open; they never enclose a slot.
OPEN_TAGS = frozenset("p li dt dd tr td th thead tbody tfoot option".split())
# Share of a page's text that its main element encloses; an article or main element needs only half.
BULK = 0.8
# An element belongs to the template if at least one page in so many holds it, and at least two do.
ONE_IN = 10
# Text is repeated if most pages hold it, and at least so many: two pages may share a line by chance.
REPEATS = 3
# What is counted for a host: main elements, elements with a clutter name, sections with one, blocks of text.
SLOT, CLUTTER, SECTION, TEXT = range(4)


class Element(NamedTuple):
    """An open element; ``path`` is 0 for html and body, ``named`` is 0 without a clutter name, which may be ``sure``."""

    tag: str
    start: int
    path: int
    named: int
    sure: bool
    noise: bool


Block = tuple[str, tuple[Element, ...]]


@lru_cache(1 << 16)
def _number(text: str) -> int:
    """A 64-bit hash that is the same in every process."""
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


@lru_cache(1 << 14)
def _element(tag: str, attributes: str, inside: bool) -> tuple[str, bool, bool]:
    """An element's name with its class, id and role, and whether these have a clutter word, or a sure one.

    Words with digits mostly number the page or its parts, so they are left
    out.  ``inside`` an article, a header is the article's own.
    """
    if tag in WIDE_TAGS or tag in MAIN_TAGS or tag in HEADINGS or not attributes:
        return tag, False, False
    names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMED.finditer(attributes)}
    steady = [f"{k}={w}" for k, v in sorted(names.items()) for w in sorted(v.split()) if not re.search(r"\d", w)]
    words = set(re.split(r"[^a-z]+", _GOES_WITH.sub(" ", " ".join(names.values())).lower())) - ({"header"} if inside else set())
    return " ".join([tag, *steady]), not NOISE_NAMES.isdisjoint(words), not SURE_NAMES.isdisjoint(words)


def walk(page: str) -> Iterator[tuple[str, list[Element], bool]]:
    """Stretches of text with the open elements around them and whether a block
    ends before the stretch."""
    stack: list[Element] = []
    at, ended = 0, True
    for mark in _MARKUP.finditer(page):
        if mark.start() > at:
            yield page[at:mark.start()], stack, ended
            ended = False
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            yield " ", stack, ended
            ended = False
        ended |= tag not in INLINE_TAGS
        if tag in VOID_TAGS or tag in OPEN_TAGS or tag in INLINE_TAGS:
            continue
        if not mark[2]:
            inside = any(open_.tag in MAIN_TAGS for open_ in stack)
            name, named, sure = _element(tag, mark[4], inside)
            above = stack[-1].path if stack else 0
            path = above if tag in ("html", "body") else _number(f"{above} {name}")
            stack.append(Element(tag, at, path, _number(name) if named else 0, sure, tag in NOISE_TAGS and not (inside and tag == "header")))
        elif any(tag == open_.tag for open_ in stack):
            while stack.pop().tag != tag:
                pass
    if at < len(page):
        yield page[at:], stack, ended


def read_blocks(page: str) -> list[Block]:
    """Blocks of text, outside elements that never hold the article, with the open elements around them."""
    found: list[tuple[list[str], tuple[Element, ...]]] = []
    for part, stack, new in walk(page):
        if new:
            found.append(([], tuple(stack)))
        found[-1][0].append(part)
    texts = ((" ".join(html.unescape("".join(parts)).split()), around) for parts, around in found
             if not any(e.noise for e in around))
    return [(text, around) for text, around in texts if text]


def _size(blocks: list[Block]) -> int:
    return sum(len(text) for text, _ in blocks)


def _enclosing(blocks: list[Block], share: float) -> list[Element]:
    """Elements around more than ``share`` of the text and around every main headline, outermost first."""
    chars: Counter[Element] = Counter()
    heads: Counter[Element] = Counter()
    all_heads = 0
    for text, around in blocks:
        head = any(e.tag == "h1" for e in around)
        all_heads += head
        for e in around:
            chars[e] += len(text)
            heads[e] += head
    least = share * _size(blocks)
    return sorted((e for e, n in chars.items() if n > least and heads[e] == all_heads), key=lambda e: e.start)


def _main_elements(blocks: list[Block]) -> list[Element]:
    """Elements that may be the page's main one: no other element has their path."""
    bulk = set(_enclosing(blocks, BULK))
    places = Counter(e.path for e in {e for _, around in blocks for e in around})
    return [e for e in _enclosing(blocks, 0.5) if e.path and places[e.path] == 1 and (e in bulk or e.tag in MAIN_TAGS)]


def _observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host, kind and item: pages that hold it, and pages on which it encloses the main text."""
    for batch in batches:
        seen: dict[tuple[str, int, int], list[int]] = {}

        def count(host: str, kind: int, item: int, main: bool) -> None:
            total = seen.setdefault((host, kind, item), [0, 0])
            total[0] += 1
            total[1] += main

        for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
            blocks = read_blocks(page.as_py() or "")
            wide = {e.named for e in _enclosing(blocks, 0.5)}
            named = {e.named: e.tag for _, around in blocks for e in around if e.named}
            for item, tag in named.items():
                count(host, SECTION if tag == "section" else CLUTTER, item, item in wide)
            blocks = [(text, around) for text, around in blocks if all(not e.named or e.named in wide for e in around)]
            main = {e.path for e in _main_elements(blocks)}
            for path in {e.path for _, around in blocks for e in around if e.path}:
                count(host, SLOT, path, path in main)
            for text in {text for text, _ in blocks}:
                count(host, TEXT, _number(text), False)
        rows = list(seen.items())
        yield pa.RecordBatch.from_arrays([
            pa.array([k[0] for k, _ in rows], pa.string()), pa.array([k[1] for k, _ in rows], pa.int32()),
            pa.array([k[2] for k, _ in rows], pa.int64()), *[pa.array([v[i] for _, v in rows], pa.int64()) for i in range(2)],
        ], names=["host", "kind", "item", "pages", "main"])


def templates(pages: DataFrame) -> DataFrame:
    """(host, slots, clutter, fixed): main elements, clutter and repeated text of each host's pages.

    ``pages`` has host and html.
    """
    seen = pages.mapInArrow(_observe, "host string, kind int, item long, pages long, main long")
    # Leaving out here what few pages hold keeps the rows few.
    items = seen.groupBy("host", "kind", "item").agg(F.sum("pages").alias("pages"), F.sum("main").alias("main")).where(
        (F.col("kind") != TEXT) | (F.col("pages") >= REPEATS))
    size = store(pages.where("length(html) > 0").groupBy("host").agg(F.count("*").alias("all")), "page-hosts")
    kind, often = F.col("kind"), (F.col("pages") * ONE_IN >= F.col("all")) & (F.col("pages") >= F.least(F.col("all"), F.lit(2)))
    mostly = 2 * F.col("main") > F.col("pages")
    # The only page of a host cannot show that a section is repeated.
    rules = {"slots": (kind == SLOT) & often & mostly,
             "clutter": ((kind == CLUTTER) | ((kind == SECTION) & (F.col("all") > 1))) & often & ~mostly,
             "fixed": (kind == TEXT) & (2 * F.col("pages") > F.col("all"))}
    known = items.join(broadcast_if_small(size), "host").where(rules["slots"] | rules["clutter"] | rules["fixed"])
    return known.groupBy("host").agg(*[F.collect_list(F.when(rule, F.col("item"))).alias(name) for name, rule in rules.items()])


def _differing(blocks: list[Block], fixed: Collection[int]) -> list[Block]:
    """``blocks`` without repeated text, but with repeated headings of differing text.

    A page that repeats most of its text may be a copy of others.  It loses only
    what stands in elements without any differing text, such as a long notice,
    and a page without differing text loses nothing.
    """
    if not fixed:
        return blocks
    new = [_number(text) not in fixed for text, _ in blocks]
    if not any(new):
        return blocks
    keep = new.copy()
    for i in range(len(blocks) - 2, -1, -1):
        # A heading introduces what follows it under the same parent, perhaps after another heading.
        around = blocks[i][1]
        parent = next((around[:k] for k, e in enumerate(around) if e.tag in HEADINGS), None)
        keep[i] |= keep[i + 1] and parent is not None and blocks[i + 1][1][:len(parent)] == parent
    if 2 * _size([block for block, differs in zip(blocks, new) if differs]) < _size(blocks):
        holding = {e for (_, around), differs in zip(blocks, new) if differs for e in around}
        keep = [kept or not around or around[-1] in holding for kept, (_, around) in zip(keep, blocks)]
    return [block for block, kept in zip(blocks, keep) if kept]


def main_text(page: str | None, slots: Collection[int] = (), clutter: Collection[int] = (), fixed: Collection[int] = ()) -> str:
    """The main text of a page by its host's template, one block a line."""
    blocks = read_blocks(page or "")
    wide = set(_enclosing(blocks, 0.5))
    blocks = [(text, around) for text, around in blocks if not any(e.named and (e.named in clutter or e.sure and e not in wide) for e in around)]
    found = _differing(blocks, fixed)
    if main := [e for e in _main_elements(found) if e.path in slots]:
        found = _differing([block for block in blocks if main[-1] in block[1]], fixed)
    return "\n".join(text for text, _ in found)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``.

    Needs url and html.  Menus, headers, footers, sidebars, notices, adverts,
    forms, scripts, comments, markup and text that most pages of a host repeat
    are left out.  White space inside a block becomes one space, character
    references are decoded, and blocks are joined by line feeds.  A null or
    empty page has an empty text.  Pages without a host share a template.  A
    column named text is replaced.
    """
    host = url_parts(F.col("url"))[0]
    kept = [c for c in pages.columns if c != "text"]
    parts = ["slots", "clutter", "fixed"]
    known = templates(pages.select(host.alias("host"), "html"))
    known = broadcast_if_small(store(known.select(F.col("host").alias("_host"), *parts), "page-templates"))
    rows = pages.select(*[pages[c].alias(f"c{i}") for i, c in enumerate(kept)], "html", host.alias("_of")).join(
        known, F.col("_of") == F.col("_host"), "left").select(*[f"c{i}" for i in range(len(kept))], "html", *parts)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            template = zip(*[batch.column(len(kept) + 1 + i) for i in range(len(parts))])
            texts = [main_text(page.as_py(), *[frozenset(part.as_py() or ()) for part in of])
                     for page, of in zip(batch.column(len(kept)), template)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], pa.array(texts, pa.string())],
                                             names=[str(i) for i in range(len(kept) + 1)])

    types = [pages.schema[c].dataType.simpleString() for c in kept] + ["string"]
    return rows.mapInArrow(extract, ", ".join(f"`{i}` {t}" for i, t in enumerate(types))).toDF(*kept, "text")
