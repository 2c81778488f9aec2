"""The main text of web pages, freed from their site's template.

Menus, footers and boxes repeat from page to page of a site, articles do
not.  So each page is cut into its element subtrees, every subtree is hashed,
and Spark counts for each host in how many different articles it occurs.
Subtrees found in several of them belong to the template and are deleted.

Sites with a few pages show no repetition; there, and for boxes that differ
on every page, the role that HTML gives an element decides: navigation,
footers, asides, forms, and elements whose class or id names an advert,
a notice, a sidebar or reader comments.

Paragraphs, headings and list items inside an ``article`` or ``main`` element
are never template, however often they are quoted or copied.  On a page without
one, the smallest element that holds most of the text takes its place.
"""

from __future__ import annotations

import html as entities
import re
import sys
from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse.llm.frames import with_arrow_columns
from weekpulse.sources.tables import read_table
from weekpulse.sources.zones import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A subtree is template when it occurs in so many different articles of its host, however large the host is.
LEAST_ARTICLES = 3

# A comment, a declaration, or the beginning of a tag, with its attributes if they are few and short.
TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][\w:-]*+)(?:((?:[^>"']{1,256}+|"[^"]{0,256}"|'[^']{0,256}'){0,20}+)>)?)""", re.S
)
UNQUOTED = re.compile(r"""[^>"']*+""")
NAMES = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
WORDS = re.compile(r"[A-Za-z][a-z]*")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea noscript template iframe svg select object audio video canvas".split())
ASIDE = frozenset("nav footer aside form menu dialog button head".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
ARTICLE = frozenset("article main".split())
# Elements that hold the whole page, so no name can make them something beside the article.
WHOLE = frozenset("html body article main".split())
# Parts of a text, as opposed to boxes and whole lists.
ITEMS = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre dt dd td th tr caption figcaption".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre dt dd td th caption figcaption tr tbody table ul ol dl".split())
CLOSES_PARAGRAPH = frozenset(
    "p div article section main ul ol dl table h1 h2 h3 h4 h5 h6 blockquote pre form nav footer header aside hr figure address details fieldset".split()
)
CLOSES_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Words that name something other than the article.  A class or id counts if it has one of them and else only
# words of place or shape: "site-footer" does, "no-sidebar" and "comments-open" don't.
ASIDE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising adbox sponsor sponsored promo promotion banner cookie cookies consent gdpr notice popup modal
    overlay sidebar widget menu nav navbar navigation breadcrumb breadcrumbs pagination pager footer comment comments disqus replies respond share
    sharing social related recommended newsletter subscribe signup login toolbar masthead skip""".split()
)
PLACE_WORDS = frozenset(
    """site page main primary secondary left right top bottom inner outer wrap wrapper container box block area section list item items bar panel content
    global post posts article articles links link form text icons buttons button row col column group header the""".split()
)
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar".split())


class Element(NamedTuple):
    """A closed element: its run of text segments, its source range, and what is known of it."""

    first: int
    last: int
    start: int
    end: int
    aside: bool
    counted: bool
    item: bool


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE or (tag == "header" and not in_article):
        return True
    if not attributes:
        return False
    for name, value in NAMES.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower() if name.lower() != "class" and name.lower() != "id" else value.strip("\"'")
        if name in ("class", "id"):
            for words in () if tag in WHOLE else ({w.lower() for w in WORDS.findall(v)} for v in value.split()):
                if words <= ASIDE_WORDS | PLACE_WORDS and (words & ASIDE_WORDS or "header" in words and not in_article):
                    return True
        elif name == "role" and value in ASIDE_ROLES or name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        elif name == "style" and "display:none" in value.replace(" ", ""):
            return True
    return False


def _tag_end(page: str, at: int, failed: set[int]) -> int:
    """The place of the ``>`` that ends the tag whose attributes begin at ``at``, or -1.

    A ``>`` in a quoted value of any length does not count.  If a quote never
    closes, the first ``>`` ends the tag.  ``failed`` remembers the quotes
    that led there, so that no stretch of the page is read again for each tag.
    """
    i, opened = UNQUOTED.match(page, at).end(), []
    while i < len(page) and page[i] != ">":
        closing = -1 if i in failed else page.find(page[i], i + 1)
        opened.append(i)
        if closing < 0:
            break
        i = UNQUOTED.match(page, closing + 1).end()
    else:
        if i < len(page):
            return i
    failed.update(opened)
    return page.find(">", at)


def parse(page: str) -> tuple[list[str], list[Element]]:
    """Text segments in page order (a space where a block begins or ends) and all elements that could be template."""
    segments: list[str] = []
    elements: list[Element] = []
    article = False
    # Open elements: tag, first segment, source start, aside, holds the article, inside it.
    stack: list[list] = [["", 0, 0, False, False, False]]

    def close(end: int) -> None:
        nonlocal article
        tag, first, start, aside, holds, inside = stack.pop()
        if tag not in INLINE:
            segments.append(" ")
        if holds:
            stack[-1][4] = True
        if tag in ARTICLE:
            stack[-1][4] = article = True
        elif not holds and len(segments) > first and (aside or tag not in INLINE and not (inside and tag in PROSE)):
            elements.append(Element(first, len(segments), start, end, aside, tag not in ("html", "body", "head"), tag in ITEMS))

    at, n, last, failed = 0, len(page), page.rfind(">"), set()
    look = at
    while at < n:
        found = TAG.search(page, look)
        if not found:
            segments.append(page[at:])
            break
        tag, attributes, look = found[2], found[3], found.end()
        if tag and attributes is None:
            # Behind the last ">" there are no tags.
            if look > last:
                continue
            end = _tag_end(page, look, failed)
            attributes, look = page[look:end], end + 1
        if found.start() > at:
            segments.append(page[at : found.start()])
        at = look
        if not tag:
            continue
        tag = tag.lower()
        if found[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    while len(stack) > depth:
                        close(at if len(stack) == depth + 1 else found.start())
                    break
                if tag in INLINE and stack[depth][0] not in INLINE:
                    break
            continue
        if tag not in INLINE:
            segments.append(" ")
        if tag in VOID:
            continue
        if tag in RAW:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
                at = look = end.end() if end else n
            continue
        ended = {"p"} if tag in CLOSES_PARAGRAPH else CLOSES_ITSELF.get(tag, ())
        for depth in range(len(stack) - 1, 0, -1) if ended else ():
            if stack[depth][0] in ended:
                while len(stack) > depth:
                    close(found.start())
                break
            if stack[depth][0] not in INLINE and stack[depth][0] not in ended:
                break
        inside = stack[-1][5] or stack[-1][0] in ARTICLE
        stack.append([tag, len(segments), found.start(), _is_aside(tag, attributes, inside), False, inside])
    while len(stack) > 1:
        close(n)
    return segments, elements if article else _around_content(segments, elements)


def _around_content(segments: list[str], elements: list[Element]) -> list[Element]:
    """``elements`` without the paragraphs, headings and items inside the smallest one that holds most of the page's text."""
    own = [len(s.strip()) for s in segments]
    for e in elements:
        if e.aside:
            own[e.first : e.last] = [0] * (e.last - e.first)
    upto = [0, *accumulate(own)]
    large = [e for e in elements if not e.aside and not e.item and 2 * (upto[e.last] - upto[e.first]) > upto[-1]]
    if not large:
        return elements
    content = min(large, key=lambda e: e.end - e.start)
    return [e for e in elements if e.aside or not (e.item and content.start <= e.start and e.end <= content.end)]


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def subtree_hashes(page: str) -> tuple[int, list[int]]:
    """The hash of the page's text outside all asides, which stands for its article, and those of its subtrees."""
    segments, elements = parse(page)
    subtrees = {_hash(page[e.start : e.end]) for e in elements if e.counted}
    for e in elements:
        if e.aside:
            segments[e.first : e.last] = [""] * (e.last - e.first)
    return _hash(" ".join("".join(segments).split())), list(subtrees)


def extract(page: str, template: frozenset[int]) -> str:
    """The text outside all asides and template subtrees, with single spaces."""
    segments, elements = parse(page)
    for e in elements:
        if e.aside or template and e.counted and _hash(page[e.start : e.end]) in template:
            segments[e.first : e.last] = [""] * (e.last - e.first)
    return " ".join(entities.unescape("".join(segments)).split())


def host_of(url: Column) -> Column:
    """The lower-case host of a URL; empty if it has none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def _page_key(html: Column, low: str, high: str) -> list[Column]:
    """Two hashes that tell the sources of pages apart."""
    return [F.xxhash64(html).alias(low), F.xxhash64(F.lit(1), html).alias(high)]


def page_templates(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``host, low, high, template``: the hashes of a page's subtrees that recur across the articles of its host.

    A page is known by its host and the hashes of its source; one without
    such subtrees is left out.  Pages count by their text outside all asides,
    so copies of an article on one host count once.
    """

    def compute(column: pa.Array) -> Iterator[list[pa.Array]]:
        found = [subtree_hashes(page or "") for page in column.to_pylist()]
        yield [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.list_(pa.int64()))]

    sources = pages.select(host_of(F.col(url)).alias("host"), *_page_key(F.col(html), "low", "high"), F.col(html).alias("html")).where("host <> ''")
    cut = stored(with_arrow_columns(sources, "html", "article long, subtrees array<long>", compute, ["host", "low", "high"]), "subtrees")
    seen = cut.select("host", "article", F.explode("subtrees").alias("subtree")).distinct()
    common = seen.groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("articles")).where(F.col("articles") >= LEAST_ARTICLES)
    # A site may have any number of such subtrees, so they are dealt out and not gathered by host.
    own = cut.select("host", "low", "high", F.explode("subtrees").alias("subtree"))
    found = own.join(common.select("host", "subtree").hint("merge"), ["host", "subtree"])
    return found.groupBy("host", "low", "high").agg(F.sort_array(F.collect_set("subtree")).alias("template"))


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of each page: empty for a null, empty or textless page.

    Pages without a host are judged by the roles of their elements alone.
    """
    templates = stored(page_templates(pages, url, html), "templates").toDF("__host", "__low", "__high", "__template")
    keep = [c for c in (pages.columns if keep is None else keep) if c != "text"]
    sources = pages.select(*keep, F.coalesce(F.col(html), F.lit("")).alias("__html"), host_of(F.col(url)).alias("__host"), *_page_key(F.col(html), "__low", "__high"))
    joined = sources.join(templates, ["__host", "__low", "__high"], "left")
    inputs = joined.select(*keep, "__html", "__template")
    schema = inputs.select(*keep).schema.add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, frozenset[int]] = {}
        for batch in batches:
            texts = []
            for page, template in zip(batch.column(len(keep)), batch.column(len(keep) + 1)):
                values = template.values.to_numpy(zero_copy_only=False) if template.is_valid else np.zeros(0, np.int64)
                key = values.tobytes()
                if key not in known:
                    if len(known) > 1000:
                        known.clear()
                    known[key] = frozenset(values.tolist())
                texts.append(extract(page.as_py(), known[key]))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(texts, pa.string())], names=schema.names)

    return inputs.mapInArrow(run, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = extract_main_text(read_table(spark, folder, "pages"), keep=["page_id", "url"])
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
