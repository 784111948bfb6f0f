"""Main text of web pages by a site style tree.

Pages of a host share their frame: menus, notices, adverts.  Merging all pages
of the host into one tree shows which branches these are.  A node of the tree
is an element, named by the tags and classes on the way to it.  Its importance
is the greater of two entropies over the host's pages, both 1 at most:

* presentation: how evenly the pages spread over the different sequences of
  tags inside the node's blocks;
* content: how few pages share the same block of text there.

The fewer pages a host has, the closer its importances are moved to 0.5.
Blocks below ``LEAST`` are removed, the rest is the text.

The markup has its say as well.  The page's article is its largest ``<article>``
or ``<main>``.  An element that names a part of the frame, such as ``<nav>``,
``<header>`` or the class ``sidebar``, goes if it doesn't hold the article, and
says nothing if it does.  (On pages without article: if it doesn't hold most of
the text.)  Other blocks gain importance inside the article and lose it outside.
Inside, plain headings, paragraphs and lists belong to the node of the container
around them, so a heading that every page repeats stays with its text, but
a repeated notice in a container of its own goes.  The article keeps its ``<h1>``.

Exact copies of a page count once in the tree, so they don't make an article
look like a menu.  A null url belongs to the host with an empty name; a null
or empty page has an empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from decennial.llm.common import stored, utf8, with_row_ids
from decennial.llm.notes import write_notes
from decennial.llm.url_filter import host_and_path

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NOT_TEXT = frozenset("iframe noscript script style svg template title object math".split())
FLOW = frozenset("blockquote dd dl dt figcaption figure li ol p pre table tbody td tfoot th thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE = frozenset("article main".split())
FRAME = frozenset("aside button dialog footer form header menu nav select textarea".split())
# Classes, ids and roles that name a part of the frame, by themselves or joined to each other and to a place.
FRAME_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer form header masthead menu modal nav navbar navigation newsletter notice "
    "notification pagination popup promo promotion related search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split())
PLACE_WORDS = frozenset("area bar block bottom box container global left list main page primary right secondary section "
                        "site slot top wrap wrapper".split())
# An element that ends when the next of its kind starts, unless a container lies between.
REPEATED = frozenset("dd dt li option p td th tr".split())
CONTAINERS = frozenset("article aside body div dl footer form header main nav ol section table ul".split())

# What the markup adds to a block's importance.
FRAMED, OUTSIDE, OPEN, INSIDE, TITLE = -1.0, -0.45, 0.0, 0.2, 1.0
LEAST = 0.3
FEW_PAGES = 2           # at so many pages the tree counts half


def _names_frame(names: list[str]) -> bool:
    parts = [set(re.split(r"[-_\d]+", name)) - {""} for name in names]
    return any(words & FRAME_WORDS and words <= FRAME_WORDS | PLACE_WORDS for words in parts)


class _Element:
    """An open or closed element: its parent, name in the tree, and length of text."""

    __slots__ = ("tag", "parent", "name", "plain", "frame", "hidden", "size")

    def __init__(self, tag: str, parent: _Element | None, names: str):
        self.tag, self.parent, self.size = tag, parent, 0
        self.name = f"{tag}.{re.sub(r'[0-9]+', '0', names)}" if names else tag
        self.plain = tag in HEADINGS or tag in FLOW and not names
        self.hidden = tag in NOT_TEXT or parent is not None and parent.hidden
        self.frame = tag in FRAME or bool(names) and tag not in ("html", "body", *ARTICLE) and _names_frame(names.split())

    def line(self) -> Iterator[_Element]:
        """The element and all that it lies in."""
        element = self
        while element is not None:
            yield element
            element = element.parent


class _Page(HTMLParser):
    """The blocks of a page: place in the tree, markup, tags inside, and text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[_Element, str, str]] = []
        self.root = _Element("page", None, "")
        self.open: list[_Element] = []
        self.articles: list[_Element] = []
        self.text: list[str] = []
        self.tags: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()
        article = self._article()
        half = sum(len(text) for _, _, text in self.found) / 2
        around = set(article.line()) if article else {e for e in self._elements() if e.size > half}
        self.blocks = [(*self._place(element, article, around), style, text) for element, style, text in self.found]

    def _elements(self) -> set[_Element]:
        return {e for element, _, _ in self.found for e in element.line()}

    def _article(self) -> _Element | None:
        """The largest article; ``main`` only if most of its text lies in no article."""
        for element, _, text in self.found:
            for e in element.line():
                e.size += len(text)
        framed = lambda a: any(e.frame and e.tag not in ("form", "header") for e in a.line())
        rank = lambda a: (not framed(a), a.size * (2 if a.tag == "article" else 1))
        return max((a for a in self.articles if a.size), key=rank, default=None)

    def _place(self, element: _Element, article: _Element | None, around: set[_Element]) -> tuple[str, float]:
        """The block's node in the tree, and what its markup adds to the importance."""
        line = list(element.line())
        inside = article in line
        title = inside and any(e.tag == "h1" for e in line)
        if any(e.frame and e not in around and not (title and e.tag == "header") for e in line):
            markup = FRAMED
        else:
            markup = TITLE if title else INSIDE if inside else OUTSIDE if article else OPEN
        return "/".join(e.name for e in reversed(line) if e.tag not in INLINE and not (inside and e.plain)), markup

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.found.append((self.open[-1] if self.open else self.root, " ".join(self.tags), text))
        self.text, self.tags = [], []

    def _close_to(self, depth: int) -> None:
        if any(e.tag not in INLINE for e in self.open[depth:]):
            self._end_block()
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in REPEATED:
            for depth in range(len(self.open) - 1, -1, -1):
                if self.open[depth].tag == tag:
                    self._close_to(depth)
                if depth >= len(self.open) or self.open[depth].tag in CONTAINERS:
                    break
        if tag in INLINE or tag in VOID:
            self.tags.append(tag)
            if tag in ("br", "hr"):
                self.text.append(" ")
        else:
            self._end_block()
        if tag in VOID:
            return
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        self.open.append(_Element(tag, self.open[-1] if self.open else self.root, names))
        if tag in ARTICLE:
            self.articles.append(self.open[-1])

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth].tag == tag:
                self._close_to(depth)
                return
            if tag in INLINE and self.open[depth].tag not in INLINE:
                return
        if tag not in INLINE:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self.open or not self.open[-1].hidden:
            self.text.append(data)


def _number(*parts: object) -> int:
    return xxh64_intdigest("\n".join(map(str, parts)).encode("utf-8", "replace"))


def _page(html: bytes | None) -> _Page:
    return _Page((html or b"").decode("utf-8", "replace"))


def _tree_rows(pages: DataFrame) -> DataFrame:
    """For every block of ``pages`` (_row, host, html) that is no named part of the frame its
    node and markup, and hashes of the page, of the tags inside the block, and of its text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, markups, numbers = [], [], []
            for row, html in enumerate(utf8(batch.column(2))):
                page = xxh64_intdigest(html or b"", 42)
                for place, markup, style, text in _page(html).blocks:
                    if markup != FRAMED:
                        rows.append(row)
                        markups.append(markup)
                        numbers.append((_number(place, markup), page, _number(style), _number(text)))
            columns = np.array(numbers, np.uint64).reshape(-1, 4).view(np.int64).T
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array(markups, pa.float64()),
                 *[pa.array(np.ascontiguousarray(c)) for c in columns]],
                names=["_row", "host", "markup", "node", "page", "style", "text"])

    return pages.select("_row", "host", "html").mapInArrow(
        run, "_row bigint, host string, markup double, node bigint, page bigint, style bigint, text bigint")


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """``_row`` and ``node`` for every node of low importance that a page has, from a table of
    ``_row``, ``host`` and ``html``."""
    rows = stored(_tree_rows(pages), "tree-rows")
    blocks = stored(rows.groupBy("host", "node", "markup", "style", "text", "page").agg(F.count("*").alias("n"))
                    .groupBy("host", "node", "markup", "style", "text").agg(F.count("*").alias("pages")), "page-blocks")
    size = rows.groupBy("host").agg(F.count_distinct("page").cast("double").alias("pages"))
    size = size.withColumn("log_pages", F.log("pages"))
    texts = (blocks.groupBy("host", "node", "markup", "text").agg(F.log(F.sum("pages")).alias("log_uses"))
             .groupBy("host", "node", "markup").agg(F.avg("log_uses").alias("log_uses")))
    styles = (blocks.groupBy("host", "node", "style").agg(F.sum("pages").cast("double").alias("n"))
              .groupBy("host", "node").agg(F.sum("n").alias("total"), F.sum(F.col("n") * F.log("n")).alias("n_log_n")))
    content = F.coalesce(1 - F.try_divide("log_uses", "log_pages"), F.lit(1.0))
    presentation = F.coalesce(F.try_divide(F.log("total") - F.col("n_log_n") / F.col("total"), F.log("total")), F.lit(1.0))
    trust = F.col("pages") / (F.col("pages") + FEW_PAGES)
    low = (texts.join(styles, ["host", "node"]).join(size, "host")
           .where(0.5 + (F.greatest(content, presentation) - 0.5) * trust + F.col("markup") < LEAST).select("host", "node"))
    return rows.select("_row", "host", "node").distinct().join(stored(low, "low-nodes"), ["host", "node"]).select("_row", "node")


def main_text(pages: DataFrame, keep: list[str], url: str = "url", html: str = "html") -> DataFrame:
    """The ``keep`` columns of every page, and its main ``text``."""
    kept = [F.col(c).alias(f"_{i}") for i, c in enumerate(keep)]
    numbered = with_row_ids(pages.select(*kept, host_and_path(F.col(url))[0].alias("host"),
                                         F.col(html).cast("binary").alias("html")), "numbered-pages")
    low = write_notes(unimportant_nodes(numbered), "_row", "unimportant-nodes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, end, notes = low.find(batch.column("_row").to_numpy())
            nodes = notes.column("node").to_numpy().view(np.uint64)
            texts = []
            for a, b, html in zip(first, end, utf8(batch.column("html")), strict=True):
                removed = set(nodes[a:b].tolist())
                texts.append(" ".join(text for place, markup, _, text in _page(html).blocks
                                      if markup != FRAMED and _number(place, markup) not in removed))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(texts, pa.string())],
                                             names=[*keep, "text"])

    rows = numbered.select(*[f"_{i}" for i in range(len(keep))], "_row", "html")
    return rows.mapInArrow(run, StructType(pages.select(*keep).schema.fields + StructType.fromDDL("text string").fields))
