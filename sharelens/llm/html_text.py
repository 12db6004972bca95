"""Main text of web pages: where text is dense and tags are few.

The standard library's parser streams through a page once and cuts it into
lines, one per block-level element. A line's density is its text outside links per tag,
on a logarithmic scale, smoothed over its neighbours with a Gaussian. Lines above
the page's threshold mark their region as content. Regions are the running text
of an article, main, div or section element, and each list, table or element whose
name makes it doubtful, such as ``share-buttons`` or ``market-share``.

Marked regions are the main text. So are the short lines and lists that stand in
one article or div with them, and short text between them, but neither lists of
links nor doubtful elements that are not dense themselves. Elements that declare
themselves to be something else (navigation, footers, adverts, forms, comments and
so on) never are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre search section summary table tbody tfoot "
    "thead title tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SPACES = frozenset("br td th wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLES = frozenset("article main".split())
HOLDERS = frozenset("body center div section".split())
LISTS = frozenset("dl ol table ul".split())
# Elements that may stand in a head; anything else ends it.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
# Elements that hold no article text.
OUTSIDE = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe menu nav noscript object script search select "
    "style svg template textarea title video".split()
)
OUTSIDE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
# Classes and ids that say the same about a div or section. As a part of a longer name they only raise a doubt.
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Reader comments are as dense as an article, so for them a part of the name is enough.
COMMENT_NAMES = frozenset("comment comments disqus".split())
NAME_WORDS = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
# Share of the page's usual density, taken over its characters, that a line of content has.
DENSE = 0.6
# Characters a tag from which on text counts as equally dense, so that one very long line outdoes no paragraph.
FULL = 100


class Element(NamedTuple):
    """An open element and what it means for the text in it."""

    tag: str
    number: int = 0
    outside: bool = False
    article: int = 0  # number of the outermost article or main element around it
    home: int = 0  # number of the article, div or section whose text it belongs to
    group: int = 0  # number of the list, table or doubtful element around it
    doubtful: bool = False


class Line(NamedTuple):
    """Text of one block, its characters outside links, the tags met in it, and the element that holds it."""

    text: str
    plain: int
    tags: int
    holder: Element

    @property
    def region(self) -> tuple[int, int]:
        return self.holder.home, self.holder.group


class LineParser(HTMLParser):
    """Collects the lines of a page that may be content. Call ``close`` after the last ``feed``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._open = [Element("")]
        self._elements = 0
        self._parts: list[str] = []
        self._tags = 0
        self._in_link = False
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (self._open[-1].tag == "head" and tag not in IN_HEAD):
            self._end_head()
        if tag in SPACES:
            self._parts.append(" ")
        if tag in BLOCKS:
            self._end_line()
            if self._open[-1].tag == "p" or tag == self._open[-1].tag == "li":
                self._open.pop()  # a new block ends an open paragraph, a new item the open one
        self._tags += 1
        if tag == "a":
            self._in_link = True
        if tag in VOID or (tag not in BLOCKS and tag not in OUTSIDE):
            return
        self._elements += 1
        self._open.append(self._element(tag, attrs))

    def _element(self, tag: str, attrs: list[tuple[str, str | None]]) -> Element:
        around, number = self._open[-1], self._elements
        article, home, group, doubtful = around.article, around.home, around.group, around.doubtful
        if tag in ARTICLES and not article:
            article, home, group, doubtful = number, number, 0, False
        elif tag in HOLDERS and not article and not group:
            home = number
        names = [value for name, value in attrs if name in ("class", "id") and value]
        words = {word.lower() for value in names for word in NAME_WORDS.findall(value)}
        named = tag not in ARTICLES and tag not in ("html", "body")
        if named and not doubtful and not OUTSIDE_NAMES.isdisjoint(words):
            group, doubtful = number, True
        elif tag in LISTS and not group:
            group = number
        outside = self._is_outside(tag, attrs, around.outside, article)
        if named and not outside:
            whole = {name.lower() for value in names for name in value.split()}
            outside = not (OUTSIDE_NAMES.isdisjoint(whole) and COMMENT_NAMES.isdisjoint(words))
        return Element(tag, number, outside, article, home, group, doubtful)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        self._tags += 1
        if tag == "a" or tag in BLOCKS:
            self._in_link = False
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                if tag not in BLOCKS:
                    self._parts.append(" ")
                del self._open[depth:]
                break

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag == "head" and not data.isspace():
            self._end_head()
        if not self._open[-1].outside:
            self._parts.append(data)
            if self._in_link:
                self._linked += len(data)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _is_outside(self, tag: str, attrs: list[tuple[str, str | None]], outside: bool, article: int) -> bool:
        if tag in HEADINGS and article and self._open[-1].tag == "header" and not self._open[-2].outside:
            return False  # the heading of an article often stands in a header of its own
        if outside or tag in OUTSIDE or tag == "header":
            return True
        if tag in ARTICLES or tag in ("html", "body"):
            return False
        return any(name == "hidden" or (name == "role" and (value or "").lower() in OUTSIDE_ROLES) for name, value in attrs)

    def _end_head(self) -> None:
        """Close an open head, whose end tag may be left out, with all that is open in it."""
        for depth, element in enumerate(self._open):
            if element.tag == "head":
                del self._open[depth:]
                break

    def _end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.lines.append(Line(text, max(0, len(text) - self._linked), self._tags, self._open[-1]))
            self._tags = 0
        self._parts = []
        self._linked = 0


def smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian-weighted mean of each value and its neighbours within three ``sigma``."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    weight = np.convolve(np.ones(len(values)), kernel)[reach : reach + len(values)]
    return np.convolve(values, kernel)[reach : reach + len(values)] / weight


def regions(lines: list[Line]) -> list[list[Line]]:
    """Runs of lines of one region. A heading before a div or section belongs to that."""
    homes = [line.region for line in lines]
    for i in range(len(lines) - 2, -1, -1):
        holder, following = lines[i].holder, lines[i + 1].holder
        if holder.tag in HEADINGS and not (holder.article or holder.group or following.article or following.group):
            homes[i] = homes[i + 1]
    return [[line for _, line in run] for _, run in groupby(zip(homes, lines), key=lambda pair: pair[0])]


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The page's main text, one line per block, white space collapsed; empty when there is none."""
    parser = LineParser()
    parser.feed(html or "")
    parser.close()
    runs = regions(parser.lines)
    plain = np.array([line.plain for line in parser.lines])
    if not plain.any():
        return ""
    density = np.log1p(np.minimum(FULL, plain / np.array([1 + line.tags for line in parser.lines])))
    threshold = DENSE * np.average(density, weights=plain)
    # Smoothed region by region, so that a footer gains nothing from the running text before it.
    parts = np.split(density, np.cumsum([len(run) for run in runs])[:-1])
    marked = [i for i, part in enumerate(parts) if smoothed(part, sigma).max() >= threshold]
    if not marked:
        marked = [max(range(len(parts)), key=lambda i: parts[i].max())]
    homes = {runs[i][-1].holder.home for i in marked}

    def belongs(i: int) -> bool:
        holder = runs[i][-1].holder
        links = holder.group and 2 * sum(line.plain for line in runs[i]) < sum(len(line.text) for line in runs[i])
        near = holder.home in homes or (not holder.article and marked[0] < i < marked[-1])
        return near and not holder.doubtful and not links

    chosen = set(marked)
    return "\n".join(line.text for i, run in enumerate(runs) if i in chosen or belongs(i) for line in run)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``.

    A null or empty ``html`` has an empty text. Null ids and urls and repeated
    rows are passed on row by row; other columns of ``pages`` are ignored.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.record_batch(columns, ["page_id", "url", "text", "n_chars"])

    source = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return source.mapInArrow(per_batch, "page_id long, url string, text string, n_chars long")
