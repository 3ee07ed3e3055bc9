"""Main text of web pages, with page differencing against the nearest URL.

Pages are ordered by host and URL path, so that a page's neighbours are the
pages with the nearest URLs of its host. Elements that mark menus, headers,
footers, adverts, forms and the like are dropped. The other text lines of every page are aligned with those
of its nearest two neighbours by their longest common subsequence. Lines that both
share come from the site's template; the others are the page's own. The text is what holds own lines: whole
articles where the page marks such, so that a sentence told on other pages too stays in its story while teasers
and notices that recur go, and single lines elsewhere. Neighbours that are copies of the page tell nothing
about the template and are passed over.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import prepare, slices

TEXTS = "page_id long, url string, text string"
_SILENT = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "canvas", "math"}
_ASIDE = {"nav", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu", "header"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "input", "ins",
           "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_CLOSED_BY_BLOCKS = {"p"}
_ASIDE_NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|"
    r"widget)(?:$|[^a-z])")
#: Elements of running text, which carry names such as "social" or "notice" for what they tell. Only adverts are dropped.
_PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre"}
_ADVERTS = {"ad", "ads", "advert", "advertisement", "sponsored"}
_ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form", "menu"}
_SPACE = re.compile(r"\s+")
#: Pages on either side among which two neighbours are sought, and the share of a page's text that a copy has.
REACH, COPY_SHARE = 3, 0.9
_KEPT_ROWS = 256


class Page(NamedTuple):
    """The text lines of a page outside dropped elements, and the number of the innermost article around each, or 0."""

    lines: list[str]
    articles: list[int]


class _Blocks(HTMLParser):
    """Collects the text of each block; inline markup does not end a block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[str] = []
        self.articles: list[int] = []
        self._open: list[tuple[str, bool, bool]] = []  # (tag, drops its text, is an article)
        self._dropping = self._seen = 0
        self._around = [0]  # the numbers of the open articles
        self._parts: list[str] = []

    def end_block(self) -> None:
        if self._parts:
            if line := _SPACE.sub(" ", "".join(self._parts)).strip():
                self.lines.append(line)
                self.articles.append(self._around[-1])
            self._parts = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self._parts.append(" ")
        if tag in _INLINE and tag in _VOID:
            return
        if tag not in _INLINE:
            self.end_block()
            if self._open and self._open[-1][0] in _CLOSED_BY_BLOCKS:
                self._close(len(self._open) - 1)
        if tag in _VOID:
            return
        named = dict(attrs)
        marks = f"{named.get('class') or ''} {named.get('id') or ''}".lower()
        drops = (tag in _SILENT or tag in _ASIDE or "hidden" in named or named.get("aria-hidden") == "true"
                 or (named.get("role") or "") in _ASIDE_ROLES
                 or (not _ADVERTS.isdisjoint(marks.split()) if tag in _PROSE else
                     tag not in ("html", "body", "article", "main") and bool(_ASIDE_NAMES.search(marks)))
                 or tag == "article" and "comment" in marks)
        article = not drops and (tag in ("article", "main") or named.get("role") == "main")
        if drops and tag in _INLINE:
            self.end_block()
        self._open.append((tag, drops, article))
        self._dropping += drops
        if article:
            self._seen += 1
            self._around.append(self._seen)

    def _close(self, depth: int) -> None:
        for _, drops, article in self._open[depth:]:
            self._dropping -= drops
            if article:
                self._around.pop()
        del self._open[depth:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_block()
        for depth in range(len(self._open) - 1, -1, -1):
            if self._open[depth][0] == tag:
                self._close(depth)
                return
            if self._open[depth][0] in ("article", "main", "body") and tag in _INLINE | _CLOSED_BY_BLOCKS:
                return

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a section such as ``<![if x]>`` whatever its name, as browsers do."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            end = self.rawdata.find(">", i)
            return len(self.rawdata) if end < 0 else end + 1

    def handle_data(self, data: str) -> None:
        if not self._dropping:
            self._parts.append(data)


def parse_page(html: str) -> Page:
    """The text lines of a page; white space inside a block is one blank."""
    blocks = _Blocks()
    blocks.feed(html)
    blocks.close()
    blocks.end_block()
    return Page(blocks.lines, blocks.articles)


def shared_lines(page: list[str], other: list[str]) -> set[int]:
    """Places in ``page`` of a longest common subsequence of lines with ``other``.

    A row of the usual table is one integer with a bit for each line of ``other``, 0 where the length grows. So
    equal lines cost no more than others. Every 256th row is kept; those between are computed again on the way back.
    """
    common = set(page) & set(other)
    left = [i for i, line in enumerate(page) if line in common]
    masks = dict.fromkeys(common, 0)
    columns = 0
    for line in other:
        if line in common:
            masks[line] |= 1 << columns
            columns += 1
    full = (1 << columns) - 1

    def below(row: int, i: int) -> int:
        matching = row & masks[page[i]]
        return (row + matching | row - matching) & full

    kept, row = [], full
    for k, i in enumerate(left):
        if k % _KEPT_ROWS == 0:
            kept.append(row)
        row = below(row, i)
    found = set()
    for k in range(len(kept) - 1, -1, -1):
        part = left[k * _KEPT_ROWS:(k + 1) * _KEPT_ROWS]
        rows = [kept[k]]
        for i in part:
            rows.append(below(rows[-1], i))
        for r in range(len(part), 0, -1):
            at = (~rows[r] & (1 << columns) - 1).bit_length() - 1
            if at < 0:
                return found
            grows = rows[r - 1] >> at & 1
            if grows:
                found.add(part[r - 1])
            columns = at if grows else at + 1
    return found


def template_lines(page: Page, neighbours: Iterable[Page]) -> set[int]:
    """Places of the lines that ``page`` shares with each of the first two of ``neighbours`` which are no copies of it."""
    size, template = sum(map(len, page.lines)), []
    for other in neighbours:
        shared = shared_lines(page.lines, other.lines)
        if sum(len(page.lines[i]) for i in shared) < COPY_SHARE * size:
            template.append(shared)
        if len(template) == 2:
            break
    return set.intersection(*template) if template else set()


def main_text(page: Page, neighbours: Iterable[Page]) -> str:
    """The articles in which ``page`` differs from its ``neighbours``, or such lines if none is in an article.

    If all articles of a page recur on its neighbours, they stay.
    """
    template = template_lines(page, neighbours)
    own = {n for i, n in enumerate(page.articles) if n and i not in template} or set(page.articles) - {0}
    return "\n".join(line for i, (line, n) in enumerate(zip(page.lines, page.articles)) if (n in own if own else i not in template))


def extract_texts(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html).

    Neighbours are the nearest pages before and after in the order of host and path, of the same
    host and another path. A host with one other page is compared with that one, and a page without
    others keeps all its lines. Null html gives the empty text, null URLs count as one host, repeated rows give
    the same text each, other columns are ignored. A large host is spread over many tasks; the
    first and last pages of a task take their neighbours from the other side.
    """
    prepare(pages.sparkSession)
    address = F.lower(F.regexp_replace(F.coalesce("url", F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://", ""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"),
                        F.regexp_extract(address, "^[^/?#]*", 0).alias("host"),
                        F.regexp_extract(address, "^[^/?#]*([^?#]*)", 1).alias("path"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near: list[tuple[dict, Page]] = []  # up to REACH pages before the next result, and those after it

        def result(k: int) -> dict:
            row, page = near[k]
            order = sorted((i for i in range(max(0, k - REACH), min(len(near), k + REACH + 1)) if i != k), key=lambda i: abs(i - k))
            others = (near[i][1] for i in order if near[i][0]["host"] == row["host"] and near[i][0]["path"] != row["path"])
            return {"page_id": row["page_id"], "url": row["url"], "text": main_text(page, others)}

        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])
        done = 0  # pages of ``near`` that have their result
        for batch in slices(batches, "html"):
            out = []
            for row in batch.to_pylist():
                near.append((row, parse_page(row.pop("html"))))
                if len(near) - done > REACH:
                    out.append(result(done))
                    done += 1
                if done > REACH:
                    del near[0]
                    done -= 1
            yield pa.RecordBatch.from_pylist(out, schema)
        yield pa.RecordBatch.from_pylist([result(k) for k in range(done, len(near))], schema)

    return (rows.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
            .mapInArrow(extract, TEXTS))
