"""Offers from captured flight-search result pages.

Each page is parsed once, inside a ``mapInPandas`` task, with Python's
standard ``html.parser`` (tolerant of unclosed and void tags). The task emits
one status row per page and one row per extracted offer, so a single pass gives
the offers, the rejected pages and the per-page report. One bad page is
rejected on its own; it never stops the job.

Extraction rules:

- Every ``div.result_wrapper`` (a class matches one token of the ``class``
  attribute; searches cover all descendants in document order) is numbered
  from 1 as ``result_index``, empty ones included.
- Its direct children with ``data-price`` hold the offers; the price is kept
  untrimmed. Each ``div.itinerary_group`` inside them is one offer; ``leg``
  numbers a wrapper's groups from 0 (0 outbound, 1 return).
- In a group the last ``div.itinerary_row`` gives the flight number
  (``data-flight-number``) and the airline (``alt`` of its last carrier logo,
  else empty).
- Of that row's ``div.od-resultpage-segment-info-tip`` elements with exactly
  three descendant ``div``s, the last gives the times (first ``div`` split on
  ' - '; in the arrival three newlines become one space), and the last whose
  third ``div`` has exactly two ``span``s gives the airports.
- Fields other than the price are stripped. A group without rows, a row
  without flight number, a time text without separator or a missing airport
  pair rejects the whole page.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.session import session_setting, ship_package

WRAPPER_CLASS = "result_wrapper"
GROUP_CLASS = "itinerary_group"
ROW_CLASS = "itinerary_row"
LOGO_CLASS = "od-resultpage-segment-itinerary-title-carrier-logo"
TIP_CLASS = "od-resultpage-segment-info-tip"
PRICE_ATTR = "data-price"
FLIGHT_ATTR = "data-flight-number"
TIME_SEPARATOR = " - "
ARRIVAL_BREAK = "\n\n\n"

# Elements that never have content or an end tag.
VOID_TAGS = frozenset([
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
])

# Pages per Arrow batch handed to the parser: pages run to tens of kilobytes,
# so the default of 10,000 rows per batch could hold a gigabyte in one worker.
PAGES_PER_BATCH = 256
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

PAGE_OK = "ok"
PAGE_EMPTY = "empty"
PAGE_REJECTED = "rejected"

CONTEXT_COLUMNS = ["topic", "partition", "offset", "origin", "destination", "flight_date",
                   "extraction_date_time"]
OFFER_TEXT_COLUMNS = ["price", "flight_number", "airline", "departure_time", "arrival_time",
                      "origin_airport", "destination_airport"]

EXTRACTED_SCHEMA = (
    "topic string, partition int, offset bigint, origin string, destination string, "
    "flight_date string, extraction_date_time string, row_kind string, status string, "
    "reason string, offers int, result_index int, leg int, price string, flight_number string, "
    "airline string, departure_time string, arrival_time string, origin_airport string, "
    "destination_airport string"
)


class _Node:
    __slots__ = ("tag", "attrs", "children", "classes")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.classes = frozenset((attrs.get("class") or "").split())


class _TreeBuilder(HTMLParser):
    """A forgiving element tree: end tags close up to their open element, stray ones are ignored."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(_Node(tag, {k: ("" if v is None else v) for k, v in attrs}))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)

    def parse_marked_section(self, i, report=1):
        """Skip a section such as ``<![if x]>`` whatever its name, as browsers do; the page stays readable."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            end = self.rawdata.find(">", i)
            return len(self.rawdata) if end < 0 else end + 1


def _find_all(node: _Node, tag: str, cls: str | None = None) -> list[_Node]:
    found = []
    todo = list(reversed(node.children))
    while todo:
        n = todo.pop()
        if isinstance(n, str):
            continue
        if n.tag == tag and (cls is None or cls in n.classes):
            found.append(n)
        todo.extend(reversed(n.children))
    return found


def _text(node: _Node) -> str:
    parts = []
    todo = list(reversed(node.children))
    while todo:
        n = todo.pop()
        if isinstance(n, str):
            parts.append(n)
        else:
            todo.extend(reversed(n.children))
    return "".join(parts)


class PageRejected(Exception):
    """The page breaks the result markup; ``args[0]`` is the reason."""


def _group_offer(group: _Node) -> tuple[str, str, str, str, str, str]:
    rows = _find_all(group, "div", ROW_CLASS)
    if not rows:
        raise PageRejected("empty_group")
    if any(FLIGHT_ATTR not in r.attrs for r in rows):
        raise PageRejected("missing_flight_number")
    row = rows[-1]
    logos = _find_all(row, "img", LOGO_CLASS)
    airline = logos[-1].attrs.get("alt", "") if logos else ""
    times, airports = "", None
    for tip in _find_all(row, "div", TIP_CLASS):
        divs = _find_all(tip, "div")
        if len(divs) != 3:
            continue
        times = _text(divs[0]).strip()
        spans = _find_all(divs[2], "span")
        if len(spans) == 2:
            airports = (_text(spans[0]).strip(), _text(spans[1]).strip())
    parts = times.split(TIME_SEPARATOR)
    if len(parts) < 2:
        raise PageRejected("missing_time_separator")
    if airports is None:
        raise PageRejected("missing_airports")
    return (row.attrs[FLIGHT_ATTR].strip(), airline.strip(), parts[0].strip(),
            parts[1].replace(ARRIVAL_BREAK, " ").strip(), airports[0], airports[1])


def parse_page(html: str | None) -> list[tuple]:
    """Offers of one page as ``(result_index, leg, price, flight_number, airline,
    departure_time, arrival_time, origin_airport, destination_airport)``.

    Raises :class:`PageRejected` when the page breaks the markup. A missing
    page has no result wrappers, so it gives no offers without being rejected.
    """
    if html is None:
        return []
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    offers = []
    for index, wrapper in enumerate(_find_all(builder.root, "div", WRAPPER_CLASS), start=1):
        leg = 0
        for child in wrapper.children:
            if isinstance(child, str) or PRICE_ATTR not in child.attrs:
                continue
            price = child.attrs[PRICE_ATTR]
            for group in _find_all(child, "div", GROUP_CLASS):
                offers.append((index, leg, price, *_group_offer(group)))
                leg += 1
    return offers


def _extract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for rec in pdf.itertuples(index=False):
            ctx = tuple(getattr(rec, c) for c in CONTEXT_COLUMNS)
            try:
                offers = parse_page(rec.html)
            except PageRejected as e:
                out.append((*ctx, "page", PAGE_REJECTED, e.args[0], 0) + (None,) * 9)
                continue
            except Exception as e:  # a page the parser itself cannot read
                out.append((*ctx, "page", PAGE_REJECTED, f"unparseable: {type(e).__name__}", 0) + (None,) * 9)
                continue
            status = PAGE_OK if offers else PAGE_EMPTY
            out.append((*ctx, "page", status, None, len(offers)) + (None,) * 9)
            for o in offers:
                out.append((*ctx, "offer", None, None, None) + o)
        yield pd.DataFrame(out, columns=[
            *CONTEXT_COLUMNS, "row_kind", "status", "reason", "offers", "result_index", "leg",
            *OFFER_TEXT_COLUMNS])


def extract_pages(pages: DataFrame) -> DataFrame:
    """One 'page' row per page (status, reason, offer count) and one 'offer' row per offer.

    ``pages`` holds the context columns and ``html``. The pages are parsed in
    Arrow batches inside tasks; nothing else leaves the JVM.
    """
    ship_package(pages.sparkSession)
    pages = pages.select(*CONTEXT_COLUMNS, "html")
    if not pages.isStreaming:
        # Parsing costs far more than moving a page, so a source with fewer
        # splits than the cluster has cores is spread over all of them.
        cores = pages.sparkSession.sparkContext.defaultParallelism
        if pages.rdd.getNumPartitions() < cores:
            pages = pages.repartition(cores)
    return pages.mapInPandas(_extract_batches, EXTRACTED_SCHEMA)


def page_sized_batches(spark):
    """Run the actions inside the block with page-sized Arrow batches for the parser."""
    return session_setting(spark, ARROW_BATCH_SETTING, str(PAGES_PER_BATCH))


def offers_of(extracted: DataFrame) -> DataFrame:
    """The offer rows of an extraction, with their page context."""
    return (extracted.filter(F.col("row_kind") == "offer")
            .select(*CONTEXT_COLUMNS, "result_index", "leg", *OFFER_TEXT_COLUMNS))


def rejected_pages(extracted: DataFrame) -> DataFrame:
    """The rejected pages of an extraction, with the reason."""
    return (extracted.filter((F.col("row_kind") == "page") & (F.col("status") == PAGE_REJECTED))
            .select(*CONTEXT_COLUMNS, "reason"))


def page_statuses(extracted: DataFrame) -> DataFrame:
    """One row per page: 'ok', 'empty' or 'rejected', with its offer count."""
    return (extracted.filter(F.col("row_kind") == "page")
            .select(*CONTEXT_COLUMNS, "status", "reason", "offers"))


def pair_round_trip_legs(offers: DataFrame) -> DataFrame:
    """One row per round-trip result holding both legs, with the shared price.

    A self-join of outbound and return legs on the message and result index;
    each result has at most one row per leg, so the join emits no pairs beyond
    one per result.
    """
    key = ["topic", "partition", "offset", "result_index"]
    legs = ["flight_number", "airline", "departure_time", "arrival_time"]
    out = offers.filter(F.col("leg") == 0).select(
        *key, "flight_date", "extraction_date_time", "price", *[F.col(c).alias(f"out_{c}") for c in legs])
    ret = offers.filter(F.col("leg") == 1).select(*key, *[F.col(c).alias(f"ret_{c}") for c in legs])
    return out.join(ret, key, "inner")
