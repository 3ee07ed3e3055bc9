"""Benchmark decontamination with suffix arrays over shards of the training texts.

The benchmark is compiled into blocks in the shared folder. Each task turns its
documents into word numbers of a block's vocabulary, orders the suffixes of that
shard (only those that begin with enough benchmark words to hold a window) and
finds every distinct benchmark suffix in them by binary search. Each hit is then followed
through the item for as long as the words agree. Documents are never shuffled
and the benchmark may be of any size: blocks are searched one after the other.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_dir
from .batches import prepare, slices, texts_of, whole_row, with_fields
from .token_files import make_folder, shared_file

WINDOW = 10
BLOCK_WORDS = 2_000_000
#: Bytes of text that are searched for one block before the next block is loaded.
GROUP_BYTES = 64 << 20
#: Lower-cases A-Z and turns all other ASCII characters but digits and letters into blanks.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_MATCHES = "array<struct<item_id:string,item_start:long,start:long,length:long>>"


def words_of(text: str) -> list[bytes]:
    """Lower-cased words: runs of digits, letters a-z and characters beyond ASCII."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split()


class Block(NamedTuple):
    """A part of the benchmark: its words by number, its distinct windows in sorted order, and where they lie."""

    vocabulary: dict[bytes, int]
    items: list[str]
    keys: np.ndarray  # word numbers of each distinct window, filled up with 0
    lengths: np.ndarray
    windows: np.ndarray  # the windows of all items in text order, as numbers of distinct windows
    edges: np.ndarray  # where each item's windows start, and the end
    holders: np.ndarray  # items of each distinct window, window by window
    first: np.ndarray  # the window's first place in that item, as an index of ``windows``
    holder_edges: np.ndarray


def _rows(numbers: np.ndarray, window: int) -> np.ndarray:
    """Rows of ``window`` numbers as byte strings that sort like the rows."""
    return np.ascontiguousarray(numbers.astype(">u4")).view(f"S{4 * window}").ravel()


def compile_block(items: list[tuple[str, list[bytes]]], window: int) -> Block:
    """Number the words and list the windows of all items; an item of fewer words is one window."""
    vocabulary: dict[bytes, int] = {}
    rows, counts = [], []
    for _, words in items:
        numbers = np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in words], np.uint32)
        numbers = np.pad(numbers, (0, max(0, window - len(numbers))))
        rows.append(np.lib.stride_tricks.sliding_window_view(numbers, window))
        counts.append(len(rows[-1]))
    every = np.concatenate(rows)
    _, at, windows = np.unique(_rows(every, window), return_index=True, return_inverse=True)
    holding, first = np.unique(windows * len(items) + np.repeat(np.arange(len(items)), counts), return_index=True)
    return Block(vocabulary, [name for name, _ in items], every[at], np.count_nonzero(every[at], axis=1), windows,
                 np.cumsum([0, *counts]), holding % len(items), first,
                 np.searchsorted(holding, np.arange(len(at) + 1) * len(items)))


def _spread(low: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``low``, ``low + 1``, ... of each range of ``counts`` numbers, one range after the other."""
    ends = np.cumsum(counts)
    return np.repeat(low - ends + counts, counts) + np.arange(int(ends[-1]) if len(ends) else 0)


def search(block: Block, numbers: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of windows in a shard: (place in the shard, number of the distinct window) of every occurrence.

    ``numbers`` has 0 for words outside the benchmark and between documents.
    """
    least = int(block.lengths.min())
    padded = np.concatenate([numbers, np.zeros(window, np.uint32)])
    zeros = np.flatnonzero(padded == 0)
    at = np.flatnonzero(numbers)
    at = at[zeros[np.searchsorted(zeros, at)] - at >= least]
    suffixes = padded[at[:, None] + np.arange(window)]
    suffixes[np.logical_or.accumulate(suffixes == 0, axis=1)] = 0
    keys = _rows(suffixes, window)
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    above = block.keys.copy()
    above[np.arange(len(above)), block.lengths - 1] += 1
    low = np.searchsorted(ordered, _rows(block.keys, window))
    found = np.searchsorted(ordered, _rows(above, window)) - low
    return at[order[_spread(low, found)]], np.repeat(np.arange(len(found)), found)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements agree from the start on, looking little further than that."""
    done, step, n = 0, 64, min(len(a), len(b))
    while done < n:
        differ = np.flatnonzero(a[done:min(n, done + step)] != b[done:min(n, done + step)])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 2 * step
    return n


def verbatim_matches(block: Block, place: np.ndarray, window: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Follow hits through the items: (item, place in the item, place in the shard, length in words).

    A match starts at the item's first place of its first window and runs as far as the words agree. The next
    one starts with the next window, so the matches cover every hit, and text that
    repeats itself on both sides does not give a match for each pair of places.
    """
    counts = np.diff(block.holder_edges)[window]
    holder = _spread(block.holder_edges[window], counts)
    item, place, window = block.holders[holder], np.repeat(place, counts), np.repeat(window, counts)
    order = np.lexsort((place, item))
    item, place, window, first = item[order], place[order], window[order], block.first[holder[order]]
    breaks = np.flatnonzero((np.diff(item) != 0) | (np.diff(place) != 1)) + 1
    matches = []
    for at, end in zip([0, *breaks.tolist()], [*breaks.tolist(), len(item)]):
        while at < end:
            k, start = int(item[at]), int(first[at])
            n = _agreeing(window[at:end], block.windows[start:block.edges[k + 1]])
            matches.append((k, start - int(block.edges[k]), int(place[at]), n - 1 + int(block.lengths[window[at]])))
            at += n
    return matches


class _Shard:
    """A batch of documents and what has been found in it so far."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.batch = batch
        self.found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        self.change = self.starts = self.lengths = None

    def look_for(self, block: Block | None, window: int) -> None:
        words: list[bytes] = []
        ends = np.empty(self.batch.num_rows, np.int64)
        for k, text in enumerate(texts_of(self.batch, "row.text")):
            words += words_of(text)
            ends[k] = len(words)
            words.append(b"")  # keeps matches within a document
        if self.change is None:
            self.starts = np.concatenate([[0], ends[:-1] + 1])
            self.lengths, self.change = ends - self.starts, np.zeros(len(words) + 1, np.int64)
        if block is None:
            return
        numbers = np.fromiter(map(block.vocabulary.get, words, repeat(0)), np.uint32, len(words))
        for item, item_start, place, size in verbatim_matches(block, *search(block, numbers, window)):
            self.change[place] += 1
            self.change[place + size] -= 1
            document = int(np.searchsorted(ends, place, "right"))
            self.found[document].append({"item_id": block.items[item], "item_start": item_start,
                                         "start": place - int(self.starts[document]), "length": size})

    def result(self) -> pa.RecordBatch:
        hits = np.add.reduceat((np.cumsum(self.change) > 0).astype(np.int64), self.starts)
        kind = pa.list_(pa.struct([("item_id", pa.string()), *((c, pa.int64()) for c in ("item_start", "start", "length"))]))
        return pa.RecordBatch.from_arrays(
            [self.batch.column("row"), pa.array(self.lengths), pa.array(hits), pa.array(self.found, kind)],
            ["row", "n_words", "n_hit", "matches"])


@lru_cache(maxsize=1)
def _load_block(path: str) -> Block:
    with shared_file(path, "r") as stream:
        return Block(*pickle.loads(stream.read()))


def find_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find the benchmark in every whole document.

    ``docs`` has a column ``text``; ``benchmark`` has ``item_id`` and ``text``.
    Returns the struct ``row`` with all columns of ``docs``, ``n_words``,
    ``n_hit`` (words inside any occurrence of a window) and ``matches``, verbatim
    matches in words that cover all hits. Null and empty texts have no words and
    match nothing; repeated documents are each judged alike; repeated items are reported
    under each of their ids. A text of any length is searched as a whole, in one task.
    """
    spark = docs.sparkSession
    prepare(spark)
    folder = f"{run_dir(spark, 'benchmark')}"

    def compile_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def store() -> pa.RecordBatch:
            make_folder(f"{folder}/blocks")
            path = f"{folder}/blocks/{uuid.uuid4().hex}"
            with shared_file(path, "w") as out:
                out.write(pickle.dumps(tuple(compile_block(items, window))))
            return pa.RecordBatch.from_pydict({"path": [path]})

        items, size = [], 0
        for batch in slices(batches, "text"):
            for name, text in zip(batch.column("item_id").to_pylist(), texts_of(batch, "text")):
                if words := words_of(text):
                    items.append((name, words))
                    size += len(words)
                if size >= BLOCK_WORDS:
                    yield store()
                    items, size = [], 0
        if items:
            yield store()

    (benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
     .mapInArrow(compile_items, "path string").write.parquet(f"{folder}/list"))
    paths = sorted(r.path for r in spark.read.schema("path string").parquet(f"{folder}/list").collect())

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def searched(group: list[_Shard]) -> Iterator[pa.RecordBatch]:
            for block in map(_load_block, paths) if paths else [None]:
                for shard in group:
                    shard.look_for(block, window)
            return (shard.result() for shard in group)

        group, size = [], 0
        for batch in slices(batches, "row.text"):
            group.append(_Shard(batch))
            size += batch.nbytes
            if size >= GROUP_BYTES:
                yield from searched(group)
                group, size = [], 0
        yield from searched(group)

    rows = docs.select(whole_row(docs))
    return rows.mapInArrow(match, with_fields(rows, f"n_words long, n_hit long, matches {_MATCHES}"))


def matched_items(matches: str = "matches") -> Column:
    """The distinct ids of matched items, sorted as strings."""
    return F.array_sort(F.array_distinct(F.col(matches)["item_id"]))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents, with all their columns, that hold no window of the benchmark."""
    return find_matches(docs, benchmark, window).filter("n_hit = 0").select("row.*")
