"""Ranked lexical search of all documents for a set of queries.

Each task indexes its documents shard by shard: a posting list for every term of the queries,
and over its impacts a sparse table that gives the greatest impact of any interval of documents.
A query then searches intervals best first. The summed maxima of its terms bound every
document of an interval; the interval with the greatest bound is split at the document of greatest
impact, and short ones are scored. The search of a shard ends when no bound reaches the
query's results so far, which are carried from shard to shard.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .batches import binary_pieces, prepare, slices, texts_of
from .hashing import RangeHash

TOP = 10
#: Bytes of query text that one pass over the documents searches for.
BLOCK_BYTES = 4 << 20
#: Postings of one shard, and the size from which intervals are scored document by document.
SHARD_POSTINGS, LEAF = 1 << 20, 256
_NO_ID = np.iinfo(np.int64).max
_TOKENS = "doc_id long, n_terms long, terms binary, counts binary"
_FOUND = "query int, doc_id long, score long"
# ASCII letters and digits and all bytes of other characters belong to terms; A-Z are lower-cased
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def term_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of the texts, one after the other, and the number of terms of each text."""
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join([*parts, b""]).translate(_LOWER), np.uint8)
    blank = np.ones(len(data) + 1, bool)
    blank[1:] = data == 32
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    limits = np.cumsum([len(p) + 1 for p in parts])
    return RangeHash(data).of(edges[::2], edges[1::2]), np.diff(np.searchsorted(edges[::2], limits), prepend=0)


def term_weight(n_docs: int, df: int) -> int:
    """The weight of a term that ``df`` of ``n_docs`` documents hold."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))


class Shard:
    """Posting lists of some documents, with sparse tables for the greatest impact of any interval."""

    def __init__(self, ids: np.ndarray, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_terms: int):
        order = np.lexsort((docs, terms))
        self.ids, self.docs, self.impacts = ids, docs[order], impacts[order]
        self.keys = terms[order].astype(np.int64) * len(ids) + self.docs
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        levels = int(np.diff(self.starts).max(initial=1)).bit_length()
        # best[k, i]: the place of the greatest impact among the 2**k postings from i on
        self.best = np.tile(np.arange(len(docs), dtype=np.int32), (levels, 1))
        for k in range(1, levels):
            left, right = self.best[k - 1, :-(1 << k - 1)], self.best[k - 1, 1 << k - 1:]
            self.best[k, :len(left)] = np.where(self.impacts[left] >= self.impacts[right], left, right)

    def greatest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Places of the greatest impact of each range of postings; no range is empty."""
        level = np.frexp(high - low)[1] - 1
        left, right = self.best[level, low], self.best[level, high - (1 << level)]
        return np.where(self.impacts[left] >= self.impacts[right], left, right)

    def search(self, terms: np.ndarray, scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` best of the given results and the documents of this shard, by score and then id."""
        waiting: list = []

        def add(first: int, last: int, terms: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
            """Put the documents ``first`` to ``last`` in line, unless their bound is too small."""
            some = high > low
            if some.any():
                terms, low, high = terms[some], low[some], high[some]
                peaks = self.greatest(low, high)
                impacts = self.impacts[peaks]
                bound = int(impacts.sum())
                if len(scores) < top or bound >= scores[-1]:
                    heapq.heappush(waiting, (-bound, first, last, terms, low, high, int(self.docs[peaks[impacts.argmax()]])))

        def score(first: int, low: np.ndarray, high: np.ndarray, size: int) -> None:
            """Score all documents of an interval whose postings are given."""
            nonlocal scores, ids
            total = np.zeros(size, np.int64)
            held = high - low
            places = np.repeat(high - np.cumsum(held), held) + np.arange(held.sum())
            np.add.at(total, self.docs[places] - first, self.impacts[places])
            good = np.flatnonzero(total >= (scores[-1] if len(scores) == top else 1))
            if len(good):
                scores, ids = np.append(scores, total[good]), np.append(ids, self.ids[first + good])
                best = np.lexsort((ids, -scores))[:top]
                scores, ids = scores[best], ids[best]

        add(0, len(self.ids), terms, self.starts[terms], self.starts[terms + 1])
        while waiting:
            bound, first, last, terms, low, high, split = heapq.heappop(waiting)
            if len(scores) == top and -bound < scores[-1]:
                break
            if last - first <= LEAF:
                score(first, low, high, last - first)
                continue
            at, after = np.searchsorted(self.keys, terms * len(self.ids) + np.array([[split], [split + 1]]))
            score(split, at, after, 1)
            add(first, split, terms, low, at)
            add(split + 1, last, terms, after, high)
        return scores, ids


def _tokens(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Number of terms of each document, and those of the sorted hashes ``known`` with their occurrences."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, sizes = term_hashes(texts_of(batch, "text"))
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[place] == hashes
            owner = np.repeat(np.arange(len(sizes)), sizes)[hit]
            pairs, counts = np.unique(owner * len(known) + place[hit], return_counts=True)
            held = np.bincount(pairs // len(known), minlength=len(sizes))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes.astype(np.int64)),
                 binary_pieces((pairs % len(known)).astype(np.int32), held), binary_pieces(counts.astype(np.int32), held)],
                ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, _TOKENS)


def _search_block(docs: DataFrame, texts: list[str], top: int) -> DataFrame:
    """The best documents of every task for each of ``texts``: (query, doc_id, score)."""
    hashes, sizes = term_hashes(texts)
    known = np.unique(hashes)
    if not len(known):
        return docs.sparkSession.createDataFrame([], _FOUND)
    queries = [np.unique(np.searchsorted(known, x)) for x in np.split(hashes, np.cumsum(sizes)[:-1])]
    tokens = stored(_tokens(docs, known), "terms")

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32), minlength=len(known))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "df"])

    n_docs, length = tokens.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    weights = np.zeros(len(known), np.int64)
    for term, df in tokens.select("terms").mapInArrow(holders, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        weights[term] = term_weight(n_docs, df)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        waiting: list[pa.RecordBatch] = []
        held = 0

        def finish() -> None:
            table = pa.Table.from_batches(waiting)
            terms, counts = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.int32) for c in ("terms", "counts"))
            sizes = np.fromiter((len(x) // 4 for x in table.column("terms").to_pylist()), np.int64, len(table))
            owner = np.repeat(np.arange(len(table)), sizes)
            norm = 10 + 90 * table.column("n_terms").to_numpy() * n_docs // length
            tf = counts.astype(np.int64)
            impacts = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * norm[owner]))
            ids = table.column("doc_id").fill_null(_NO_ID).to_numpy()
            # documents of the same most frequent term, often of one language, lie next to each other,
            # short ones first: so the bounds of intervals are tight
            first = np.zeros(len(table), np.int64)
            np.maximum.at(first, owner, tf * len(known) + terms)
            order = np.lexsort((norm, first % len(known)))
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            shard = Shard(ids[order], terms, place[owner], impacts, len(known))
            for k, terms_of in enumerate(queries):
                best[k] = shard.search(terms_of, *best[k], top)

        for batch in batches:
            waiting.append(batch)
            held += batch.num_rows + batch.column("terms").nbytes // 4
            if held >= SHARD_POSTINGS:
                finish()
                waiting, held = [], 0
        if held:
            finish()
        ids = np.concatenate([x for _, x in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(x) for x, _ in best]).astype(np.int32)),
             pa.array(ids, mask=ids == _NO_ID), pa.array(np.concatenate([x for x, _ in best]))], ["query", "doc_id", "score"])

    return tokens.mapInArrow(search, _FOUND)


def search_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of each query: (item_id, rank, doc_id, score), from rank 1 on.

    ``queries`` (item_id, text) are searched for in ``docs`` (doc_id, text). Terms are runs of ASCII letters
    and digits and of all characters beyond ASCII; only A-Z lose their case. A term counts the more, the
    fewer documents hold it, and the less, the longer the document is. Equal scores rank by ``doc_id``, null
    last. Every row is a document or a query of its own, repeated ones too. Null and empty
    texts find nothing and are not found. Other columns are ignored. Queries are taken in blocks of ``BLOCK_BYTES``, each
    of which reads the documents once.
    """
    spark = docs.sparkSession
    prepare(spark)
    blocks = 1 + (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    given = stored(queries.select("item_id", "text", F.monotonically_increasing_id().alias("number"))
                   .withColumn("block", F.pmod(F.xxhash64("number"), F.lit(blocks))), "queries")
    found = None
    for block in range(blocks):
        rows = given.filter(F.col("block") == block).select("number", "text").collect()
        if rows:
            numbers = F.array(*[F.lit(r.number) for r in rows])
            part = _search_block(docs, [r.text or "" for r in rows], top).select(
                F.get(numbers, F.col("query")).alias("number"), "doc_id", "score")
            found = part if found is None else found.union(part)
    if found is None:
        found = spark.createDataFrame([], "number long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    best = found.withColumn("rank", place).filter(F.col("rank") <= top)
    return best.join(given.select("number", "item_id"), "number").select("item_id", "rank", "doc_id", "score")
