"""Removal of near-duplicate paragraphs.

A repeated passage often lies inside a longer line, or spans several. So paragraphs are cut where the
words themselves decide, wherever lines end: a passage is cut in the same way in every text that holds it.
Each paragraph's word shingles give MinHash bands; their number is tuned so that similar
paragraphs almost surely share one. Paragraphs that share bands form loose groups, and inside a
group the exact Jaccard similarity of the full sets decides. A large group, which common phrases hold together, is
first split by the rare shingles that similar paragraphs must share.
Components of links are clusters, of which the first paragraph stays.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_dir, stored
from .batches import binary_pieces, prepare, slices, texts_of
from .components import connected_components
from .hashing import min_hashes, mix, word_hashes
from .near_duplicates import BLOCK, MIN_PERCENT, SHINGLE_WORDS, band_keys, likely_members, linked_sets, shared_buckets

#: A cut is the least hash among so many words before and after it: paragraphs have 13 words or more, 25 on average.
REACH = 12
#: Neighbouring duplicate paragraphs with fewer words in all are short repeats, such as headings.
MIN_WORDS = 16
RECALL = 0.99
BAND_ROWS = 3
#: Groups of at most so many paragraphs are compared together with others, in lots of about ``LOT``.
SMALL, LOT = 32, 256
#: Bits of a place in the table that counts the shingles of large groups: 4 MB, whatever the size of the corpus.
COUNT_BITS = 20
_PARAGRAPHS = "id long, doc_id long, paragraph int, first_word int, n_words int, whole long, bands array<long>"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def bands_for(percent: int, rows: int = BAND_ROWS, recall: float = RECALL) -> int:
    """Fewest bands of ``rows`` samples that catch a pair at the threshold with chance ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - (percent / 100) ** rows))


def cut_paragraphs(words: np.ndarray, counts: np.ndarray, least: int = SHINGLE_WORDS) -> np.ndarray:
    """Ends of the paragraphs of texts whose word hashes and word counts are given; every word lies in one.

    Cuts depend on the ``REACH`` words around them alone, but for the first and last ``least`` words of a
    text, which are never cut off by themselves.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) + REACH * (owner + 1)
    weight = np.full(len(words) + REACH * (len(counts) + 2), np.iinfo(np.uint64).max, np.uint64)
    weight[place] = mix(words)
    own = weight[place]
    cut = np.ones(len(words), bool)
    for k in range(1, REACH + 1):
        cut &= (own < weight[place - k]) & (own <= weight[place + k])
    last = np.cumsum(counts)
    before = np.arange(len(words)) + 1 - (last - counts)[owner]
    cut &= (before >= least) & (counts[owner] - before >= least)
    cut[last[counts > 0] - 1] = True
    return np.flatnonzero(cut) + 1


def paragraph_shingles(texts: list[str], words: int) -> tuple[np.ndarray, ...]:
    """Paragraphs of at least ``words`` words: text, number, first word, number of words, hash; and all their shingles.

    The shingles of a paragraph are as many as its words, less ``words - 1``, and may repeat.
    """
    hashes, counts = word_hashes(texts)
    ends = cut_paragraphs(hashes, counts, words)
    sizes = np.diff(ends, prepend=0)
    text = np.repeat(np.arange(len(counts)), counts)[ends - 1]
    number = np.arange(len(ends)) - np.searchsorted(text, text)
    first = ends - sizes - (np.cumsum(counts) - counts)[text]
    padded = np.append(hashes, np.zeros(words, np.uint64))
    joined = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        joined = joined * np.uint64(0xD1342543DE82EF95) + padded[k:k + len(hashes)]
    whole = np.arange(len(hashes)) + words <= np.repeat(ends, sizes)
    joined, long_enough = mix(joined[whole]), sizes >= words
    text, number, first, sizes = (x[long_enough] for x in (text, number, first, sizes))
    starts = np.cumsum(sizes - words + 1) - (sizes - words + 1)
    names = np.add.reduceat(mix(joined + np.uint64(1)), starts) if len(starts) else np.zeros(0, np.uint64)
    return text, number, first, sizes, names, joined


def rare_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Groups (component, id, items) of ``sets``, so that similar sets of a component share at least one.

    Two sets that share ``percent`` per cent miss few items of each other. So they have one in common among their
    rarest items, if each gives one more than it may miss. Every such item is a group. Any order that all
    sets keep finds the same links, so items are ordered by a table of fixed size, in which several may share a count.
    """
    shift = np.uint64(64 - COUNT_BITS)

    def keys_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """One key for each item of a component, and the number of items of each set."""
        items = [np.frombuffer(x, np.uint64) for x in batch.column("items").to_pylist()]
        sizes = np.array([len(x) for x in items], np.int64)
        return mix(np.concatenate(items) + np.repeat(mix(batch.column("component").to_numpy().view(np.uint64)), sizes)), sizes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "items"):
            slot, n = np.unique(keys_of(batch)[0] >> shift, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int64)), pa.array(n)], ["slot", "n"])

    several = sets.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).filter("n > 1").toArrow()
    seen = np.ones(1 << COUNT_BITS, np.int32)
    seen[several.column("slot").to_numpy()] = np.minimum(several.column("n").to_numpy(), np.iinfo(np.int32).max)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "items"):
            keys, sizes = keys_of(batch)
            owner, n = np.repeat(np.arange(len(sizes)), sizes), seen[keys >> shift]
            order = np.lexsort((keys, n, owner))
            place = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            given = sizes - (sizes * percent + 99) // 100 + 1
            rare = order[(place < given[owner]) & (n[order] > 1)]
            yield pa.RecordBatch.from_arrays([pa.array(keys[rare].view(np.int64)), batch.column("id").take(pa.array(owner[rare]))],
                                             ["component", "id"])

    rare = stored(sets.mapInArrow(pick, "component long, id long"), "rare")
    shared = rare.groupBy("component").agg(F.count("*").alias("n")).filter("n > 1")
    return rare.join(shared, "component", "left_semi").join(sets.select("id", "items"), "id").select("component", "id", "items")


def in_lots(sets: DataFrame) -> DataFrame:
    """The groups of ``sets`` (component, id, items) as clusters; many tiny ones make one, which can only find more true links."""
    sizes = sets.groupBy("component").agg(F.count("*").alias("size"))
    lot = F.pmod(F.xxhash64("component"), F.lit(1 + sets.count() // LOT))
    cluster = F.when(F.col("size") <= SMALL, lot).otherwise(F.col("component"))
    return stored(sets.join(sizes, "component").select(cluster.alias("cluster"), "id", "items").dropDuplicates(["cluster", "id"]), "lots")


def duplicate_paragraphs(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Every paragraph that has a near duplicate, with the place of the copy that stays.

    Returns doc_id, paragraph (its number in the text), first_word, n_words, cluster, stays_doc_id, stays_first_word,
    removed, and run_words: the words of all duplicate paragraphs next to each other, itself included. Texts of fewer
    than ``words`` words, null and empty ones have no paragraphs. In each cluster the paragraph
    of the smallest ``doc_id`` and place stays; of rows that repeat it, one stays. Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare(spark)
    folder = run_dir(spark, "paragraphs")
    bands = bands_for(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in slices(batches, "text"):
            text, paragraph, first, sizes, names, shingles = paragraph_shingles(texts_of(batch, "text"), words)
            if len(names):
                # of equal paragraphs in a batch, the first is signed
                firsts = np.unique(names, return_index=True)[1]
                signed = np.zeros(len(names), bool)
                signed[firsts] = True
                sets = np.split(shingles, np.cumsum(sizes - words + 1)[:-1])
                drawn = min_hashes([s for s, f in zip(sets, signed.tolist()) if f], bands * BAND_ROWS)
                keys = band_keys(drawn, BAND_ROWS)
                edges = np.append(0, np.cumsum(np.where(signed, bands, 0))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number + np.arange(len(names))), batch.column("doc_id").take(pa.array(text)),
                     *[pa.array(x.astype(np.int32)) for x in (paragraph, first, sizes)], pa.array(names.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(edges, mask=np.append(~signed, False)), pa.array(keys.ravel()))],
                    ["id", "doc_id", "paragraph", "first_word", "n_words", "whole", "bands"])
                number += len(names)

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distinct sets of each batch; the hash of a paragraph is its ``doc_id``."""
        for batch in slices(batches, "text"):
            _, _, _, sizes, names, shingles = paragraph_shingles(texts_of(batch, "text"), words)
            if len(names):
                kept, which = np.unique(names, return_index=True)
                owner = np.repeat(np.arange(len(names)), sizes - words + 1)
                chosen = np.zeros(len(names), bool)
                chosen[which] = True
                owner, shingles = owner[chosen[owner]], shingles[chosen[owner]]
                order = np.lexsort((shingles, owner))
                owner, shingles = owner[order], shingles[order]
                fresh = np.append(True, (np.diff(owner) != 0) | (shingles[1:] != shingles[:-1]))
                held = np.bincount(owner[fresh], minlength=len(names))[chosen]
                yield pa.RecordBatch.from_arrays([pa.array(names[chosen].view(np.int64)), binary_pieces(shingles[fresh], held)],
                                                 ["doc_id", "items"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts.mapInArrow(sign, _PARAGRAPHS).write.parquet(f"{folder}/paragraphs")
    known = spark.read.schema(_PARAGRAPHS).parquet(f"{folder}/paragraphs")
    bands_of = known.filter("bands is not null").select(F.col("whole").alias("id"), F.posexplode("bands"))
    buckets = stored(shared_buckets(bands_of.select(F.xxhash64("pos", "col").alias("key"), "id")), "buckets")
    least = buckets.groupBy("key").agg(F.min("id").alias("b"))
    groups = connected_components(buckets.join(least, "key").select(F.col("id").alias("a"), "b"))
    sets = likely_members(texts.mapInArrow(full_sets, "doc_id long, items binary"), groups).dropDuplicates(["doc_id"])
    sets = stored(sets.join(groups, F.col("doc_id") == F.col("node")).select("component", F.col("doc_id").alias("id"), "items"), "sets")
    large = stored(sets.groupBy("component").agg(F.count("*").alias("size")).filter(F.col("size") > BLOCK).select("component"), "large")
    split = stored(rare_groups(sets.join(large, "component", "left_semi"), percent), "split")
    links = linked_sets(in_lots(sets.join(large, "component", "left_anti")), percent)
    parts = connected_components(links.union(linked_sets(in_lots(split), percent)))
    repeated = known.groupBy("whole").agg(F.count("*").alias("n")).filter("n > 1").join(
        parts, F.col("whole") == F.col("node"), "left_anti").select("whole", F.col("whole").alias("cluster"))
    parts = stored(parts.select(F.col("node").alias("whole"), F.col("component").alias("cluster")).union(repeated), "clusters")
    found = stored(known.drop("bands").join(parts, "whole"), "found")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "paragraph", "id", "first_word")
    first = stored(found.groupBy("cluster").agg(F.min(place).alias("stays")), "first")
    # ids count the paragraphs of a task one by one, so neighbours of one text have consecutive ids
    text = F.col("id") - F.col("paragraph")
    run = F.col("paragraph") - F.row_number().over(Window.partitionBy("text").orderBy("paragraph"))
    found = found.withColumn("text", text).withColumn("run", run)
    return found.withColumn("run_words", F.sum("n_words").over(Window.partitionBy("text", "run"))).join(first, "cluster").select(
        "doc_id", "paragraph", "first_word", "n_words", "cluster", F.col("stays.doc_id").alias("stays_doc_id"),
        F.col("stays.first_word").alias("stays_first_word"), (F.col("id") != F.col("stays.id")).alias("removed"), "run_words")


def repeated_short_lines(docs: DataFrame, least: int = SHINGLE_WORDS, most: int = MIN_WORDS - 1) -> DataFrame:
    """Whole lines of ``least`` to ``most`` words that occur more than once: (doc_id, line, n_words, cluster, copies, removed).

    Headings, notices and the like: too short to count as a passage, and too common to delete unseen. Letter case
    (A-Z) and white space do not matter. ``line`` is the number of the line in the text; the first
    of the smallest ``doc_id`` stays. Null and empty texts have no lines.
    """
    prepare(docs.sparkSession)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in slices(batches, "text"):
            found = [(doc, k, line) for doc, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch, "text"))
                     for k, line in enumerate(text.split("\n")) if len(line) >= 2 * least - 1]
            hashes, counts = word_hashes([line for *_, line in found])
            starts = np.cumsum(counts) - counts
            place = np.arange(len(hashes)) - np.repeat(starts, counts)
            sums = np.append(np.uint64(0), np.cumsum(mix(hashes + place.astype(np.uint64))))
            names = (sums[starts + counts] - sums[starts]).view(np.int64)
            good = np.flatnonzero((counts >= least) & (counts <= most))
            yield pa.RecordBatch.from_arrays(
                [pa.array(number + good), pa.array([found[k][0] for k in good.tolist()], pa.int64()),
                 pa.array([found[k][1] for k in good.tolist()], pa.int32()), pa.array(counts[good].astype(np.int32)), pa.array(names[good])],
                ["id", "doc_id", "line", "n_words", "cluster"])
            number += len(found)

    lines = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        name, "id long, doc_id long, line int, n_words int, cluster long"), "short_lines")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "line", "id")).alias("stays")
    shared = stored(lines.groupBy("cluster").agg(F.count("*").alias("copies"), first).filter("copies > 1"), "repeated_lines")
    return lines.join(shared, "cluster").select("doc_id", "line", "n_words", "cluster", "copies", (F.col("id") != F.col("stays.id")).alias("removed"))


def remove_paragraphs(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """``docs`` (one row for each ``doc_id``) without the paragraphs that ``duplicates`` marks as removed.

    A paragraph goes with the white space behind it.
    """
    spark = docs.sparkSession
    prepare(spark)
    spans = F.array_sort(F.collect_set(F.struct("first_word", "n_words")))
    gone = duplicates.filter("removed").groupBy("doc_id").agg(spans.alias("gone"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = []
            for text, spans in zip(texts_of(batch, "text"), batch.column("gone").to_pylist()):
                starts = [*[m.start() for m in _WORD.finditer(text)], len(text)]
                kept, at = [], 0
                for span in spans:
                    kept.append(text[at:starts[span["first_word"]]])
                    at = starts[span["first_word"] + span["n_words"]]
                out.append("".join([*kept, text[at:]]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, pa.string())], ["of", "cut"])

    changed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(gone, "doc_id").mapInArrow(cut, "of long, cut string")
    return docs.join(changed, docs["doc_id"] == changed["of"], "left").select(
        *[F.coalesce("cut", docs["text"]).alias("text") if c == "text" else docs[f"`{c}`"] for c in docs.columns])
