"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

1. Each document's word shingles give MinHash samples. Groups of samples are
   bands; documents that share a band are candidates. The samples are also
   folded into an odd sketch, a bitmap of parities: the number of ones in the
   exclusive-or of two sketches estimates how many samples differ.
2. Inside a band's bucket, sketches drop pairs that are clearly too different.
   What stays links into clusters that hold every true link with them.
3. Inside a cluster, full shingle sets are compared in blocks, so that a large
   cluster is spread over many tasks, and only a link to the smallest document of
   each connected part is kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_dir, stored
from .batches import prepare, slices, texts_of, whole_row
from .components import connected_components
from .hashing import min_hashes, mix, shingle_sets

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS, BAND_ROWS = 32, 4
SKETCH_BITS = 512
#: Standard deviations that an estimate may lie below the threshold before a pair is dropped.
SLACK = 4.5
CHUNK, BLOCK = 4096, 1024
#: Bits of the broadcast map of clustered ids: 8 MB, whatever the size of the corpus.
MAP_BITS = 1 << 26


def band_keys(samples: np.ndarray, rows: int) -> np.ndarray:
    """One key for each band of ``rows`` samples."""
    out = np.zeros((len(samples), samples.shape[1] // rows), np.uint64)
    for r in range(rows):
        out = mix(out + samples[:, r::rows])
    return out.view(np.int64)


def set_hash(items: np.ndarray) -> np.uint64:
    """A hash of a set of hashes."""
    return np.bitwise_xor.reduce(mix(items + np.uint64(1)))


def odd_sketches(samples: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """Parity bitmaps of rows of samples, as rows of 64-bit words."""
    place = (mix(samples + np.arange(samples.shape[1], dtype=np.uint64)) % np.uint64(bits)).astype(np.int64)
    place += np.arange(len(samples))[:, None] * bits
    odd = np.bincount(place.ravel(), minlength=len(samples) * bits).astype(np.uint8) & 1
    return np.packbits(odd.reshape(len(samples), bits), axis=1).view(np.uint64)


def max_differing_bits(samples: int, percent: int, bits: int = SKETCH_BITS) -> int:
    """Most ones in the exclusive-or of two sketches whose sets may still reach ``percent`` similarity."""
    share = percent / 100
    lowest = max(0.0, share - SLACK * math.sqrt(share * (1 - share) / samples))
    expected = bits / 2 * (1 - (1 - 2 / bits) ** (2 * samples * (1 - lowest)))
    return math.ceil(expected + SLACK * math.sqrt(expected) / 2)


def local_parts(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest row that it reaches."""
    part = np.arange(len(near))
    for start in range(len(near)):
        if part[start] == start:
            reached = near[start].copy()
            reached[start] = True
            edge = reached.copy()
            while edge.any():
                edge = near[edge].any(axis=0) & ~reached
                reached |= edge
            part[reached] = start
    return part


def shared_buckets(bands: DataFrame) -> DataFrame:
    """Distinct rows of (key, id) whose key has several ids, dealt into chunks of at most ``CHUNK`` rows."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def cut(final: bool) -> pa.RecordBatch:
            nonlocal keys, ids
            starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)) if len(keys) else np.zeros(0, np.int64)
            done = len(keys) if final or not len(starts) else int(starts[-1])
            if not final and len(keys) - done >= CHUNK:
                done = len(keys)
            size = np.diff(np.append(starts[starts < done], done))
            place = np.arange(done) - np.repeat(starts[starts < done], size)
            chunk = np.repeat(ids[starts[starts < done]], size) + place // CHUNK
            several = np.repeat(size, size) > 1
            out = pa.RecordBatch.from_arrays([pa.array(keys[:done][several]), pa.array(chunk[several]),
                                              pa.array(ids[:done][several])], ["key", "chunk", "id"])
            keys, ids = keys[done:], ids[done:]
            return out

        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            ids = np.concatenate([ids, batch.column("id").to_numpy()])
            fresh = np.append(True, (np.diff(keys) != 0) | (np.diff(ids) != 0))[:len(keys)]
            keys, ids = keys[fresh], ids[fresh]
            yield cut(final=False)
        yield cut(final=True)

    return (bands.repartitionByRange("key", F.xxhash64("id", "key")).sortWithinPartitions("key", F.xxhash64("id", "key"))
            .mapInArrow(runs, "key long, chunk long, id long"))


def similar_sketches(signatures: DataFrame, most_bits: int, repeated: bool = False) -> DataFrame:
    """Links (a, b) that join the ids of ``signatures`` (id, bands, sketch) that share a band and a like sketch.

    In a bucket of several chunks, only ids of one chunk are linked. With ``repeated``, equal rows may occur.
    """
    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(ids), -1)
        near = np.empty((len(ids), len(ids)), bool)
        for k in range(0, len(ids), 128):
            near[k:k + 128] = np.bitwise_count(sketches[k:k + 128, None] ^ sketches[None]).sum(-1, np.uint16) <= most_bits
        part = local_parts(near)
        linked = part != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[part[linked]]})

    bands = signatures.select("id", F.posexplode("bands")).select(F.xxhash64("pos", "col").alias("key"), "id")
    sketches = signatures.select("id", "sketch").dropDuplicates(["id"]) if repeated else signatures.select("id", "sketch")
    return (shared_buckets(bands).join(sketches, "id").groupBy("key", "chunk")
            .applyInArrow(compare, "a long, b long").distinct())


def link_similar(ids: np.ndarray, items: list[np.ndarray], percent: int) -> pa.Table:
    """Links (a, b) that join the ids whose sets share ``percent`` per cent, found exactly by a product of matrices."""
    sizes = np.array([len(x) for x in items], np.int64)
    owner = np.repeat(np.arange(len(ids)), sizes)
    _, column, seen = np.unique(np.concatenate(items), return_inverse=True, return_counts=True)
    shared = seen > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    by_column = np.argsort(column, kind="stable")
    column, owner = column[by_column], owner[by_column]
    common = np.zeros((len(ids), len(ids)), np.float32)
    for k in range(0, int(shared.sum()), 2048):
        low, high = np.searchsorted(column, (k, k + 2048))
        part = np.zeros((len(ids), min(2048, int(shared.sum()) - k)), np.float32)
        part[owner[low:high], column[low:high] - k] = 1
        common += part @ part.T
    part = local_parts(100 * common >= percent * (sizes[:, None] + sizes[None] - common))
    linked = part != np.arange(len(ids))
    return pa.table({"a": ids[linked], "b": ids[part[linked]]})


def linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all ids whose full sets are similar, inside each cluster of ``sets`` (cluster, id, items).

    Clusters are compared block by block; a block holds about ``BLOCK`` sets.
    """
    def compare(table: pa.Table) -> pa.Table:
        items = [np.frombuffer(x, np.uint64) for x in table.column("items").to_pylist()]
        return link_similar(table.column("id").to_numpy(), items, percent)

    sizes = sets.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = sets.join(sizes, "cluster").withColumn("mine", mine).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (dealt.groupBy("cluster", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))
            .applyInArrow(compare, "a long, b long"))


def likely_members(texts: DataFrame, clusters: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``doc_id`` is a ``node`` of ``clusters``, and few others.

    The nodes are hashed to a bitmap of fixed size, which every task gets. So texts without a
    candidate are dropped where they are read, before the join on ids moves any text.
    """
    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(MAP_BITS)) + 1

    bitmap = clusters.groupBy(F.bitmap_bucket_number(slot("node")).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot("node"))).alias("bits"))
    place = F.bitmap_bit_position(slot("doc_id"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (place % 8).cast("int")) == 1
    return texts.join(F.broadcast(bitmap), (F.bitmap_bucket_number(slot("doc_id")) == F.col("bucket")) & marked, "left_semi")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Class every document: (doc_id, n_shingles, component_id, kept), a row for each row of ``docs``.

    Documents are linked when their shingle sets share at least ``percent`` per
    cent; the component is the smallest id reachable by links. Null and empty
    texts are linked with nothing. Rows of equal id count as one document, and
    rows without an id have no component. Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare(spark)
    folder = run_dir(spark, "near-duplicates")
    samples = BANDS * BAND_ROWS

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(texts_of(batch, "text"), words)
            full = [k for k, s in enumerate(sets) if len(s)]
            bands: list = [None] * len(sets)
            sketches: list = [None] * len(sets)
            whole = np.zeros(len(sets), np.uint64)
            if full:
                drawn = min_hashes([sets[k] for k in full], samples)
                for k, row, sketch in zip(full, band_keys(drawn, BAND_ROWS), odd_sketches(drawn)):
                    bands[k], sketches[k] = row, sketch.tobytes()
                    whole[k] = set_hash(sets[k])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(whole.view(np.int64)),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "whole", "bands", "sketch"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts.mapInArrow(sign, "doc_id long, n_shingles long, whole long, bands array<long>, sketch binary").write.parquet(
        f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    known = signed.filter("n_shingles > 0 and doc_id is not null")
    # one document stands for all with the same set
    same = known.groupBy("whole", "n_shingles").agg(F.min("doc_id").alias("id"))
    copies = known.join(same, ["whole", "n_shingles"]).select(F.col("doc_id").alias("a"), F.col("id").alias("b")).filter("a != b")
    first = known.join(same.select("id").distinct(), F.col("doc_id") == F.col("id"), "left_semi").select(
        F.col("doc_id").alias("id"), "bands", "sketch")
    clusters = connected_components(similar_sketches(first, max_differing_bits(samples, percent)))

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(texts_of(batch, "text"), words)
            yield pa.RecordBatch.from_arrays([batch.column("cluster"), batch.column("id"),
                                              pa.array([s.tobytes() for s in sets], pa.binary())], ["cluster", "id", "items"])

    members = likely_members(texts, clusters).join(clusters, F.col("doc_id") == F.col("node")).select(
        F.col("component").alias("cluster"), F.col("doc_id").alias("id"), "text")
    members.mapInArrow(collect_sets, "cluster long, id long, items binary").write.parquet(f"{folder}/sets")
    links = linked_sets(spark.read.parquet(f"{folder}/sets"), percent)
    parts = connected_components(links.union(copies))
    component = F.coalesce("component", "doc_id")
    return signed.join(parts, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: that of the smallest ``doc_id``.

    Every row counts as a document of its own, so that of rows that repeat as a
    whole, or that have no id, one stays as well. Rows without words all stay.
    """
    rows = stored(docs.select(whole_row(docs), F.monotonically_increasing_id().alias("number")), "numbered")
    groups = stored(near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text"), words, percent).select(
        F.col("doc_id").alias("number"), F.col("component_id").alias("component")), "groups")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "number")
    stays = (groups.join(rows.select("number", F.col("row.doc_id").alias("doc_id")), "number")
             .groupBy("component").agg(F.min(place).alias("first")).select("first.number"))
    gone = stored(groups.select("number").join(stays, "number", "left_anti"), "gone")
    return rows.join(gone, "number", "left_anti").select("row.*")
