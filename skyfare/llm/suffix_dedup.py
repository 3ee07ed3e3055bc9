"""Exact removal of byte strings that repeat anywhere in a corpus.

Suffixes are ordered by digits from the most significant one, only as deep as
the threshold, and a group that has one suffix left drops out at once. The first
digit is read where a text's own content says (at the least hash of each
window), so equal windows are always compared at the same place:

1. a gram of ``GRAM`` bytes inside each window; few occur twice;
2. around those, the part that ``STEP`` neighbouring windows share: if it occurs
   once, none of them repeats, and if it always lies in the same longer string
   that spans them, all of them do;
3. the remaining windows to their full depth.

The groups that are left are exactly the repeated windows. Texts are written
once, in shards. Each pass exchanges only the distinct hashes of a shard, so a
string that occurs in a third of all documents is one entry for each shard.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_dir
from .batches import prepare, slices, texts_of, values, whole_row, with_fields
from .hashing import RangeHash
from .token_files import make_folder, shared_file

DEPTH, GRAM, STEP = 200, 64, 16
SHARD_BYTES = 24 << 20
#: Texts examined at once. A pass holds some fifty bytes for each byte of text.
PART_BYTES = 512 << 10
_REPEATED = "shard long, bucket long, same binary, mixed binary"
_PLACE_BITS = np.uint64(28)


def window_grams(hashes: RangeHash, starts: np.ndarray, ends: np.ndarray, depth: int, gram: int) -> tuple:
    """Every window of ``depth`` bytes inside a document, and the place of its gram of least hash."""
    n = int(ends[-1]) if len(ends) else 0
    if n < depth:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = hashes.of(slice(0, n - gram + 1), slice(gram, n + 1))
    least = (least >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(least), dtype=np.uint64)
    inside = np.zeros(n - depth + 1, bool)
    for start, end in zip(starts.tolist(), ends.tolist()):
        least[max(start, end - gram + 1):end] = np.iinfo(np.uint64).max
        inside[start:max(start, end - depth + 1)] = True
    width, size = depth - gram + 1, 1
    while size * 2 <= width:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    if size < width:
        least = np.minimum(least[:size - width], least[width - size:])
    window = np.flatnonzero(inside)
    return window, (least[window] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)


def _in(ordered: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(hashes), bool)
    return ordered[np.minimum(np.searchsorted(ordered, hashes), len(ordered) - 1)] == hashes


def examine(data: np.ndarray, sizes: np.ndarray, known: list[tuple], depth: int = DEPTH, gram: int = GRAM,
            step: int = STEP) -> tuple[np.ndarray, np.ndarray]:
    """One pass over the texts in ``data``, given what earlier passes found.

    Passes 0 to 2 return the hashes to compare, one for each place, each with a
    tag that tells what surrounds it (0: to be looked at more closely). The last
    pass returns the starts of repeated windows, and no tags.
    """
    ends = np.cumsum(sizes)
    starts = ends - sizes
    hashes = RangeHash(data)
    window, place = window_grams(hashes, starts, ends, depth, gram)
    begins = np.flatnonzero(np.diff(place, prepend=-1))
    grams = hashes.of(place[begins], place[begins] + gram)
    if not known:
        found = grams[np.unique(place[begins], return_index=True)[1]]
        return found, np.ones(len(found), np.uint64)
    alive = np.repeat(_in(known[0][0], grams), np.diff(np.append(begins, len(window))))
    window, place = window[alive], place[alive]
    block = (place - window) // step
    begins = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
    last = place[begins] - block[begins] * step
    shared = hashes.of(last, last - step + 1 + depth)
    if len(known) == 1:
        last, at = np.unique(last, return_index=True)
        first, document = last - step + 1, np.searchsorted(ends, window[begins[at]], "right")
        whole = (first >= starts[document]) & (last + depth <= ends[document])
        spans = np.zeros(len(at), np.uint64)
        spans[whole] = hashes.of(first[whole], last[whole] + depth) | np.uint64(1)
        return shared[at], spans
    size = np.diff(np.append(begins, len(window)))
    settled = window[np.repeat(_in(known[1][0], shared), size)]
    undecided = window[np.repeat(_in(known[1][1], shared), size)]
    deepest = hashes.of(undecided, undecided + depth)
    if len(known) == 2:
        return deepest, np.ones(len(deepest), np.uint64)
    return np.concatenate([settled, undecided[_in(known[2][0], deepest)]]), np.zeros(0, np.uint64)


def removed_bytes(repeated: np.ndarray, n: int, depth: int = DEPTH) -> np.ndarray:
    """Which of ``n`` bytes are covered by windows that start at ``repeated``."""
    change = np.zeros(n + 1, np.int32)
    change[repeated] += 1  # windows are distinct
    closing = np.bincount(repeated + depth, minlength=n + 1)[:n + 1].astype(np.int32)
    return np.cumsum(change - closing)[:n] > 0


def _read_shard(path: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    with shared_file(path, "r") as stream:
        for batch in slices(pa.ipc.open_stream(stream), "row.text", PART_BYTES):
            parts = [t.encode("utf-8", "surrogatepass") for t in texts_of(batch, "row.text")]
            yield batch, np.frombuffer(b"".join(parts), np.uint8), np.array([len(p) for p in parts], np.int64)


def _known(row: dict) -> list[tuple[np.ndarray, np.ndarray]]:
    return [tuple(np.frombuffer(b"".join(p[kind] for p in found or []), np.uint64) for kind in ("same", "mixed"))
            for found in row["known"]]


def _grouped(hashes: np.ndarray, tags: np.ndarray, twice: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct hashes in order, the tag of each (0 if tags differ), and whether it occurs twice."""
    order = np.argsort(hashes, kind="stable")
    hashes, tags, twice = hashes[order], tags[order], twice[order]
    begins = np.flatnonzero(np.diff(hashes, prepend=hashes[:1] ^ np.uint64(1)))
    if not len(begins):
        return hashes, tags, twice
    least, most = np.minimum.reduceat(tags, begins), np.maximum.reduceat(tags, begins)
    several = np.logical_or.reduceat(twice, begins) | (np.diff(np.append(begins, len(hashes))) > 1)
    return hashes[begins], np.where(least == most, most, np.uint64(0)), several


def _repeated_in_bucket(table: pa.Table) -> pa.Table:
    """Of one range of hashes, those that repeat in the corpus, for each shard that has them."""
    parts = [np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()]
    tags = np.frombuffer(b"".join(table.column("tags").to_pylist()), np.uint64)
    twice = np.frombuffer(b"".join(table.column("twice").to_pylist()), bool)
    hashes, tags, several = _grouped(np.concatenate(parts), tags, twice)
    same, mixed = hashes[several & (tags > 0)], hashes[several & (tags == 0)]
    return pa.table({"shard": table.column("shard"), "bucket": table.column("bucket"),
                     "same": pa.array([p[_in(same, p)].tobytes() for p in parts], pa.binary()),
                     "mixed": pa.array([p[_in(mixed, p)].tobytes() for p in parts], pa.binary())})


def valid_text(column: str) -> Column:
    """The bytes as text, without characters that a cut has split.

    Split characters become U+FFFD and go. Those that the text itself holds are escaped meanwhile.
    """
    lost, escape = "\ufffd", "\ufdd0"
    replaced = lambda text, pairs: reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), pairs, text)
    escaped = replaced(F.col(column).cast("string"), [(escape, escape + "0"), (lost, escape + "1")])
    return replaced(F.make_valid_utf8(escaped), [(lost, ""), (escape + "1", lost), (escape + "0", escape)])


def remove_repeats(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Remove every byte of ``text`` that a ``depth``-byte string covers which also starts elsewhere.

    Returns the struct ``row`` with all columns of ``docs``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the remaining
    bytes. Texts are taken as UTF-8, null as empty; a match never crosses
    documents. All copies of a repeated string go, the first included, and rows
    that repeat as a whole count as copies. Texts shorter than ``depth`` stay.
    """
    spark = docs.sparkSession
    prepare(spark)
    folder = run_dir(spark, "suffix-dedup")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(whole_row(docs))

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, stream, size, path = None, None, 0, ""
        for batch in slices(batches, "row.text"):
            if out is None:
                make_folder(f"{folder}/texts")
                path, size = f"{folder}/texts/{uuid.uuid4().hex}", 0
                stream = shared_file(path, "w")
                out = pa.ipc.new_stream(stream, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd"))
            out.write_batch(batch)
            size += sum(len(t) for t in values(batch, "row.text").to_pylist() if t)
            if size >= SHARD_BYTES:
                out.close()
                stream.close()
                out = None
                yield pa.RecordBatch.from_pydict({"path": [path]})
        if out is not None:
            out.close()
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    rows.mapInArrow(write_shards, "path string").write.parquet(f"{folder}/shards")
    shards = spark.read.schema("path string").parquet(f"{folder}/shards").select(F.xxhash64("path").alias("shard"), "path")
    n = max(1, shards.count())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                known = _known(row)
                found = [examine(data, sizes, known, depth) for _, data, sizes in _read_shard(row["path"])]
                hashes, tags = (np.concatenate(x) for x in zip(*found))
                hashes, tags, twice = _grouped(hashes, tags, np.zeros(len(hashes), bool))
                bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                cuts = np.searchsorted(bucket, np.arange(buckets + 1)).tolist()
                for b, (low, high) in enumerate(zip(cuts, cuts[1:])):
                    if high > low:
                        yield pa.RecordBatch.from_pydict({
                            "bucket": [b], "shard": [row["shard"]], "hashes": [hashes[low:high].tobytes()],
                            "tags": [tags[low:high].tobytes()], "twice": [twice[low:high].tobytes()]})

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                known = _known(row)
                for texts, data, sizes in _read_shard(row["path"]):
                    gone = removed_bytes(examine(data, sizes, known, depth)[0], len(data), depth)
                    ends = np.cumsum(sizes)
                    kept, removed, spans = [], [], []
                    for end, size in zip(ends.tolist(), sizes.tolist()):
                        mine = gone[end - size:end]
                        kept.append(data[end - size:end][~mine].tobytes())
                        removed.append(int(mine.sum()))
                        spans.append(int((np.diff(mine.astype(np.int8), prepend=0) == 1).sum()))
                    yield pa.RecordBatch.from_arrays(
                        [texts.column("row"), pa.array(sizes), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                         pa.array(kept, pa.binary())], ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    tasks = shards.withColumn("known", F.array().cast("array<array<struct<bucket:long,same:binary,mixed:binary>>>"))
    for turn in range(3):
        (tasks.repartitionByRange(n, "shard").mapInArrow(compare, "bucket long, shard long, hashes binary, tags binary, twice binary")
         .groupBy("bucket").applyInArrow(_repeated_in_bucket, _REPEATED)
         .write.parquet(f"{folder}/repeated-{turn}"))
        found = (spark.read.schema(_REPEATED).parquet(f"{folder}/repeated-{turn}")
                 .groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("bucket", "same", "mixed"))).alias("found")))
        tasks = tasks.join(found, "shard", "left").select("shard", "path", F.concat("known", F.array("found")).alias("known"))
    return tasks.repartitionByRange(n, "shard").mapInArrow(
        clean, with_fields(rows, "n_bytes long, n_removed long, n_spans long, kept binary"))
