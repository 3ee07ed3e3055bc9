"""Token ids of a corpus in binary files, in document order.

A file is a run of chunks. A chunk holds whole documents: a header of five
64-bit numbers (documents, ids, blocks, words, escapes), then the document ids
with a flag for null, the number of tokens of each document, and the Simple-8b
code of all ids. ``write_token_files`` returns a table of the files; a file that
is not in it comes from a failed attempt and is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_dir
from . import simple8b, token_ids
from .batches import binary_pieces, prepare, slices, texts_of

FILES = "part int, path string, documents long, ids long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"
_HEADER = 5


def shared_file(uri: str, mode: str):
    """Open a file of the shared folder by its URI, for reading or writing."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")
    return store.open_output_stream(path, compression=None) if mode == "w" else store.open_input_file(path)


def make_folder(uri: str) -> None:
    """Create a folder of the shared file system."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")
    store.create_dir(path, recursive=True)


def _chunk(doc_ids: list, ids: np.ndarray, sizes: np.ndarray) -> bytes:
    code = simple8b.encode(ids)
    header = np.array([len(sizes), len(ids), len(code.blocks), len(code.words), len(code.escapes)], np.int64)
    names = np.array([x or 0 for x in doc_ids], np.int64)
    nulls = np.array([x is None for x in doc_ids], np.uint8)
    return b"".join(a.tobytes() for a in (header, names, nulls, sizes.astype(np.int64), code.blocks, code.words,
                                          code.escapes))


def read_chunks(stream) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Document ids, numbers of tokens and token ids of each chunk."""
    def take(kind, n: int) -> np.ndarray:
        return np.frombuffer(stream.read(n * np.dtype(kind).itemsize), kind)

    while len(header := take(np.int64, _HEADER)):
        documents, n, blocks, words, escapes = header.tolist()
        names, nulls, sizes = take(np.int64, documents), take(np.uint8, documents), take(np.int64, documents)
        first = take(np.uint32, blocks)
        code = simple8b.Coded(take(np.uint64, words), first, take(np.uint64, escapes), n)
        yield [None if null else x for x, null in zip(names.tolist(), nulls)], sizes, simple8b.decode(code)


def write_token_files(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 1,
                      folder: str | None = None) -> DataFrame:
    """Write the ids of every ``text`` in ascending ``doc_id`` order; return the table of files.

    Each document is closed by ``end_id``. Null texts are empty, null ids come
    first, and rows of equal id are ordered by their text. Other columns are
    ignored. The folder defaults to a new one under the shared folder.
    """
    spark = docs.sparkSession
    prepare(spark)
    folder = folder or run_dir(spark, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, path = TaskContext.get().partitionId(), f"{folder}/ids/{uuid.uuid4().hex}.s8b"
        tokenizer, out, documents, total = token_ids.load(tokenizer_file), None, 0, 0
        for batch in slices(batches, "text"):
            if out is None:
                make_folder(f"{folder}/ids")
                out = shared_file(path, "w")
            ids, sizes = tokenizer.encode(texts_of(batch, "text"), end_id)
            out.write(_chunk(batch.column("doc_id").to_pylist(), ids, sizes))
            documents, total = documents + len(sizes), total + len(ids)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path],
                                              "documents": [documents], "ids": [total]})

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"), "text")
     .mapInArrow(write, FILES).write.parquet(f"{folder}/files"))
    return spark.read.schema(FILES).parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Read the files back, a row for each document with its ids as little-endian unsigned 32-bit numbers.

    ``start`` counts the ids of all documents before it. One file is one task.
    """
    prepare(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                with shared_file(row["path"], "r") as stream:
                    for names, sizes, ids in read_chunks(stream):
                        ends = start + np.cumsum(sizes)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(names, pa.int64()), pa.array(ends - sizes), pa.array(sizes),
                             binary_pieces(ids.astype("<u4"), sizes)], ["doc_id", "start", "n_tokens", "ids"])
                        start = int(ends[-1])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file only
    starts = files.select("part", "path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))
    return starts.repartitionByRange(max(1, files.count()), "part").mapInArrow(read, DOCUMENTS)
