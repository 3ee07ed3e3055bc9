"""Helpers for operators that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package

SLICE_BYTES = 4 << 20
#: ASCII white space: the blank, and the characters 9 to 13.
BLANKS = " \t\n\x0b\x0c\r"


def prepare(spark: SparkSession) -> None:
    """Ship this package to the workers and bound Arrow batches by bytes.

    Batches are bounded by rows only as Spark comes, so that ten thousand long
    texts would travel in one batch.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(SLICE_BYTES))


def whole_row(docs: DataFrame) -> Column:
    """All columns as one struct ``row``, so that new columns cannot clash with any of them."""
    return F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")


def with_fields(rows: DataFrame, more: str) -> T.StructType:
    """The schema of ``rows`` with more fields, given as DDL."""
    return T.StructType([*rows.schema.fields, *T.StructType.fromDDL(more).fields])


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of ``column``, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.nan_to_num(pc.binary_length(values(batch, column)).to_numpy(zero_copy_only=False).astype(float))
        group = (np.cumsum(sizes) // limit).astype(np.int64)
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


def values(batch: pa.RecordBatch, column: str) -> pa.Array:
    """A column of a batch, or ``row.name`` for a field of its struct ``row``."""
    name, _, field = column.partition(".")
    return pc.struct_field(batch.column(name), field) if field else batch.column(name)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a batch; null counts as the empty text."""
    return [x or "" for x in values(batch, column).to_pylist()]


def binary_pieces(items: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """One binary value for each run of ``lengths`` consecutive elements of ``items``."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64) * items.itemsize, out=offsets[1:])
    if offsets[-1] < 2**31:
        return pa.BinaryArray.from_buffers(pa.binary(), len(lengths),
                                           [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(items)])
    raise ValueError("a batch of pieces holds over 2 GiB; use smaller batches")
