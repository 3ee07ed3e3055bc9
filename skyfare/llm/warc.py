"""WARC archives with an index: written once, then read by coalesced byte ranges.

Pages are written as gzip members of WARC/1.1 records, with an index row (file,
offset, length, URL, digest) for each. Pages of equal payload share one response
record; the others are revisit records that refer to it. Reading starts from any
selection of index rows: its byte ranges are sorted and neighbours are read in
one request.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir, stored
from .batches import prepare, slices
from .token_files import make_folder, shared_file

INDEX = "file string, offset long, length long, url string, digest string, page_id long, record_type string"
RECORDS = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
           "refers_to long, payload binary")
_FILE_BYTES = 1 << 30
_GAP_BYTES = 64 << 10
_RANGE_BYTES = 8 << 20
#: Compressed bytes that one task reads.
_TASK_BYTES = 4 << 20


def payload_digest(payload: bytes) -> str:
    """The bare upper-case base32 SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _clean(value: str | None) -> str:
    return " ".join((value or "").split())


def record(page_id: int | None, url: str | None, payload: bytes | None, digest: str, size: int, refers_to: int | None = None) -> bytes:
    """One WARC record; without payload it is a revisit, which keeps only the HTTP header of the page."""
    revisit = payload is None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Target-URI: {_clean(url)}",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        head[2:2] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                     f"WARC-Refers-To: <urn:page:{'' if refers_to is None else refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(raw: bytes) -> dict:
    """The fields of one record; a response's digest and size are those of the payload that it holds."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = {k: int(v) if (v := fields[k][len("<urn:page:"):-1]) else None
              for k in ("WARC-Record-ID", "WARC-Refers-To") if k in fields}
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind = fields["WARC-Type"]
    stored = int(http.rpartition(b"Content-Length: ")[2])
    return {"page_id": number["WARC-Record-ID"], "url": fields["WARC-Target-URI"], "record_type": kind,
            "payload_bytes": len(payload) if kind == "response" else stored,
            "payload_digest": payload_digest(payload) if kind == "response"
            else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "refers_to": number.get("WARC-Refers-To"), "payload": payload if kind == "response" else None}


def records_to_write(pages: DataFrame) -> DataFrame:
    """A row for each record: (page_id, url, sha, size, html, refers_to), html null for revisits.

    Every choice follows from the contents of the rows, so it is the same whenever a task runs
    again, in whatever order the rows come. Rows that repeat as a whole are counted, and the count is
    written as that many records, one of them a response if the payload has no better one.
    """
    sha, size = F.unhex(F.sha1(F.col("html").cast("binary"))), F.octet_length("html").cast("long")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.select("*", sha.alias("sha"), size.alias("size"))
    keys = rows.groupBy("sha", "size", "page_id", "url").agg(F.count("*").alias("n"))
    best = F.max(F.struct("page_id", "url")).alias("best")  # null ids come last
    shared = stored(keys.groupBy("sha").agg(F.sum("n").alias("copies"), best).filter("copies > 1").select("sha", "best"), "shared")
    is_best = F.struct("page_id", "url") == F.col("best")
    joined = rows.join(shared, "sha", "left")
    fields = ["page_id", "url", "sha", "size", "html"]
    alone = joined.filter("best is null").select(*fields)
    chosen = joined.filter(is_best).groupBy("page_id", "url", "sha", "size").agg(F.first("html").alias("html")).select(*fields)
    more = F.col("n") - F.when(is_best, 1).otherwise(0)
    revisits = keys.join(shared, "sha").select("*", more.alias("more")).filter("more > 0").select(
        *fields[:4], F.lit(None).cast("string").alias("html"), F.col("best.page_id").alias("refers_to"),
        F.explode(F.sequence(F.lit(1).cast("long"), "more"))).drop("col")
    return alone.union(chosen).withColumn("refers_to", F.lit(None).cast("long")).union(revisits)


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) and return the index.

    Of the pages with equal payload, the one with the largest ``page_id`` is the
    response; of rows that repeat this id, one is. Null html is the empty payload; null ids and
    URLs are kept as null and empty. Other columns are ignored.
    """
    spark = pages.sparkSession
    prepare(spark)
    folder = folder or run_dir(spark, "warc")
    marked = records_to_write(pages)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, at = None, "", 0
        for batch in slices(batches, "html"):
            index = []
            for page_id, url, sha, size, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or at > _FILE_BYTES:
                    if out is not None:
                        out.close()
                    make_folder(f"{folder}/archives")
                    path, at = f"{folder}/archives/{uuid.uuid4().hex}.warc.gz", 0
                    out = shared_file(path, "w")
                payload = None if html is None else html.encode("utf-8", "surrogatepass")
                digest = base64.b32encode(sha).decode()
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                member = packer.compress(record(page_id, url, payload, digest, size, refers_to)) + packer.flush()
                out.write(member)
                index.append({"file": path, "offset": at, "length": len(member), "url": url, "digest": digest,
                              "page_id": page_id, "record_type": "revisit" if html is None else "response"})
                at += len(member)
            yield pa.RecordBatch.from_pylist(index, pa.schema([
                ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()),
                ("digest", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string())]))
        if out is not None:
            out.close()

    marked.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def ranges(rows: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join sorted (file, offset, length) rows into ranges to read: (file, start, end, members)."""
    members: list[tuple[int, int]] = []
    file, start, end = "", 0, 0
    for path, offset, length in rows:
        if members and (path != file or offset > end + _GAP_BYTES or offset + length - start > _RANGE_BYTES):
            yield file, start, end, members
            members = []
        if not members:
            file, start, end = path, offset, offset
        members.append((offset, length))
        end = max(end, offset + length)
    if members:
        yield file, start, end, members


def read_records(spark: SparkSession, index: DataFrame) -> DataFrame:
    """Read the records of the given index rows; tasks are as many as their bytes call for, not the index's."""
    prepare(spark)
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // _TASK_BYTES

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, opened = None, ""
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
                            ("payload", pa.binary())])
        for batch in batches:
            for file, start, end, members in ranges(list(zip(*(c.to_pylist() for c in batch.columns)))):
                if file != opened:
                    if stream is not None:
                        stream.close()
                    stream, opened = shared_file(file, "r"), file
                stream.seek(start)
                raw = stream.read(end - start)
                yield pa.RecordBatch.from_pylist(
                    [parse(zlib.decompress(raw[o - start:o - start + n], 31)) for o, n in members], schema)
        if stream is not None:
            stream.close()

    return (index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")
            .sortWithinPartitions("file", "offset").mapInArrow(read, RECORDS))
