"""Packing of documents into training sequences, in their order.

Each partition is one stream of token ids. A sequence may end at the end of a
document, at the end of a sentence (for a small penalty) or, inside very long
sentences, elsewhere (for a larger one). Dynamic programming over these places
finds the cuts with the least padding plus penalties. The padding of a sequence
falls as it grows, so the best start of the sequence that ends at a place is the
least value in a sliding window, which a monotone queue gives in constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import token_ids
from .batches import binary_pieces, prepare, slices, texts_of

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
SENTENCE_PENALTY = 4
FORCED_PENALTY = 32
_STREAM_IDS = 1 << 20


def best_cuts(places: np.ndarray, penalties: np.ndarray, size: int) -> np.ndarray:
    """The places that end sequences of at most ``size`` ids, at the least padding plus penalties.

    ``places`` ascends, with no gap over ``size`` from 0 on; the last place ends the last sequence.
    """
    at, cost = [0, *places.tolist()], [0, *penalties.tolist()]
    came = [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost so far + place, number of the place), ascending
    for j in range(1, len(at)):
        place = at[j]
        while at[queue[0][1]] < place - size:
            queue.popleft()
        least, came[j] = queue[0]
        value = least + size + cost[j]  # = cost so far at j + place
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = came[j]
    return np.array(cuts[::-1], np.int64)


def candidate_places(ids: np.ndarray, ends: np.ndarray, sentence_end: np.ndarray, size: int) -> tuple:
    """Where sequences may end, and the penalty of each place: 0 at document ends."""
    penalty = np.full(len(ids) + 1, -1, np.int32)
    penalty[np.flatnonzero(sentence_end[ids]) + 1] = SENTENCE_PENALTY
    penalty[ends] = 0
    penalty[0] = -1
    known = np.flatnonzero(penalty >= 0)
    step = max(1, size // 16)
    gaps = np.diff(known, prepend=0)
    for i in np.flatnonzero(gaps > step).tolist():
        penalty[np.arange(known[i] - gaps[i] + step, known[i], step)] = FORCED_PENALTY
    places = np.flatnonzero(penalty >= 0)
    return places, penalty[places]


def split_last(length: int, size: int) -> list[int]:
    """Lengths for the ids that end a stream: one padded sequence, or powers of two, which need no padding."""
    powers = [1 << k for k in range(length.bit_length() - 1, -1, -1) if length >> k & 1]
    return powers if size - length > FORCED_PENALTY * (len(powers) - 1) else [length]


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, size: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack every ``text`` into sequences of at most ``size`` ids; a row for each piece of a document.

    ``ids`` holds the piece as little-endian unsigned 32-bit numbers, ``start``
    its place in the document and ``offset`` its place in the sequence. A
    document is its ids and ``end_id``; null and empty texts have that id alone.
    Repeated rows are packed as often as they occur. Columns other than
    ``doc_id`` and ``text`` are ignored. Nothing is shuffled: a partition is a
    stream, and its number is the upper part of ``sequence_id``.
    """
    prepare(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = token_ids.load(tokenizer_file)
        sentence_end = tokenizer.sentence_ends()
        sequence = TaskContext.get().partitionId() << 40
        names: list = []
        lengths, skipped = np.zeros(0, np.int64), 0  # of the documents in the buffer; ids of the first already packed
        kept = np.zeros(0, np.uint32)

        def flush(last: bool) -> pa.RecordBatch | None:
            nonlocal names, lengths, skipped, kept, sequence
            ends = np.cumsum(lengths) - skipped
            cuts = best_cuts(*candidate_places(kept, ends, sentence_end, size), size)
            if last:
                before = int(cuts[-2]) if len(cuts) > 1 else 0
                cuts = np.append(cuts[:-1], before + np.cumsum(split_last(int(cuts[-1]) - before, size)))
            else:
                cuts = cuts[:np.searchsorted(cuts, len(kept) - 4 * size)]  # later cuts may change with what follows
            done = int(cuts[-1])
            bounds = np.unique(np.concatenate([[0], cuts, ends[ends < done]]))
            begin, size_of = bounds[:-1], np.diff(bounds)
            document = np.searchsorted(ends, begin, "right")
            window = np.searchsorted(cuts, begin, "right")
            first = np.concatenate([[0], cuts])[window]
            out = pa.RecordBatch.from_arrays([
                pa.array([names[i] for i in document.tolist()], pa.int64()),
                pa.array(begin - (ends - lengths)[document]), pa.array(size_of),
                binary_pieces(kept[:done].astype("<u4"), size_of), pa.array(lengths[document]),
                pa.array(sequence + window), pa.array(begin - first)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += len(cuts)
            over = int(np.searchsorted(ends, done, "right"))
            skipped = done - int((ends - lengths)[over]) if over < len(ends) else 0
            names, lengths, kept = names[over:], lengths[over:], kept[done:]
            return out

        waiting: list[np.ndarray] = []
        for batch in slices(batches, "text"):
            ids, sizes = tokenizer.encode(texts_of(batch, "text"), end_id)
            names += batch.column("doc_id").to_pylist()
            lengths = np.append(lengths, sizes)
            waiting.append(ids)
            if sum(map(len, waiting)) >= _STREAM_IDS:
                kept, waiting = np.concatenate([kept, *waiting]), []
                yield flush(last=False)
        kept = np.concatenate([kept, *waiting])
        if len(kept):
            yield flush(last=True)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECES)
