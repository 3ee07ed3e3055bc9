"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers read a text with a blank before it, so their tokens cover the same bytes. Where
a token of each ends, the text can be cut. Such cuts are found by halving: the one
nearest to the middle of an interval is located by bisection, and both sides are searched in the
same way; an interval without a cut is a group. Tokens of a group whose bytes overlap are
linked. Links are counted over the whole corpus, which tells the usual partner of each token.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .batches import prepare, slices, texts_of

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
# the split pattern of the byte-level vocabulary
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# the fast encoder takes quadratic time for parts as long as these
_LONG_PART, _LONG_BLANK = 2000, re.compile(r"\s{2000}")
#: Bytes of text that are aligned at once; the arrays made of them take many times as much memory.
SLICE = 2 << 20
_SLICES = ("slice long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
           "digests array<string>, links binary, pairs binary, counts binary")
_ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


class TokenTable:
    """The bytes and the decimal digits of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._starts = np.cumsum(self.sizes) - self.sizes
        power = 10 ** np.arange(len(str(len(tokens))) - 1, -1, -1)
        ids = np.arange(len(tokens))[:, None]
        self.digits = np.where((ids >= power) | (power == 1), ids // power % 10 + 48, 0).astype(np.uint8)

    def joined(self, ids: np.ndarray) -> bytes:
        """The bytes of all tokens ``ids``, one after the other."""
        sizes = self.sizes[ids]
        places = np.repeat(self._starts[ids] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return self._bytes[places].tobytes()


class ByteTokenizer:
    """A byte-level BPE tokenizer, read from its JSON file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self._plain = Tokenizer.from_file(path)
        self._plain.encode_special_tokens = True  # their strings in a text are ordinary text
        # visible Latin-1 characters stand for their own byte, those from U+0100 on for the others in turn
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        value = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
        tokens = [b""] * self._plain.get_vocab_size(with_added_tokens=True)
        for token, i in self._plain.get_vocab(with_added_tokens=False).items():
            if all(c in value for c in token):
                tokens[i] = bytes(value[c] for c in token)
        self.table = TokenTable(tokens)
        self._fast = tiktoken.Encoding(path, pat_str=_PATTERN, special_tokens={},
                                       mergeable_ranks={t: i for i, t in enumerate(tokens) if t})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self._plain.encode(t, add_special_tokens=False).ids, np.int64)
                if max(map(len, t.split()), default=0) >= _LONG_PART or _LONG_BLANK.search(t)
                else self._fast.encode_to_numpy(t, disallowed_special=()).astype(np.int64) for t in texts]


class PieceTokenizer:
    """A sentence-piece tokenizer with byte fallback; it adds the blank before a text by itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.table = TokenTable([bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode()
                                 for i, p in enumerate(pieces)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x, np.int64) for x in self._model.encode(texts, num_threads=1)]


_loaded: dict = {}


def _load(kind: type, path: str):
    """The tokenizer of ``path``, loaded once in each Python process."""
    if path not in _loaded:
        _loaded[path] = kind(path)
    return _loaded[path]


def shared_ends(a: np.ndarray, b: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Which of the sorted ends ``a`` also occur in ``b``, inside the intervals ``lows`` to ``highs`` of ``a``.

    All intervals are halved at once. From the middle, bisection in one list and then the other skips to
    the next end that both may have, first to the right and then to the left. The last of ``b`` must not lie before that of ``a``.
    """
    shared = np.zeros(len(a), bool)
    while len(lows):
        lows, highs = lows[highs > lows], highs[highs > lows]
        middle = (lows + highs) // 2
        cut = np.full(len(lows), -1)
        at, open_ = middle.copy(), np.arange(len(lows))
        while len(open_):
            near = b[np.searchsorted(b, a[at])]
            hit = near == a[at]
            cut[open_[hit]] = at[hit]
            at, open_ = np.searchsorted(a, near[~hit]), open_[~hit]
            at, open_ = at[at < highs[open_]], open_[at < highs[open_]]
        right = cut >= 0
        open_ = np.flatnonzero(~right & (middle > lows))
        at = middle[open_] - 1
        while len(open_):
            place = np.searchsorted(b, a[at], "right") - 1
            near = np.where(place < 0, -1, b[place])
            hit = near == a[at]
            cut[open_[hit]] = at[hit]
            at, open_ = np.searchsorted(a, near[~hit], "right") - 1, open_[~hit]
            at, open_ = at[at >= lows[open_]], open_[at >= lows[open_]]
        found = cut >= 0
        shared[cut[found]] = True
        # between the middle and the cut there is none, nor to the right of a middle whose cut lies to the left
        both = np.stack([found, right], axis=1)
        lows, highs = (np.stack([lows, cut + 1], axis=1)[both],
                       np.stack([np.where(right, middle, cut), highs], axis=1)[both])
    return shared


def align(texts: list[str], first: ByteTokenizer, second: PieceTokenizer) -> dict:
    """Groups and links of all texts: numbers for each text, and the pair of ids of each link.

    A text has no tokens if it is empty or if either tokenizer does not give back its bytes.
    """
    spaced = [" " + t for t in texts]
    wanted = [t.encode("utf-8", "surrogatepass") for t in spaced]
    ids = [first.encode(spaced), second.encode(texts)]
    good = np.array([len(t) > 1 for t in wanted], bool)
    for tokenizer, lists in zip((first, second), ids):
        good &= [tokenizer.table.joined(x) == w for x, w in zip(lists, wanted)]
    counts = [np.array([len(x) if g else 0 for x, g in zip(lists, good)], np.int64) for lists in ids]
    a, b = (np.concatenate([np.zeros(0, np.int64), *[x for x, g in zip(lists, good) if g]]) for lists in ids)
    a_ends, b_ends = np.cumsum(first.table.sizes[a]), np.cumsum(second.table.sizes[b])
    a_last, b_last = (np.cumsum(c)[good] - 1 for c in counts)
    a_cut = shared_ends(a_ends, b_ends, a_last + 1 - counts[0][good], a_last)
    a_cut[a_last] = True
    cuts = a_ends[a_cut]
    a_group, b_group = np.cumsum(a_cut) - a_cut, np.searchsorted(cuts, b_ends)
    b_cut = np.diff(b_group, append=len(cuts)) > 0
    # every stretch between neighbouring ends of either list is the overlap of one pair
    marks = np.zeros(a_ends[-1] + 1 if len(a) else 0, np.uint8)
    marks[a_ends] = 1
    marks[b_ends] |= 2
    ends = np.flatnonzero(marks)
    of_a, of_b = marks[ends] & 1, marks[ends] >> 1
    pairs = a[np.cumsum(of_a, dtype=np.int64) - of_a] * len(second.table.sizes) + b[np.cumsum(of_b, dtype=np.int64) - of_b]

    def per_text(numbers: np.ndarray) -> np.ndarray:
        out = np.zeros(len(texts), np.int64)
        out[good] = np.diff(numbers, prepend=0)
        return out

    # the groups as text: ids of the first list, a bar, ids of the second, and a semicolon before the next group
    a_place = np.arange(len(a)) + np.append(0, np.flatnonzero(b_cut) + 1)[a_group]
    b_place = np.arange(len(b)) + (np.flatnonzero(a_cut) + 1)[b_group]
    width = max(first.table.digits.shape[1], second.table.digits.shape[1])
    signs = np.zeros((len(a) + len(b), width + 1), np.uint8)
    for table, tokens, place, cut, sign in ((first.table, a, a_place, a_cut, b"|"), (second.table, b, b_place, b_cut, b";")):
        signs[place, width - table.digits.shape[1]:width] = table.digits[tokens]
        signs[place, width] = np.where(cut, sign[0], ord(","))
    sizes = np.cumsum(np.count_nonzero(signs, axis=1))
    written = memoryview(signs[signs > 0].tobytes())
    stops = sizes[b_place[b_last]]
    digests = np.full(len(texts), "", object)
    digests[good] = [hashlib.sha256(written[s:e - 1]).hexdigest() for s, e in zip([0, *stops[:-1].tolist()], stops.tolist())]
    return {"n_a": counts[0], "n_b": counts[1], "n_groups": per_text(np.searchsorted(cuts, a_ends[a_last], "right")),
            "n_links": per_text(np.searchsorted(ends, a_ends[a_last], "right")), "digests": digests, "pairs": pairs}


def _place_type(n: int) -> type:
    return np.uint16 if n <= 1 << 16 else np.uint32


def align_tokens(docs: DataFrame, byte_tokenizer: str | None = None, piece_tokenizer: str | None = None) -> DataFrame:
    """Align the tokens of every row of ``docs`` (doc_id, text), and weigh their links by the whole corpus.

    Returns doc_id, n_a, n_b, n_groups, n_links; ``count_sum``, which adds up for all links how many links of the
    corpus join the same two ids; ``n_best``, the links whose count no other partner of their second id
    exceeds; and ``groups_sha256``, the hash of the groups written as ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and those
    that a tokenizer changes, have no tokens: zeros and an empty hash. Repeated rows all count. Other columns are ignored.
    The tokenizers are files, by default those in the folder named by ``TOKENIZER_DIR``.
    """
    prepare(docs.sparkSession)
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = byte_tokenizer or os.path.join(folder, BYTE_TOKENIZER), piece_tokenizer or os.path.join(folder, PIECE_TOKENIZER)
    n_pieces = len(PieceTokenizer(paths[1]).table.sizes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _load(ByteTokenizer, paths[0]), _load(PieceTokenizer, paths[1])
        number = TaskContext.get().partitionId() << 40
        for batch in slices(batches, "text", SLICE):
            found = align(texts_of(batch, "text"), first, second)
            pairs, links, counts = np.unique(found.pop("pairs"), return_inverse=True, return_counts=True)
            row = {"slice": number, "doc_ids": batch.column("doc_id").to_pylist(), **{k: v.tolist() for k, v in found.items()},
                   "links": links.astype(_place_type(len(pairs))).tobytes(), "pairs": pairs.tobytes(), "counts": counts.tobytes()}
            numbers = pa.list_(pa.int64())
            yield pa.RecordBatch.from_pylist([row], pa.schema([
                ("slice", pa.int64()), *[(c, numbers) for c in ("doc_ids", "n_a", "n_b", "n_groups", "n_links")],
                ("digests", pa.list_(pa.string())), *[(c, pa.binary()) for c in ("links", "pairs", "counts")]]))
            number += 1

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, pairs, counts in zip(*(batch.column(c).to_pylist() for c in ("slice", "pairs", "counts"))):
                pairs = np.frombuffer(pairs, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), number)), pa.array(pairs),
                                                  pa.array(np.frombuffer(counts, np.int64))], ["slice", "pair", "n"])

    def weigh(_: tuple, parts: pa.Table, weights: pa.Table) -> pa.Table:
        part = parts.to_pylist()[0]
        order = np.argsort(weights.column("pair").to_numpy())  # the order in which links number their pairs
        links = np.frombuffer(part["links"], _place_type(len(order)))
        edges = np.cumsum([0, *part["n_links"]])
        best, count = (np.append(0, np.cumsum(weights.column(c).to_numpy()[order][links]))[edges] for c in ("best", "count"))
        return pa.table({"doc_id": pa.array(part["doc_ids"], pa.int64()), **{c: pa.array(part[c], pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")},
                         "n_best": np.diff(best), "count_sum": np.diff(count), "groups_sha256": pa.array(part["digests"], pa.string())})

    parts = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, _SLICES), "slices", group_rows=8)
    pairs = parts.select("slice", "pairs", "counts").mapInArrow(spread, "slice long, pair long, n long")
    partner = (F.col("pair") % n_pieces).alias("second")
    counts = stored(pairs.groupBy("pair").agg(F.sum("n").alias("count")).select("pair", "count", partner), "pairs")
    most = stored(counts.groupBy("second").agg(F.max("count").alias("most")), "partners")
    weights = counts.join(most, "second").select("pair", "count", (F.col("count") == F.col("most")).cast("long").alias("best"))
    weighed = pairs.select("slice", "pair").join(weights, "pair")
    return (parts.drop("pairs", "counts").groupBy("slice").cogroup(weighed.groupBy("slice"))
            .applyInArrow(weigh, _ALIGNED))
