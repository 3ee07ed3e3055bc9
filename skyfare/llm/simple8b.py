"""Simple-8b word-aligned coding of ids, with vectorised coding and decoding.

A 64-bit word holds a selector in its top four bits and, below, as many ids as
the selector's width allows. Ids are coded in blocks of 1,024; each block begins
a new word, and the word number at which it begins is stored, so that blocks
decode side by side. An id of over 60 bits is an escape: its word holds the
place of the id in a list of plain 64-bit values.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 1024
#: Ids in a word and bits of each, by selector. Selector 0 marks an escape.
LAYOUTS = ((1, 60), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12),
           (4, 15), (3, 20), (2, 30), (1, 60))
_COUNTS = np.array([n for n, _ in LAYOUTS], np.int64)
_ROOM = BLOCK + 60
_ESCAPE_BITS = 61


class Coded(NamedTuple):
    """Coded ids: the words, the first word of each block, escaped ids, and how many ids there are."""

    words: np.ndarray
    blocks: np.ndarray
    escapes: np.ndarray
    n: int


def encode(ids: np.ndarray) -> Coded:
    """Code non-negative ids; each word takes as many as fit."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    rows = np.zeros((blocks, _ROOM), np.uint64)
    full = np.zeros(blocks * BLOCK, np.uint64)
    full[:n] = ids
    rows[:, :BLOCK] = full.reshape(blocks, BLOCK)
    flat = rows.ravel()
    widest = np.minimum(np.frexp(flat.astype(np.float64))[1], _ESCAPE_BITS).astype(np.uint8)
    selector = np.where(widest > 60, 0, len(LAYOUTS) - 1).astype(np.uint8)
    run = 1
    for s in range(len(LAYOUTS) - 2, 0, -1):  # each run is at most twice as long as the one before
        count, bits = LAYOUTS[s]
        longer = widest.copy()
        np.maximum(longer[:run - count], widest[count - run:], out=longer[:run - count])
        widest, run = longer, count
        selector[widest <= bits] = s
    begins = np.zeros(blocks * _ROOM, bool)
    place, row = np.zeros(blocks, np.int64), np.arange(blocks) * _ROOM
    left = np.minimum(BLOCK, n - np.arange(blocks) * BLOCK)
    while len(row):
        begins[row + place] = True
        place = place + _COUNTS[selector[row + place]]
        going = place < left
        place, row, left = place[going], row[going], left[going]
    at = np.flatnonzero(begins)
    chosen = selector[at]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in range(1, len(LAYOUTS)):
        mine = np.flatnonzero(chosen == s)
        if len(mine):
            count, bits = LAYOUTS[s]
            place = at[mine]
            word = flat[place]
            for k in range(1, count):
                word |= flat[place + k] << np.uint64(k * bits)
            words[mine] |= word
    escaped = np.flatnonzero(chosen == 0)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64)
    return Coded(words, np.searchsorted(at, np.arange(blocks) * _ROOM).astype(np.uint32), flat[at[escaped]], n)


def decode(coded: Coded) -> np.ndarray:
    """The ids of ``encode``, as unsigned 64-bit values."""
    words, first, escapes, n = coded
    blocks = len(first)
    out = np.zeros(blocks * _ROOM, np.uint64)
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = _COUNTS[chosen]
    before = np.cumsum(counts) - counts
    size = np.diff(np.append(first.astype(np.int64), len(words)))
    at = before + np.repeat(np.arange(blocks) * _ROOM - before[first.astype(np.int64)], size)
    for s in range(1, len(LAYOUTS)):
        mine = np.flatnonzero(chosen == s)
        if len(mine):
            count, bits = LAYOUTS[s]
            mask, place, word = np.uint64((1 << bits) - 1), at[mine], words[mine]
            for k in range(count):
                out[place + k] = (word >> np.uint64(k * bits)) & mask
    out[at[chosen == 0]] = escapes[words[chosen == 0].astype(np.int64)]
    return out.reshape(blocks, _ROOM)[:, :BLOCK].ravel()[:n]
