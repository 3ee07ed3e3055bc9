"""Vectorised 64-bit hashes of words, word shingles and byte ranges of many texts at once."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class RangeHash:
    """Hashes of any byte ranges of a buffer, equal for equal bytes wherever they lie."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * _powers(_BASE, len(data)), out=self._sums[1:])
        self._back = _powers(_INVERSE, len(data) + 1)

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._back[start])


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, A-Z lower-cased, and the number of words of each text.

    Words are runs of characters other than ASCII white space.
    """
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join([*parts, b""]).translate(_LOWER), np.uint8)
    blank = np.ones(len(data) + 1, bool)
    blank[1:] = _BLANK[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    start, end = edges[::2], edges[1::2]
    limits = np.cumsum([len(p) + 1 for p in parts])
    return RangeHash(data).of(start, end), np.diff(np.searchsorted(start, limits), prepend=0)


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; a shorter text, if it has any word, is one shingle."""
    hashes, counts = word_hashes(texts)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    joined = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        joined = joined * np.uint64(0xD1342543DE82EF95) + padded[k:k + len(hashes)]
    joined = mix(joined)
    out, at = [], 0
    for n in counts.tolist():
        if n >= words:
            out.append(np.unique(joined[at:at + n - words + 1]))
        elif n:
            value = np.uint64(n)
            for h in hashes[at:at + n]:
                value = mix(np.array([value ^ h]))[0]
            out.append(np.array([value], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
        at += n
    return out


def min_hashes(sets: list[np.ndarray], n: int) -> np.ndarray:
    """``n`` MinHash samples of each set, a row for each; the sets must not be empty."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    factors = np.random.default_rng(7).integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(sets), n), np.uint64)
    for k, factor in enumerate(factors):
        out[:, k] = np.minimum.reduceat(values * factor, starts)
    return out
