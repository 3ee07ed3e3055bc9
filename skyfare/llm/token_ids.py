"""Token ids of texts by a public tokenizer file, with a memo of words.

A tokenizer whose pre-tokenizer drops white space gives a text the ids of its
blank-separated words, one after the other. Words repeat, so most are looked up
and only new ones are encoded.
"""

from __future__ import annotations

import os
from itertools import repeat
from unicodedata import is_normalized

import numpy as np

TOKENIZER_NAME = "word_bpe_49k.json"
MAX_WORDS = 1_000_000
TAILS = (",", ".")
SENTENCE_MARKS = ".!?…。！？"


def tokenizer_path(path: str | None) -> str:
    """``path``, or the standard file in the folder named by ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


class WordTokenizer:
    """Encodes texts to ids; keeps the ids of up to ``max_words`` words."""

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._max_words = max_words
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self._word_end[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._tails = {mark: self._tokenizer.encode(mark, add_special_tokens=False).ids[0] for mark in TAILS}
        self._clear()

    def _clear(self) -> None:
        self._index: dict = {}
        self._ids = np.zeros(1 << 16, np.uint32)
        self._starts = np.zeros(1 << 16, np.int64)
        self._counts = np.zeros(1 << 16, np.int64)
        self._used = 0

    def _append(self, words: list, ids: np.ndarray, counts: np.ndarray) -> None:
        """Store the ids of new words, given one after the other."""
        base, used = len(self._index), self._used
        while base + len(words) > len(self._starts):
            self._starts, self._counts = (np.concatenate([x, np.zeros_like(x)]) for x in (self._starts, self._counts))
        while used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._counts[base:base + len(words)] = counts
        self._starts[base:base + len(words)] = used + np.cumsum(counts) - counts
        self._ids[used:used + len(ids)] = ids
        self._used += len(ids)
        self._index.update(zip(words, range(base, base + len(words))))

    def _gather(self, at: np.ndarray, spare: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at ``at``, each followed by ``spare`` free places, and the ends."""
        counts = self._counts[at] + spare
        ends = np.cumsum(counts)
        places = np.repeat(self._starts[at] - ends + counts, counts)
        places += np.arange(len(places))
        return self._ids[np.minimum(places, len(self._ids) - 1)] if np.any(spare) else self._ids[places], ends

    def _learn_plain(self, words: list[str]) -> None:
        """Learn words of letters only: each is one pre-token, whose last token alone has the end-of-word mark."""
        groups = [" ".join(words[k:k + 256]) for k in range(0, len(words), 256)]
        found = self._tokenizer.encode_batch_fast(groups, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in found])
        ends = np.flatnonzero(self._word_end[ids]) + 1
        if len(ends) == len(words):
            self._append(words, ids, np.diff(ends, prepend=0))
        else:  # normalisation has split a letter
            self._learn_each(words)

    def _learn_each(self, words: list[str]) -> None:
        lists = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        counts = np.fromiter(map(len, lists), np.int64, len(lists))
        self._append(words, np.fromiter((i for x in lists for i in x), np.uint32, int(counts.sum())), counts)

    def _add(self, words: list[str]) -> None:
        """Learn new words. A stop or comma after a letter is a token of its own, and letters lose their case."""
        index, plain, other, cut = self._index, {}, [], []
        for word in words:
            stem = word[:-1] if word[-1:] in TAILS else word
            lower = stem.lower()
            # left out: letters that normalisation splits, and sigma, whose lower case depends on its place
            if stem.isalpha() and (stem.isascii() or lower.isalpha() and is_normalized("NFC", stem) and "\u03a3" not in stem):
                stem = lower
                if stem not in index:
                    plain[stem] = None
                if stem != word:
                    cut.append((word, stem))
            else:
                other.append(word)
        if plain:
            self._learn_plain(list(plain))
        if other:
            self._learn_each(other)
        if cut:
            at = np.fromiter((index[stem] for _, stem in cut), np.int64, len(cut))
            tail = np.fromiter((self._tails.get(word[-1], -1) for word, _ in cut), np.int64, len(cut))
            ids, ends = self._gather(at, tail >= 0)
            ids[ends[tail >= 0] - 1] = tail[tail >= 0]
            self._append([word for word, _ in cut], ids, np.diff(ends, prepend=0))

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, each closed by ``end_id``, and the number of each."""
        if len(self._index) > self._max_words or self._used > 8 * self._max_words:
            self._clear()
        if end_id not in self._index:  # an int key cannot clash with a word
            self._append([end_id], np.array([end_id], np.uint32), np.array([1]))
        words: list = []
        last = np.empty(len(texts), np.int64)
        for k, text in enumerate(texts):
            words += text.replace("\n", " ").split(" ")
            last[k] = len(words)
            words.append(end_id)
        at = np.fromiter(map(self._index.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(at < 0)
        if len(new):
            missed = [words[i] for i in new.tolist()]
            self._add(list(dict.fromkeys(missed)))
            at[new] = np.fromiter(map(self._index.__getitem__, missed), np.int64, len(missed))
        ids, ends = self._gather(at)
        return ids, np.diff(ends[last], prepend=0)

    def sentence_ends(self) -> np.ndarray:
        """For each id of the vocabulary, whether its token ends a sentence."""
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        marks = {i for t, i in vocabulary.items() if t.removesuffix("</w>")[-1:] in SENTENCE_MARKS and t}
        out = np.zeros(max(vocabulary.values()) + 1, bool)
        out[list(marks)] = True
        return out


_loaded: dict[str, WordTokenizer] = {}


def load(path: str | None) -> WordTokenizer:
    """The tokenizer of ``path``, loaded once in each Python process."""
    path = tokenizer_path(path)
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
