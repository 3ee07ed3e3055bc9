"""Token alignment against a version that looks at every token, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from skyfare.llm.tokenizer_alignment import ByteTokenizer, PieceTokenizer, align_tokens, shared_ends


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return ByteTokenizer(f"{folder}/byte_bpe_50k.json"), PieceTokenizer(f"{folder}/piece_bpe_32k.model")


def spans(tokenizer, ids: list[int]) -> list[tuple[int, int]]:
    ends = np.cumsum([0, *[len(tokenizer.table.joined(np.array([i]))) for i in ids]]).tolist()
    return list(zip(ends, ends[1:]))


def plain(docs: list, first, second) -> set:
    parts, counts = [], Counter()
    for name, text in docs:
        a = first._plain.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second._model.encode(text) if text else []
        if any(t.table.joined(np.array(x, np.int64)) != f" {text}".encode() for t, x in ((first, a), (second, b))):
            a = b = []
        a_spans, b_spans = spans(first, a), spans(second, b)
        links = [(i, j) for i, (s, e) in zip(a, a_spans) for j, (t, f) in zip(b, b_spans) if s < f and t < e]
        groups, low = [], 0
        for cut in sorted({e for _, e in a_spans} & {e for _, e in b_spans}):
            sides = [",".join(str(i) for i, (_, e) in zip(ids, where) if low < e <= cut) for ids, where in ((a, a_spans), (b, b_spans))]
            groups.append("|".join(sides))
            low = cut
        counts.update(links)
        parts.append((name, len(a), len(b), groups, links))
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return {(name, n_a, n_b, len(groups), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for name, n_a, n_b, groups, links in parts}


def test_alignment_equals_comparing_all_tokens(spark, tokenizers):
    draw = random.Random(1)
    letters = "aaabcdeé ßñ.,'\n日本🙂  "
    docs = [(k, "".join(draw.choices(letters, k=draw.randint(1, 120)))) for k in range(60)]
    docs += [(100, None), (101, ""), (102, " "), (103, "<|endoftext|> and <s> </s>"), (104, "a" * 2500), (105, "\x00\x01\ufffd"),
             (106, " ".join(draw.choices(["over", "under", "Übermut", "unlikely"], k=400))), (107, " two  blanks "), (None, "no id")]
    rows = [(*d, "clash") for d in docs]
    got = align_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(2)).collect()
    assert len(got) == len(docs)
    assert {tuple(r) for r in got} == plain(docs, *tokenizers)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "one two")] * 3, "doc_id long, text string")
    one, three = (align_tokens(x).collect() for x in (docs.limit(1), docs))
    assert len(three) == 3 and all(r.count_sum == 3 * one[0].count_sum for r in three)
    assert align_tokens(docs.limit(0)).count() == 0


def test_fast_encoding_equals_the_tokenizer_file(tokenizers):
    """Every character of the basic plane, among letters, digits, blanks and marks."""
    texts = [f" a{c}b 1{c}2 .{c}{c}; {c} {c}x" for c in map(chr, range(0x10000)) if not "\ud800" <= c <= "\udfff"]
    want = tokenizers[0]._plain.encode_batch_fast(texts, add_special_tokens=False)
    assert all(x.tolist() == w.ids for x, w in zip(tokenizers[0].encode(texts), want))


def test_shared_ends():
    draw = np.random.default_rng(4)
    for share in (0.02, 0.3, 0.9):
        a, b = (np.append(np.flatnonzero(draw.random(3000) < share), 3000) for _ in range(2))
        cuts = np.sort(draw.choice(np.arange(1, len(a) - 1), 9, replace=False))
        lows, highs = np.append(0, cuts), np.append(cuts, len(a))
        assert (shared_ends(a, b, lows, highs) == np.isin(a, b)).all()
