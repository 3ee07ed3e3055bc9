"""Ranked search against scores of all documents, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from skyfare.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def plain(docs: list, queries: list, top: int) -> set:
    """The best documents of each query, by scoring every document."""
    held = [(name, terms(text)) for name, text in docs]
    n_docs, length = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in queries:
        scores = []
        for name, count in held:
            m = 10 + 90 * sum(count.values()) * n_docs // length
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * m))
                    for t in terms(text) if t in count)
            if s > 0:
                scores.append((-s, name))
        out |= {(item, rank, name, -s) for rank, (s, name) in enumerate(sorted(scores)[:top], 1)}
    return out


@pytest.mark.parametrize("leaf, postings", [(1, 50), (3, 1 << 20), (256, 400)])
def test_search_equals_scoring_every_document(spark, monkeypatch, leaf, postings):
    monkeypatch.setattr(lexical_search, "LEAF", leaf)
    monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", postings)
    draw = random.Random(3)
    words = ["the", "The", "of", "Éa", "éa", "x1", "ß"] + [f"w{k}" for k in range(60)]
    docs = [(k, draw.choice(" \n-_,").join(draw.choices(words, range(len(words), 0, -1), k=draw.randint(1, 40)))) for k in range(150)]
    docs += [(200 + k, docs[7][1]) for k in range(30)]  # ties
    docs += [(300, None), (301, ""), (302, "-- \x00 _"), (303, " ".join(draw.choices(words, k=30000)))]
    queries = [(k, " ".join(draw.choices(words, k=draw.randint(1, 12)))) for k in range(12)]
    queries += [(50, docs[7][1]), (51, None), (52, ""), (53, "unknown"), (54, "the the the")]
    found = lexical_search.search_documents(
        spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string").repartition(3),
        spark.createDataFrame(queries, "item_id long, text string"), top=5)
    assert {tuple(r) for r in found.collect()} == plain(docs, queries, 5)


def test_blocks_of_queries_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 8)
    docs = spark.createDataFrame([(1, "a b"), (2, "b c"), (2, "b c"), (None, "b c")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "b c"), (1, "b c"), (2, "a"), (None, "c a")], "item_id long, text string")
    rows = lexical_search.search_documents(docs, queries).collect()
    assert [r.doc_id for r in sorted((r for r in rows if r.item_id == 1), key=lambda r: r.rank)] == [2, 2, 2, 2, None, None, 1, 1]
    assert len([r for r in rows if r.item_id is None]) == 4
    assert lexical_search.search_documents(docs.limit(0), queries).count() == 0
    assert lexical_search.search_documents(docs, queries.limit(0)).count() == 0
