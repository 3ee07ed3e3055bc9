"""Benchmark matches against a version that looks up every window of every document."""

from __future__ import annotations

import random

from skyfare.llm import decontamination
from skyfare.llm.decontamination import words_of


def plain(text: str, items: list[tuple[str, str]], window: int) -> tuple[int, set[str]]:
    """Words inside windows of any item, and the items that have one in the text."""
    words, hit, found = words_of(text), set(), set()
    for name, item in items:
        known = words_of(item)
        size = min(window, len(known))
        windows = {tuple(known[i:i + size]) for i in range(len(known) - size + 1)} if known else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                found.add(name)
                hit.update(range(i, i + size))
    return len(hit), found


def test_matches_equal_plain_search_over_several_blocks(spark, monkeypatch):
    """Made-up texts of few words, so that windows overlap, repeat and lie in many items."""
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 60)
    monkeypatch.setattr(decontamination, "GROUP_BYTES", 300)
    draw = random.Random(2)
    text = lambda n: " ".join(draw.choice("ab") for _ in range(n))
    items = [(str(k), text(draw.randint(1, 25))) for k in range(25)] + [("25", "a " * 40), ("26", ""), ("3", "b, B; b")]
    docs = [(k, text(draw.randint(0, 60))) for k in range(40)] + [(40, "A-a " * 50), (41, None), (41, "b b b"), (41, "b b b")]
    benchmark = spark.createDataFrame(items, "item_id string, text string").coalesce(1)
    found = decontamination.find_matches(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), benchmark, 5).collect()
    assert len(found) == len(docs)
    for row in found:
        words = words_of(row.row.text or "")
        n_hit, names = plain(row.row.text or "", items, 5)
        assert (row.n_words, row.n_hit, {m.item_id for m in row.matches}) == (len(words), n_hit, names)
        for m in row.matches:
            same = [words_of(item)[m.item_start:m.item_start + m.length] for name, item in items if name == m.item_id]
            assert words[m.start:m.start + m.length] in same


def test_text_and_item_of_one_repeated_word_match_in_few_runs(spark):
    docs = spark.createDataFrame([(1, "so " * 20_000)], "doc_id long, text string")
    benchmark = spark.createDataFrame([("x", "so " * 2_000)], "item_id string, text string")
    row = decontamination.find_matches(docs, benchmark).first()
    assert row.n_hit == 20_000 and len(row.matches) == 11
