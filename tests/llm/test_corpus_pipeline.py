"""All stages in order, over odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _texts() -> dict[str, str]:
    """Made-up texts of random words."""
    draw = random.Random(8)
    words = ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8))) for _ in range(3000)]
    text = lambda n: " ".join(draw.choice(words) for _ in range(n))
    clean, copied, shared, question = text(300), text(200), text(60), text(30)
    return {"clean": clean, "copied": copied, "near copy": copied + " changed", "long": text(40_000),
            "shares 1": f"{text(100)}\n{shared}\n{text(100)}", "shares 2": f"{text(100)}\n{shared}\n{text(100)}",
            "benchmark": f"{text(50)} {question} {text(50)}", "question": question, "shared": shared,
            "characters": "\ufffd " + text(80) + " é\ufdd0"}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    texts = _texts()
    rows = [(1, "clean"), (2, "copied"), (3, "copied"), (4, "near copy"), (5, "long"), (6, "shares 1"), (7, "shares 2"),
            (8, "benchmark"), (9, "characters"), (None, "copied")]
    docs = [(i, texts[name], "en" if i != 5 else None, None, len(texts[name])) for i, name in rows]
    docs += [docs[0], (10, None, None, None, None), (11, "", "en", "x", 0), (12, "spam " * 100, "en", "x", 500)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1), (12, 0), (None, None)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q", texts["question"]), ("r", None)], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def test_stages_in_order(spark, corpus):
    texts = _texts()
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, corpus).collect(), DOCS)
        assert docs.columns == columns
        kept.append(sorted(r.doc_id or 0 for r in docs.collect()))
    good, single, cut, final = kept
    assert good == [0, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9]
    assert len(single) == 7 and set(single) >= {1, 5, 6, 7, 8, 9} and cut == single
    assert final == [i for i in single if i != 8]
    left = {r.doc_id: r for r in docs.collect()}
    assert left[1].text == texts["clean"] and left[5].text == texts["long"] and left[9].text == texts["characters"]
    assert all(texts["shared"] not in left[i].text and left[i].n_chars == len(left[i].text) for i in (6, 7))
    assert {r.doc_id for r in corpus_pipeline.run(spark, corpus).select("doc_id").collect()} == {i or None for i in final}


def test_every_stage_takes_odd_and_no_rows(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    odd = docs.filter("doc_id in (10, 11) or doc_id is null")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), corpus).count() == 0
        left = stage(spark, odd, corpus)
        documents = left.filter("start = 0") if name == "packing" else left  # packing may cut a document
        assert documents.count() == (1 if name == "quality rules" else 3), name
