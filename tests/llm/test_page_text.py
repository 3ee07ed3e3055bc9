"""Page differencing: template lines go, and articles stay whole with or without their marks."""

from __future__ import annotations

import os
import random
import re
import time
from difflib import SequenceMatcher

from skyfare.llm import page_text

PAGES = "page_id long, url string, html string, text string, host string"


def _texts(spark, rows: list[tuple]) -> dict[int, str]:
    pages = spark.createDataFrame([(*row, "other", "columns") for row in rows], PAGES)
    return {r.page_id: r.text for r in page_text.extract_texts(pages.coalesce(1)).collect()}


def _longest(a: list[str], b: list[str]) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for j, y in enumerate(b):
            row[j + 1] = before[j] + 1 if x == y else max(row[j], before[j + 1])
    return row[-1]


def test_shared_lines_are_a_longest_common_subsequence():
    draw = random.Random(4)
    for n in (*range(40), 700):
        a, b = ([draw.choice("abcdef"[:1 + n % 6]) for _ in range(draw.randint(0, n))] for _ in range(2))
        places = sorted(page_text.shared_lines(a, b))
        rest = iter(b)
        assert all(a[i] in rest for i in places) and len(places) == _longest(a, b)


def test_many_equal_lines_take_little_time():
    start = time.monotonic()
    assert len(page_text.shared_lines(["x"] * 20_000, ["y", *["x"] * 19_000])) == 19_000
    assert time.monotonic() - start < 5


def test_template_goes_and_shared_sentences_stay(spark):
    site = "<div>Welcome to the site</div><div>{}</div><div>{}</div><div>All rights kept</div>"
    story = {k: f"Story number {k} tells of something else than all the others do" for k in range(6)}
    rows = [(k, f"http://h/{k}", site.format(story[k], "Told twice" if k in (2, 3) else f"Ends as {k}")) for k in range(6)]
    rows += [(10, "http://copy/a", site.format("One", "Two")), (11, "http://copy/b", site.format("One", "Two")),
             (12, "http://h/1", rows[1][2]), (13, None, None), (14, "http://odd/", "<![foo[x]]><p class='social'>Social "
              "policy</p><p id='share-prices'>Prices</p><p class='ad'>Buy</p>")]
    got = _texts(spark, rows)
    assert all(got[k] == f"{story[k]}\n{'Told twice' if k in (2, 3) else f'Ends as {k}'}" for k in range(6))
    assert got[10] == got[11] == "Welcome to the site\nOne\nTwo\nAll rights kept"
    assert got[12] == got[1] and got[13] == "" and got[14] == "Social policy\nPrices"


def test_articles_that_recur_go_and_the_story_stays_whole(spark):
    site = ("<main><article><h2>Read also</h2><p>The teaser</p></article><article><h1>Story {0}</h1><p>Told by all</p>"
            "<p>What only page {0} tells, at some length</p></article></main>")
    got = _texts(spark, [(k, f"http://h/{k}", site.format(k)) for k in range(5)])
    assert got == {k: f"Story {k}\nTold by all\nWhat only page {k} tells, at some length" for k in range(5)}
    same = "<div>Only page {0} has this long line beside its article</div><article>Closed today</article>"
    assert set(_texts(spark, [(k, f"http://h/{k}", same.format(k)) for k in range(5)]).values()) == {"Closed today"}


def test_articles_are_found_without_their_marks(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    rows = [(r.page_id, r.url, r.html or "") for r in pages.collect()]
    marked = _texts(spark, rows)
    bare = _texts(spark, [(i, url, re.sub(r"</?article[^>]*>", "", html)) for i, url, html in rows])
    alike = [SequenceMatcher(None, marked[i].split("\n"), bare[i].split("\n"), autojunk=False).ratio() for i in marked]
    assert sum(share > 0.95 for share in alike) >= 0.95 * len(alike)


def test_no_pages(spark):
    assert _texts(spark, [(1, "u", "")]) == {1: ""}
    assert page_text.extract_texts(spark.createDataFrame([], PAGES)).count() == 0
