"""Archives of shuffled and repeated pages against a plain choice of responses."""

from __future__ import annotations

import random
from collections import Counter

from skyfare.llm import warc

PAGES = "page_id long, url string, html string, digest string"


def test_shuffled_repeated_pages_keep_one_response_per_payload(spark):
    draw = random.Random(2)
    rows = [(draw.choice([None, *range(40)]), draw.choice(["http://a/", None, "http://b/x y"]), draw.choice([None, "", *"abcdefgh"]), "clash")
            for _ in range(300)]
    rows += [(1000 + k, "http://unique", f"page {k} é", "clash") for k in range(20)] + [(2000, "u", "long" * 100000, "")] * 3
    pages = spark.createDataFrame(rows, PAGES).repartition(7)
    records = warc.read_records(spark, warc.write_archives(pages)).collect()
    assert Counter((r.page_id, r.payload_digest) for r in records) == Counter((i, warc.payload_digest((h or "").encode())) for i, _, h, _ in rows)
    largest: dict = {}
    for page_id, _, html, _ in rows:
        digest = warc.payload_digest((html or "").encode())
        largest[digest] = max(largest.get(digest, -1), -1 if page_id is None else page_id)
    responses = {r.payload_digest: r for r in records if r.record_type == "response"}
    assert len(responses) == sum(r.record_type == "response" for r in records) == len(largest)
    for r in records:
        assert responses[r.payload_digest].page_id == largest[r.payload_digest]
        if r.record_type == "response":
            assert warc.payload_digest(bytes(r.payload)) == r.payload_digest and r.refers_to is None
        else:
            assert r.payload is None and r.refers_to == largest[r.payload_digest]
            assert r.payload_bytes == responses[r.payload_digest].payload_bytes


def test_no_pages(spark):
    assert warc.read_records(spark, warc.write_archives(spark.createDataFrame([], PAGES))).count() == 0
