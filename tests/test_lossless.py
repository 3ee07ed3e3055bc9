"""Text survives the training file, and results do not depend on file layout or row order."""

from __future__ import annotations

import datetime as dt

from skyfare.operators import fares
from skyfare.sources.tables import read_table


def test_sample_does_not_depend_on_file_splits(spark, medium):
    found, before = [], spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("32k", "200k", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found.append(sorted(map(str, fares.sample_offers(read_table(spark, medium, "fare_offers")).collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == found[1] == found[2] and found[0]


def test_airlines_with_equal_prices_share_a_rank(spark):
    prices = ["0.1", "0.2", "0.3"]
    rows = [("AAA", "BBB", a, p) for a, order in (("x", prices), ("y", prices[::-1])) for p in order]
    offers = spark.createDataFrame(rows, "origin string, destination string, airline string, price string").coalesce(1)
    assert [r["price_rank"] for r in fares.carrier_price_ranking(offers).collect()] == [1, 1]
