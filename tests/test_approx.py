"""Sketch-based and sampled results against exact counts over the same rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from skyfare.functions.offers import valid_price
from skyfare.operators import fares
from skyfare.sources.tables import read_table


def test_percentiles_within_rank_error(spark, medium):
    offers = read_table(spark, medium, "fare_offers")
    got = {(r["origin"], r["destination"]): r for r in fares.approx_fare_percentiles(offers).collect()}
    pdf = offers.select("origin", "destination", valid_price("price").alias("p")).filter("p is not null").toPandas()
    for key, grp in pdf.groupby(["origin", "destination"]):
        prices = sorted(grp["p"])
        n = len(prices)
        assert got[key]["n"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = got[key][col]
            ranks = [i + 1 for i, x in enumerate(prices) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_flights_within_five_percent(spark, medium):
    offers = read_table(spark, medium, "fare_offers")
    est = {(r["origin"], r["destination"]): r["distinct_flights"] for r in fares.approx_distinct_flights(offers).collect()}
    exact = {(r["origin"], r["destination"]): r["n"]
             for r in offers.groupBy("origin", "destination").agg(F.count_distinct("flight_number").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_top_carriers_thresholds(spark, medium):
    offers = read_table(spark, medium, "fare_offers")
    top = {(r["origin"], r["destination"], r["airline"]): r["offers"] for r in fares.approx_top_carriers(offers).collect()}
    counts = offers.groupBy("origin", "destination", "airline").count().collect()
    totals = {}
    for r in counts:
        totals[(r["origin"], r["destination"])] = totals.get((r["origin"], r["destination"]), 0) + r["count"]
    for r in counts:
        key = (r["origin"], r["destination"], r["airline"])
        share = r["count"] / totals[key[:2]]
        if share >= 0.10:
            assert abs(top[key] - r["count"]) <= 0.01 * totals[key[:2]]
        if share < 0.08:
            assert key not in top


def test_sample_is_repeatable_sub_multiset_of_expected_size(spark, medium):
    offers = read_table(spark, medium, "fare_offers")
    a = fares.sample_offers(offers)
    b = fares.sample_offers(offers)
    n = offers.count()
    k = a.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(offers).count() == 0
    assert abs(k - 0.01 * n) <= 5 * math.sqrt(n * 0.01 * 0.99)


def test_dedupe_copies_sum_to_rows(spark, medium):
    offers = read_table(spark, medium, "fare_offers")
    d = fares.dedupe_offer_history(offers)
    assert d.agg(F.sum("copies")).collect()[0][0] == offers.count()
    assert d.count() == offers.distinct().count()
