"""Hand-worked cases of the fare rules, the training set and the text export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skyfare.operators import fares, history
from skyfare.sources import exports

OFFER_SCHEMA = ("origin string, destination string, flight_date string, extraction_date_time string, "
                "price string, flight_number string, airline string, departure_time string, "
                "arrival_time string, origin_airport string, destination_airport string")

# Invented offers of one route; ids a-h name the cases.
CASES = [
    ("a", "2020-10-10", "2020-10-05,08:00:00", "100", "Iberia", "08:00", "09:15"),
    ("b", "2020-10-10", "2020-10-07,08:00:00", "60", "Vueling", "08:00", "11:59"),
    ("c", "2020-10-10", "2020-10-09,08:00:00", "140", "Iberia", "08:00", "09:15"),
    ("d", "2020-10-10", "2020-10-09,08:00:00", "20", "Renfe", "08:00", "10:30"),
    ("e", "2020-10-10", "2020-10-09,08:00:00", "25", "Vueling", "21:15", "21:10 +1 día"),
    ("f", "2020-10-10", "2020-10-09,08:00:00", "30", "Iberia", "08:59", "12:00"),
    ("g", "2020-10-17", "2020-10-15,08:00:00", "80", "renfe", "23:10", "00:20"),
    ("h", "2020-10-18", "2020-10-15,08:00:00", "50", "Iberia", "08:00", "09:15"),
]


def offers(spark, rows=CASES):
    data = [("MAD", "LCG", fd, edt, price, "0," + cid, airline, dep, arr, "Madrid (MAD)", "La Coruña (LCG)")
            for cid, fd, edt, price, airline, dep, arr in rows]
    return spark.createDataFrame(data, OFFER_SCHEMA)


def test_training_rows_and_labels(spark):
    rows = history.build_training_set_from_history(offers(spark), cutoff=dt.date(2020, 10, 18)).collect()
    got = {r["flight_number"][2:]: (r["lag"], r["duration"], r["min_price"]) for r in rows}
    assert got == {"a": (5, 1, 60.0), "b": (3, 3, 60.0), "c": (1, 1, 60.0), "g": (2, -23, 80.0)}


def test_label_never_exceeds_price_and_keeps_rows(spark, medium):
    from skyfare.sources.tables import read_table
    offers_df = read_table(spark, medium, "fare_offers")
    rows = history.build_training_set_from_history(offers_df)
    assert rows.filter(F.col("min_price") > F.col("price")).count() == 0
    assert rows.count() == history.training_candidates(offers_df).count()


def test_cheapest_fare_of_snapshot_and_null_without_eligible(spark):
    snap = {(r["flight_date"].isoformat(), r["extraction_date_time"]): r["cheapest_fare"]
            for r in fares.cheapest_fare_by_snapshot(offers(spark)).collect()}
    assert snap[("2020-10-10", "2020-10-09,08:00:00")] == 140.0
    without_c = [c for c in CASES if c[0] != "c"]
    snap = {(r["flight_date"].isoformat(), r["extraction_date_time"]): r["cheapest_fare"]
            for r in fares.cheapest_fare_by_snapshot(offers(spark, without_c)).collect()}
    assert snap[("2020-10-10", "2020-10-09,08:00:00")] is None


def test_price_dirt(spark):
    dirty = [("p" + str(i), "2020-10-10", " 2020-10-05,08:00:00 ", p, "Iberia", "08:00", "09:00")
             for i, p in enumerate(["89,99", "NaN", "", " 75.50 ", "120", "12a"])]
    rows = history.build_training_set_from_history(offers(spark, dirty), cutoff=dt.date(2021, 1, 1)).collect()
    assert sorted(r["price"] for r in rows) == [75.5, 120.0]
    assert {r["extraction_date_time"] for r in rows} == {"2020-10-05,08:00:00"}
    rejects = history.offer_rejects(offers(spark, dirty)).collect()
    assert sorted(r["reason"] for r in rejects) == ["bad_price"] * 4


def test_eligibility_and_exclusion_counts(spark):
    share = history.exclusion_share(offers(spark)).collect()[0]
    assert (share["offers"], share["rail"], share["overnight"], share["long_trips"], share["eligible"]) == (8, 1, 1, 1, 5)
    kept = {r["flight_number"][2:] for r in history.eligible_offers(offers(spark)).collect()}
    assert kept == {"a", "b", "c", "g", "h"}


# Invented export lines: the '<#>' layout with short, long and dirty rows.
LINE = "2020-10-10<#>2020-10-05,08:00:00<#>{price}<#>0,XX1<#>{airline}<#>08:00<#>09:00<#>Madrid (MAD)<#>{last}"


def test_delimited_lines(spark):
    lines = [
        LINE.format(price="10", airline="Iberia", last="La Coruña (LCG)"),
        LINE.format(price="11", airline="Iberia", last="La Coruña (LCG)<#>extra"),
        LINE.format(price="1,5", airline="Iberia", last="La Coruña (LCG)"),
        LINE.format(price="12", airline="", last="La Coruña (LCG)"),
        LINE.format(price="13", airline="Iberia", last=""),
        "2020-10-10<#>2020-10-05,08:00:00<#>14<#>0,XX1<#>Iberia<#>08:00<#>09:00<#>Madrid (MAD)",
        "",
    ]
    df = spark.createDataFrame([("exports/MAD_LCG/part-00000.txt", x) for x in lines], "file_name string, line string")
    ok = exports.read_delimited_offers(df).collect()
    assert sorted(r["price"] for r in ok) == [10.0, 11.0, 12.0]
    assert {r["origin"] for r in ok} == {"MAD"} and {r["destination"] for r in ok} == {"LCG"}
    assert {r["destination_airport"] for r in ok} == {"La Coruña (LCG)"}
    reasons = sorted(r["reason"] for r in exports.delimited_rejects(df).collect())
    assert reasons == ["bad_price", "short_line", "short_line", "short_line"]
    assert exports.count_offers(df).collect()[0]["lines"] == 7


def test_rule_steps_compose_to_the_training_rows(spark):
    steps = (offers(spark)
             .transform(history.exclude_carriers)
             .transform(history.exclude_overnight)
             .transform(history.with_duration)
             .transform(history.shorter_than)
             .transform(history.with_dates)
             .transform(history.with_lag)
             .transform(history.departed_before, dt.date(2020, 10, 18)))
    got = sorted((r["flight_number"][2:], r["lag"], r["duration"]) for r in steps.collect())
    assert got == [("a", 5, 1), ("b", 3, 3), ("c", 1, 1), ("g", 2, -23)]
    kept = {r["flight_number"][2:] for r in history.exclude_carriers(offers(spark), ("Renfe", "Iberia")).collect()}
    assert kept == {"b", "e", "g"}
