"""Property tests: the fare-rule expressions against the rules written in plain Python."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from skyfare.functions.offers import duration_hours, eligible, parse_date, strip, valid_price

WS = " \t\n\x0b\x0c\r"


def py_price(text):
    t = text.strip(WS)
    return float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None


def py_hour(text):
    head = text[:2].strip(WS)
    return int(head) if re.fullmatch(r"[+-]?[0-9]+", head) else None


def py_duration(dep, arr):
    a, d = py_hour(arr), py_hour(dep)
    return None if a is None or d is None else a - d


def py_eligible(airline, dep, arr):
    d = py_duration(dep, arr)
    return airline != "Renfe" and "+" not in arr and d is not None and d < 4


def py_date(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


prices = st.one_of(
    st.from_regex(r"\A[ ]{0,2}[0-9]{1,4}(\.[0-9]{1,2})?[ ]{0,2}\Z"),
    st.sampled_from(["", "NaN", "89,99", " 12 ", "1e3", "-5", ".5", "7.", "abc"]),
)
times = st.one_of(st.from_regex(r"\A[0-9]{2}:[0-9]{2}( \+1 día)?\Z"), st.sampled_from(["", "8:05", "xx:yy", "24:00"]))
airlines = st.sampled_from(["Renfe", "renfe", "", "Iberia", "Renfe "])
dates = st.one_of(st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2040, 12, 31)).map(str),
                  st.sampled_from(["2026-02-30", "2026-4-7", " 2026-04-07", "2026/04/07", ""]))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(prices, airlines, times, times, dates), min_size=20, max_size=60))
def test_rules_match_plain_python(spark, rows):
    df = spark.createDataFrame(rows, "price string, airline string, departure_time string, arrival_time string, "
                                     "flight_date string")
    got = df.select(valid_price("price").alias("p"), duration_hours().alias("d"),
                    eligible().alias("e"), parse_date("flight_date").alias("fd"),
                    strip("price").alias("s")).collect()
    for (price, airline, dep, arr, fd), r in zip(rows, got):
        assert r["p"] == py_price(price)
        assert r["d"] == py_duration(dep, arr)
        assert r["e"] == py_eligible(airline, dep, arr)
        assert r["fd"] == py_date(fd)
        assert r["s"] == price.strip(WS)
