"""Advice: decision table, statuses in order, and the time lookups against brute force."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

REQ_SCHEMA = "request_id long, origin string, destination string, flight_date string, requested_at timestamp_ntz"
MODEL_SCHEMA = ("origin string, destination string, b_price double, b_lag double, n long, trained_at timestamp_ntz")
OFFER_SCHEMA = ("origin string, destination string, flight_date string, extraction_date_time string, "
                "price string, flight_number string, airline string, departure_time string, "
                "arrival_time string, origin_airport string, destination_airport string")

T0 = dt.datetime(2026, 1, 1)


def _models(spark):
    # Two directions of a route with different models, to catch a swapped pair.
    return spark.createDataFrame([("MAD", "LCG", 0.5, 10.0, 3, T0), ("LCG", "MAD", 2.0, 0.0, 3, T0)], MODEL_SCHEMA)


def _offer(fd, edt, price, airline="Iberia", dep="08:00", arr="09:00", route=("MAD", "LCG")):
    return (*route, fd, edt, price, "0,XX1", airline, dep, arr, "Madrid (MAD)", "La Coruña (LCG)")


def _brute(lefts, rights, after, strict=False):
    out = {}
    for lid, key, t in lefts:
        hits = [(rt, v) for rk, rt, v in rights if key is not None and rk == key and t is not None and rt is not None
                and ((rt > t) if after else ((rt < t) if strict else (rt <= t)))]
        if after:
            vals = [v for _, v in hits if v is not None]
            out[lid] = min(vals) if vals else None
        else:
            out[lid] = max(hits)[1] if hits else None
    return out


def test_sentinel_default_for_snapshots_without_fare(spark):
    from skyfare.operators import fares
    offers = spark.createDataFrame([_offer("2026-03-10", "2026-03-02,08:00:00", "100", airline="Renfe")], OFFER_SCHEMA)
    assert fares.cheapest_fare_by_snapshot(offers).collect()[0]["cheapest_fare"] is None
    assert fares.cheapest_fare_by_snapshot(offers, default=999999).collect()[0]["cheapest_fare"] == 999999.0
