"""Jobs without a SQL statement, checked against brute-force versions in Python."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyfare.operators import model
from skyfare.plans import history, streams
from skyfare.sources.tables import read_table
from skyfare.streaming.aggregates import with_captured_at


def test_holdout_error_by_route(spark, medium):
    split = model.split_train_test(history.build_training_set_from_history(spark, medium)).toPandas()
    got = {(r["origin"], r["destination"]): r for r in
           model.holdout_error_by_route(history.build_training_set_from_history(spark, medium)).collect()}
    want = {}
    for key, grp in split.groupby(["origin", "destination"]):
        train = grp[grp.side == "train"]
        test = grp[grp.side == "test"]
        if train.empty or test.empty:
            continue
        x = train[["price", "lag"]].to_numpy(float)
        coef = np.linalg.lstsq(x, train["min_price"].to_numpy(float), rcond=None)[0]
        e = test[["price", "lag"]].to_numpy(float) @ coef - test["min_price"].to_numpy(float)
        want[key] = (len(train), len(test), math.sqrt(float(np.mean(e * e))), float(np.mean(np.abs(e))))
    assert got.keys() == want.keys()
    for k, (n_train, n_test, rmse, mae) in want.items():
        assert (got[k]["n_train"], got[k]["n_test"]) == (n_train, n_test)
        assert got[k]["rmse"] == pytest.approx(rmse, rel=1e-7)
        assert got[k]["mae"] == pytest.approx(mae, rel=1e-7)


def test_snapshot_sketch_stream_within_five_percent(spark, medium):
    got = {(r["topic"], r["capture_date"]): r["snapshots"]
           for r in streams.approx_distinct_snapshots_stream(spark, medium).collect()}
    exact = collections.defaultdict(set)
    for r in read_table(spark, medium, "offer_messages").select("topic", "key").collect():
        if r["key"] is None:
            continue
        try:
            text = json.loads(bytes(r["key"]).decode("utf-8", "replace")).get("key")
        except ValueError:
            continue
        if not isinstance(text, str) or len(text.split(",")) != 3:
            continue
        try:
            day = dt.date.fromisoformat(text.split(",")[1])
        except ValueError:
            day = None
        exact[(r["topic"], day)].add(text)
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())


def test_watermarked_counts_lack_exactly_the_late_messages(spark, medium):
    """Counts of all messages but those whose hour had closed before their week of arrival began."""
    got = {(r["topic"], r["window_start"]): r["messages"] for r in streams.hourly_counts_with_watermark(spark, medium).collect()}
    rows = (with_captured_at(read_table(spark, medium, "offer_messages")).filter("captured_at is not null")
            .select("topic", F.date_trunc("week", "timestamp").alias("week"), "captured_at",
                    F.date_trunc("hour", "captured_at").alias("hour")).collect())
    closed, exact, late = None, collections.Counter(), 0
    for week in sorted({r["week"] for r in rows}):
        arrived = [r for r in rows if r["week"] == week]
        for r in arrived:
            if closed is None or r["hour"] + dt.timedelta(hours=1) > closed:
                exact[(r["topic"], r["hour"])] += 1
            else:
                late += 1
        newest = max(r["captured_at"] for r in arrived) - dt.timedelta(hours=2)
        closed = newest if closed is None else max(closed, newest)
    assert late > 0
    assert got == exact
