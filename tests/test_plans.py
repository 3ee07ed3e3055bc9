"""Physical plans: no pair-emitting joins, Python only where pages are parsed or
per-route p-values computed, and filters and columns pushed into the scans."""

from __future__ import annotations

import pytest

PYTHON_ALLOWED = {"model_summary"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_training_scan_prunes_columns(spark, small):
    from skyfare.operators.history import min_price_by_date
    from skyfare.operators.history import training_candidates
    from skyfare.sources.tables import read_table
    plan = _plan(min_price_by_date(training_candidates(read_table(spark, small, "fare_offers"))))
    assert "flight_number" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_extraction_is_the_only_python_over_pages(spark, small):
    from pyspark.sql import functions as F
    from skyfare.operators import extract
    from skyfare.sources import bus
    from skyfare.sources.tables import read_table
    raw = bus.read_raw_pages(read_table(spark, small, "page_captures")).filter(F.col("error").isNull())
    plan = _plan(extract.extract_pages(raw))
    assert plan.count("MapInPandas") == 1
