"""Helpers to compare results: Spark against DuckDB over the same tables, or two
Spark results. Doubles match within a relative tolerance, since sums run in
different orders."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import duckdb

TABLES = ["fare_offers", "offer_lines", "offer_messages", "page_captures", "advice_requests",
          "flight_routes", "route_models", "fare_alerts"]

REL_TOL = 1e-9
ABS_TOL = 1e-9
_FLOAT = object()


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duckdb_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def _grouped(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for r in rows:
        key = tuple(_FLOAT if isinstance(v, float) else v for v in r)
        groups[key].append(tuple(v for v in r if isinstance(v, float)))
    return groups


def same_rows(got: list[tuple], want: list[tuple]) -> tuple[bool, str]:
    """Equal as multisets, doubles within the tolerance. Returns (ok, description)."""
    a, b = _grouped(got), _grouped(want)
    if a.keys() != b.keys():
        only_a = [k for k in a if k not in b][:5]
        only_b = [k for k in b if k not in a][:5]
        return False, f"rows only in result: {only_a}\nrows only in expected: {only_b}"
    for k in a:
        xs, ys = sorted(a[k]), sorted(b[k])
        if len(xs) != len(ys):
            return False, f"{k}: {len(xs)} rows against {len(ys)}"
        for x, y in zip(xs, ys):
            if not all(math.isclose(p, q, rel_tol=REL_TOL, abs_tol=ABS_TOL) for p, q in zip(x, y)):
                return False, f"{k}: {x} against {y}"
    return True, ""
