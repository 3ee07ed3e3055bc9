"""Stored tables keep few large rows in memory at a time."""

from __future__ import annotations

import pyarrow.parquet as pq

from skyfare.session import stored


def test_row_groups_of_large_rows_are_bounded(spark):
    rows = spark.range(0, 40, 1, 1).selectExpr("id", "rpad(cast(id as string), 1 << 20, 'x') AS text")
    back = stored(rows, "large-rows", group_rows=8)
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in back.inputFiles()]
    assert [m.row_group(k).num_rows for m in files for k in range(m.num_row_groups)] == [8] * 5
    assert back.count() == 40
