"""Streaming jobs: results equal their batch counterparts, and a rerun adds nothing."""

from __future__ import annotations

import datetime as dt
import json
import shutil
import uuid

import pytest
from skyfare.plans import streams
from skyfare.sources.tables import stream_table
from skyfare.streaming import aggregates


def _copy_table(data_folder, name, target):
    """A private folder holding one stored table, so a test can add files to it."""
    target.mkdir(parents=True, exist_ok=True)
    shutil.copy(f"{data_folder}/{name}.parquet", target / f"{name}.parquet")
    return str(target)


def test_running_aggregate_refuses_a_second_checkpoint(spark, small, tmp_path):
    out = str(tmp_path)
    counts = aggregates.hourly_capture_counts(stream_table(spark, small, "offer_messages"))
    aggregates.run_upserts(counts, f"{out}/c", f"{out}/ck1", ["topic", "hour_start"])
    with pytest.raises(Exception, match="another checkpoint"):
        aggregates.run_upserts(counts, f"{out}/c", f"{out}/ck2", ["topic", "hour_start"])


def _message(spark, values, key=b'{"key": "2026-04-03,2026-04-01,10:00:00"}', at=dt.datetime(2026, 4, 1, 8, 0)):
    """Made-up offer messages with the given values."""
    rows = [("live-AAA-BBB-json", 0, i, at.replace(tzinfo=dt.timezone.utc), key, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary")


def _stage_tasks(spark, read):
    """How many tasks the stages of each job have that ``read`` starts."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "counted by a test")
    read()
    spark.sparkContext.setJobGroup("", "")
    tracker = spark.sparkContext.statusTracker()
    return [[tracker.getStageInfo(s).numTasks for s in tracker.getJobInfo(job).stageIds] for job in tracker.getJobIdsForGroup(group)]


def test_offer_table_lists_many_partitions_in_a_task(spark, medium):
    found = []
    jobs = _stage_tasks(spark, lambda: found.extend(streams.register_offer_table(spark, medium).collect()))
    assert max(n for stages in jobs for n in stages) <= 4 * spark.sparkContext.defaultParallelism < len(found)


def _offer_message(k: int, key: str, value: dict, arrived: str):
    """A made-up offer message of route A-B."""
    return ("live-A-B-json", 0, k, dt.datetime.fromisoformat(f"{arrived}+00:00"), json.dumps({"key": key}).encode(), json.dumps(value).encode())


MESSAGES = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
