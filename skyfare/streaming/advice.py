"""Advice for a stream of requests against stored snapshots and models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyfare.operators.advice import advise
from skyfare.streaming.sinks import batch_folder_sink, run_until_caught_up


def advise_request_stream(requests: DataFrame, snapshots: DataFrame, models: DataFrame,
                          path: str, checkpoint: str) -> None:
    """Advise each micro-batch of requests and append the advice under ``path``.

    ``snapshots`` and ``models`` are static tables, prepared once before the
    stream starts (not recomputed from raw offers per batch). Batch ``n``
    overwrites its own folder, so a replay never emits a request twice.
    """
    sink = batch_folder_sink(path, checkpoint, lambda batch, _: advise(batch, snapshots, models))
    run_until_caught_up(requests.writeStream.foreachBatch(sink), checkpoint)
