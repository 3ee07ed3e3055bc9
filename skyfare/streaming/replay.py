"""Replaying a stored topic in the order in which its messages arrived.

A stored topic holds all messages at once, so a stream over it sees no late ones. The replay hands
the messages over by broker time, one period after the other, and runs the stream
after each until it has caught up, as a scheduled job would.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.session import run_dir, stored


def replay_by_arrival(messages: DataFrame, run: Callable[[DataFrame], None], period: str = "week") -> None:
    """Call ``run`` with a stream of ``messages`` after each ``period`` of broker time, from the first to the last.

    Every call gets the same source with the files of one more period, so a stream that keeps its
    checkpoint takes each period as a micro-batch of its own.
    """
    spark = messages.sparkSession
    arrived = stored(messages.withColumn("_period", F.date_trunc(period, "timestamp")), "arrivals")
    topic = f"{run_dir(spark, 'replay')}/topic"
    for row in arrived.select("_period").distinct().orderBy("_period").collect():
        (arrived.filter(F.col("_period").eqNullSafe(F.lit(row["_period"]))).drop("_period")
         .write.mode("append").parquet(topic))
        run(spark.readStream.schema(messages.schema).parquet(topic))
