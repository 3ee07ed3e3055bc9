"""Connected components of links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Every node of ``links`` (a long, b long) with the smallest node it reaches: (node, component).

    In each round a node's larger neighbours, then its smaller ones, are linked
    to the smallest node near it, until every link leads to a smallest node. The
    rounds grow with the logarithm of a component's length. Each round is a
    written table, so that lineage stays short and lost executors cost one round.
    """
    folder = run_dir(links.sparkSession, "components")
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, seen, turn = _stored(links, f"{folder}/0"), None, 0
    while True:
        turn += 1
        both = links.union(links.select("b", "a"))
        near = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        up = (links.select(F.col("b").alias("a"), F.col("a").alias("far")).join(near, "a")
              .select(F.col("far").alias("a"), F.col("least").alias("b")).distinct())
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
        links = _stored(down.select("l.a", "l.b").filter("a != b").distinct(), f"{folder}/{turn}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
