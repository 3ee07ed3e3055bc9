"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. ``run`` writes
every stage's result as Parquet under the shared folder and hands it to the next
one, so that a lost executor or a stopped run costs one stage at most.

Rows may hold nulls in any column, ids may be missing or repeated and rows may repeat: every
stage judges row by row, except that one row stays of each group of equal or similar texts.
Documents without words fail the quality rules, so no later stage sees them from ``run``; on their own the
other stages keep them. No documents give no pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm import decontamination, near_duplicates, packing, quality_rules, suffix_dedup
from skyfare.session import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject. They are measured once and stored with their measures."""
    stored = f"{run_dir(spark, 'quality')}/measures"
    quality_rules.measure(docs).write.parquet(stored)
    measures = spark.read.parquet(stored)
    thresholds = quality_rules.choose_thresholds(measures, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_rules.judge(measures, thresholds).filter("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut strings of 200 bytes that occur more than once; ``n_chars`` follows the text."""
    cleaned = suffix_dedup.remove_repeats(docs)
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(suffix_dedup.valid_text("kept"))
    return cleaned.withColumn("text", text).select(*[
        F.col("text") if c == "text" else F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(f"row.`{c}`")
        for c in docs.columns])


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the texts into training sequences of 4,096 token ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated strings", cut_repeats),
    ("benchmark decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder`` and return the packed pieces."""
    work = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
