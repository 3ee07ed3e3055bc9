"""Reading the stored tables, in batch or as a stream.

Tables are Parquet, one dataset per name in a folder. Streams read the same
files with Spark's file source; a production deployment points the same jobs at
the message bus (the Kafka source yields the same ``topic, partition, offset,
timestamp, key, value`` columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfare.session import is_directory


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one stored table as a stream of its files.

    The file source wants a folder, so the folder is read with a file-name
    filter. The schema is declared from the stored files, never inferred per
    micro-batch.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))


def read_evolved_table(spark: SparkSession, path: str, schema: T.StructType,
                       defaults: dict[str, object] | None = None) -> DataFrame:
    """Read Parquet files written under older and newer schemas through the newest one.

    Columns an older file lacks read as null, or as the given default; columns
    the newest schema dropped are not read at all.
    """
    df = spark.read.schema(schema).parquet(path)
    for name, value in (defaults or {}).items():
        df = df.withColumn(name, F.coalesce(F.col(name), F.lit(value).cast(schema[name].dataType)))
    return df
