"""Session-level helpers: the shared work folder and shipping this package.

Jobs that write (sinks, streams, stores) put their output under the shared
folder the cluster names in ``spark.checkpoint.dir``. Only a local session that
has no such setting gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"
_shipped: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints, read from the session.

    A local session without ``spark.checkpoint.dir`` is given a folder under its warehouse;
    a cluster session without it is an error, because a machine-local folder
    is not visible to every executor.
    """
    path = spark.conf.get(_CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/skyfare-{uuid.uuid4().hex}"
    spark.conf.set(_CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/skyfare/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` to a fresh run folder of ``job`` and read it back.

    The lineage is cut, and the planner knows the real size of what it reads:
    it broadcasts the table in a later join only if that is small. A task holds a whole row group in memory, which has
    100 rows or more as Parquet comes; for rows of megabytes, ``group_rows`` sets a lower limit.
    """
    path = run_dir(df.sparkSession, job)
    limit = {"parquet.block.row.count.limit": str(group_rows)} if group_rows else {}
    df.write.options(**limit).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Use ``key = value`` for the actions run inside the block, then restore the session's value."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


# Partitioned writes create one file per task and partition value. A small input
# coalesced into one or two tasks then writes thousands of files one by one;
# a small floor on coalesced partitions lets it use every core, while large
# inputs are still sized by the advisory partition size.
MIN_WRITE_PARTITION = "64k"


def spread_partitioned_write(spark: SparkSession):
    """Run the writes inside the block with a small floor on coalesced partitions."""
    return session_setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", MIN_WRITE_PARTITION)


def few_listing_tasks(spark: SparkSession):
    """Let each task list many partitions of a catalog table inside the block; Spark starts one for each partition."""
    return session_setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism",
                           str(4 * spark.sparkContext.defaultParallelism))


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing folder on the cluster file system."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def has_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster file system."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right under ``path``; none if it does not exist."""
    p, fs = _hadoop_path(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()) if fs.exists(p) else []


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application)."""
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    fd, archive = tempfile.mkstemp(prefix="skyfare-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)
