"""Table snapshots that are replaced only when a run succeeds.

A job writes each new version of a table to its own folder and marks it
complete last; readers take the newest complete version. A failed or
interrupted run therefore never leaves a half-written table in view, and
no earlier version is deleted by the job.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_COMMIT_MARK = "_SUCCESS"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def write_snapshot(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as a new version under ``table_dir`` and return its path.

    Spark's committer writes ``_SUCCESS`` only after every task's output is
    committed, so a version without it is ignored by ``latest_snapshot``.
    """
    version = f"{table_dir.rstrip('/')}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    return version


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest completely written version, or None."""
    fs, root = file_system(spark, table_dir)
    if not fs.exists(root):
        return None
    versions = sorted(
        (s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()),
        reverse=True,
    )
    jvm = spark.sparkContext._jvm
    for name in versions:
        if not name.startswith("v="):
            continue
        candidate = f"{table_dir.rstrip('/')}/{name}"
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{candidate}/{_COMMIT_MARK}")):
            return candidate
    return None


def read_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the newest complete version of a table."""
    path = latest_snapshot(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete snapshot under {table_dir}")
    return spark.read.parquet(path)
