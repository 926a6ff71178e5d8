"""Tables that grow run by run, each run once.

A plain append that is repeated doubles its rows. Here a run first writes its
rows under a folder of its own and then one entry per run id into the
table's ledger. Readers see only rows that the ledger names, so a run that
stopped before its entry left nothing in view, and a run that is repeated
finds its entry and adds nothing. No file is ever changed or removed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.operators.joins import broadcast_if_small
from adlens.sources.snapshots import file_system

RUN = "run_id"
_ATTEMPT = "attempt"


def ledger(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """One entry per loaded run, or None before the first one. Should two
    attempts of a run have ended at the same time, the first one counts."""
    path = f"{table_dir.rstrip('/')}/ledger"
    fs, folder = file_system(spark, path)
    if not fs.exists(folder):
        return None
    entries = spark.read.parquet(path)
    firsts = entries.groupBy(RUN).agg(F.min(_ATTEMPT).alias(_ATTEMPT))
    return entries.join(firsts, [RUN, _ATTEMPT], "left_semi")


def append_runs(
    rows: DataFrame, table_dir: str, figures: dict[str, Column], partition_by: tuple[str, ...] = ()
) -> None:
    """Append the runs in ``rows`` (column ``run_id``, never NULL) that the
    table does not hold yet. ``figures`` are aggregates over a run's rows
    that its ledger entry keeps."""
    spark, root = rows.sparkSession, table_dir.rstrip("/")
    known = ledger(spark, root)
    if known is not None:
        rows = rows.join(broadcast_if_small(known.select(RUN)), RUN, "left_anti")
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/rows/{_ATTEMPT}={attempt}"
    rows.write.partitionBy(RUN, *partition_by).parquet(path)
    written = spark.read.schema(rows.schema).parquet(path)
    entries = written.groupBy(RUN).agg(*(figure.alias(name) for name, figure in figures.items()))
    # One file, so that all entries of the attempt appear at once.
    entries.withColumn(_ATTEMPT, F.lit(attempt)).coalesce(1).write.mode("append").parquet(f"{root}/ledger")


def read_runs(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The rows of all runs in the ledger; ``schema`` includes ``run_id``."""
    entries = ledger(spark, table_dir)
    if entries is None:
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField(_ATTEMPT, T.StringType())])
    rows = spark.read.schema(stored).parquet(f"{table_dir.rstrip('/')}/rows")
    return rows.join(broadcast_if_small(entries.select(RUN, _ATTEMPT)), [RUN, _ATTEMPT], "left_semi").select(schema.fieldNames())


def read_latest(
    spark: SparkSession, table_dir: str, schema: T.StructType, part: str, before: str | None = None
) -> DataFrame:
    """Of each value of the partition column ``part`` the rows of the newest
    run that wrote it, for tables whose runs replace whole partitions.

    The ledger entries must hold the values that a run wrote, as the array
    ``parts``. Superseded partitions are not read. With ``before``, only
    runs with a smaller id count.
    """
    entries = ledger(spark, table_dir)
    if entries is None:
        return spark.createDataFrame([], schema)
    if before is not None:
        entries = entries.where(F.col(RUN) < before)
    newest = entries.select(RUN, F.explode("parts").alias(part)).groupBy(part).agg(F.max(RUN).alias(RUN))
    return read_runs(spark, table_dir, schema).join(broadcast_if_small(newest), [part, RUN], "left_semi")
