"""Parquet tables by name, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.ratio import nan_to_null
from adlens.schema import AD_COLUMNS, AD_FLOAT_COLUMNS, AD_ROW_SCHEMA, TABLE_SCHEMAS


class MissingColumnsError(ValueError):
    """A source lacks columns a job needs."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one-Parquet-per-table files."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def require_columns(found: list[str], required: list[str], source: str) -> None:
    """Raise when ``found`` lacks any of ``required``."""
    missing = [c for c in required if c not in set(found)]
    if missing:
        raise MissingColumnsError(f"{source} lacks required columns {missing}")


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a table with its declared schema.

    The file footer's column list is checked first, so a missing column
    fails the job instead of silently reading as NULL. Column pruning and
    filter pushdown still reach the Parquet scan.
    """
    path = table_path(tables_dir, name)
    schema = schema or TABLE_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    found = spark.read.parquet(path).columns
    require_columns(found, schema.fieldNames(), path)
    return spark.read.schema(schema).parquet(path)


def normalise_ad_rows(df: DataFrame) -> DataFrame:
    """Floating NaN becomes NULL in the money columns; all else is kept."""
    return df.withColumns({c: nan_to_null(F.col(c)) for c in AD_FLOAT_COLUMNS})


def ad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered ad report rows, NaN normalised to NULL, repeats kept."""
    raw = read_table(spark, tables_dir, "ad_performance", AD_ROW_SCHEMA)
    return normalise_ad_rows(raw).select(*AD_COLUMNS)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet table in bulk (one file set per task).

    Appends never touch existing files; each task's files are committed
    by Spark's output committer, so a failed append leaves no partial
    files in the table."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
