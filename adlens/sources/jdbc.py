"""Relational tables through JDBC: ranged parallel scans and bulk appends.

The login module keeps its session store in a relational database. These
two helpers replace its one-row lookups and inserts with the bulk forms a
cluster job needs: a scan split into ranges of a numeric column (one task
per range, filters pushed into each range's SQL) and a batched append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    where: str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of a column.

    Spark turns the bounds into one ``WHERE`` range per task; the first and
    last ranges are open-ended, so rows outside the bounds are still read
    exactly once. ``where`` is applied as a DataFrame filter, which the
    JDBC source pushes into every range's query.
    """
    reader = spark.read.format("jdbc").options(
        url=url,
        dbtable=table,
        partitionColumn=partition_column,
        lowerBound=str(lower_bound),
        upperBound=str(upper_bound),
        numPartitions=str(num_partitions),
        pushDownPredicate="true",
        **(properties or {}),
    )
    df = reader.load()
    return df.where(where) if where else df


def sink_append(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 10_000,
    properties: dict[str, str] | None = None,
) -> None:
    """Append rows to ``table`` in batched inserts, one connection per task."""
    (
        df.write.format("jdbc")
        .mode("append")
        .options(url=url, dbtable=table, batchsize=str(batch_size), **(properties or {}))
        .save()
    )
