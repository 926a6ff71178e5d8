"""Numbering the rows of a table in a given order, on all tasks at once."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.joins import broadcast_if_small
from adlens.operators.materialize import reuse

#: Bits that Spark gives to a row's place within its partition.
_PLACE_BITS = 33


def number_rows(df: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """``df`` sorted by ``order``, with each row's place from 0 as ``name``.

    A window over the whole table would sort it in one task. Here each range
    of the order is a partition, and a row's place is its place there plus
    the number of rows in the partitions before. ``order`` should tell all
    rows apart, both for repeatable places and so that rows with equal first
    keys spread over several partitions.
    """
    ordered = reuse(df.repartitionByRange(*order).sortWithinPartitions(*order))
    sizes = dict(ordered.groupBy(F.spark_partition_id()).count().collect())
    before = list(accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=0))
    partition = F.shiftright(F.monotonically_increasing_id(), _PLACE_BITS)
    place = F.monotonically_increasing_id() - F.shiftleft(partition, _PLACE_BITS)
    # One row per partition.
    starts = df.sparkSession.createDataFrame(list(enumerate(before)), f"{name}_part long, {name}_start long")
    return (
        ordered.withColumns({f"{name}_part": partition, f"{name}_place": place})
        .join(broadcast_if_small(starts), f"{name}_part")
        .withColumn(name, F.col(f"{name}_start") + F.col(f"{name}_place"))
        .select(*df.columns, name)
    )
