"""Wide (one column per series) forms of long daily tables.

The long form (date, series, value) is the main output; a wide matrix is
a last step for display. Pivot values are passed explicitly, so Spark
does not run a separate job to discover them. Every value becomes a
column, so this form suits a short list of series that the caller names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_wide(
    df: DataFrame, index: str, key: str, value: str, values: Sequence[str]
) -> DataFrame:
    """One row per ``index`` and one column per key in ``values`` (in that
    order); a missing (index, key) pair is NULL."""
    return df.groupBy(index).pivot(key, list(values)).agg(F.first(value))


def attach_total(wide: DataFrame, totals: DataFrame, index: str = "date", name: str = "Total") -> DataFrame:
    """Align a per-index total onto a wide matrix."""
    return wide.join(totals.withColumnRenamed(totals.columns[1], name), index, "left")
