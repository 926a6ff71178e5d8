"""Row-level fields every ad report builds on."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adlens.functions.dates import DEFAULT_YEAR, date_from_parts, month_name
from adlens.functions.ratio import guarded_ratio


def with_date(df: DataFrame, year: int = DEFAULT_YEAR, name: str = "date") -> DataFrame:
    """Add the calendar date of each row (NULL when it names no real day)."""
    return df.withColumn(name, date_from_parts("month", "day", year))


def with_romi(df: DataFrame, name: str = "romi") -> DataFrame:
    """Add the guarded cost per conversion of each row."""
    return df.withColumn(name, guarded_ratio("cost", "post_click_conversions"))


def with_date_and_romi(df: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Both derived fields, plus the date's full month name as ``date_month``."""
    return with_romi(with_date(df, year)).withColumn("date_month", month_name("date"))
