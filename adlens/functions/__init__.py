"""Column expressions shared by every report. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from adlens.functions.dates import (
    MONTH_NAMES,
    date_from_parts,
    month_anchor,
    month_name,
    month_number,
)
from adlens.functions.labels import label_number, trim_space
from adlens.functions.ratio import guarded_ratio, nan_to_null
from adlens.functions.times import epoch_day, hour_floor, ntz_as_utc, utc_date

__all__ = [
    "MONTH_NAMES",
    "date_from_parts",
    "epoch_day",
    "guarded_ratio",
    "hour_floor",
    "label_number",
    "month_anchor",
    "month_name",
    "month_number",
    "nan_to_null",
    "ntz_as_utc",
    "trim_space",
    "utc_date",
]
