"""The dashboard's one derived measure and missing-value normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Floating NaN becomes NULL, so means skip it and ``> x`` tests fail.

    Spark orders NaN above every number, so without this a NaN cost would
    pass any threshold.
    """
    c = _col(c)
    return F.when(~F.isnan(c), c)


def guarded_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` when ``den > 0``, otherwise 0.

    This is the dashboard's cost per conversion (labelled "romi" there):
    a null, zero or negative denominator gives 0, a null numerator with a
    positive denominator stays NULL, and a negative numerator gives a
    negative ratio. The guard keeps the division out of ANSI errors.
    """
    num, den = _col(num), _col(den)
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(
        F.lit(0.0)
    )
