"""Calendar dates from the feed's month-name and day columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names in calendar order; the feed spells months this way.
MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]

DEFAULT_YEAR = 2024


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_number(month: Column | str) -> Column:
    """1..12 for an exactly spelled full English month name, else NULL."""
    pairs = [F.lit(part) for number, name in enumerate(MONTH_NAMES, start=1) for part in (name, number)]
    return F.try_element_at(F.create_map(*pairs), _col(month))


def date_from_parts(
    month: Column | str, day: Column | str, year: int = DEFAULT_YEAR
) -> Column:
    """The calendar date named by a month name and a day in ``year``.

    NULL when either part is NULL, the month is not an exactly spelled
    English month name, or the day does not exist in that month (April 31).
    The check is explicit, so no row can raise under ANSI mode.
    """
    day = _col(day)
    number = month_number(month)
    first = F.make_date(F.lit(year), number, F.lit(1))
    valid = (
        number.isNotNull()
        & day.isNotNull()
        & (day >= 1)
        & (day <= F.dayofmonth(F.last_day(first)))
    )
    return F.when(valid, F.date_add(first, day - 1))


def month_name(date: Column | str) -> Column:
    """Full English month name of a date."""
    return F.date_format(_col(date), "MMMM")


def month_anchor(date: Column | str) -> Column:
    """The 15th of the date's month, where monthly points sit on a daily axis."""
    return F.date_add(F.trunc(_col(date), "month"), 14)
