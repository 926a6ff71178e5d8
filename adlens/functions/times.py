"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(micros: Column, unit: int) -> Column:
    return (micros - F.pmod(micros, F.lit(unit))) / F.lit(unit)


def epoch_day(ts: Column | str) -> Column:
    """Whole UTC days since 1970-01-01 of a timestamp, rounded down."""
    return _floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(epoch_day(ts))


def hour_floor(ts: Column | str) -> Column:
    """Start of the UTC hour containing the timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def hour_ceil(ts: Column | str) -> Column:
    """First UTC hour start at or after the timestamp."""
    micros = F.unix_micros(_col(ts))
    rem = F.pmod(micros, F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(
        F.when(rem == 0, micros).otherwise(micros - rem + F.lit(MICROS_PER_HOUR))
    )


def ntz_as_utc(ts: Column | str) -> Column:
    """Read a timestamp without zone as a UTC instant."""
    return F.to_utc_timestamp(_col(ts).cast("timestamp"), F.current_timezone())
