"""Time expressions that do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _floor_divide(micros: Column, unit: int) -> Column:
    return F.call_function("div", micros - F.pmod(micros, F.lit(unit)), F.lit(unit))


def period_index(timestamp: Column | str, unit: int) -> Column:
    """Return the index since the epoch of the UTC minute, hour or other ``unit`` containing a timestamp."""
    return _floor_divide(F.unix_micros(timestamp), unit)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def elapsed(start: Column | str, end: Column | str, unit: int = 1) -> Column:
    """Return the time from ``start`` to ``end`` in ``unit`` (microseconds by default), rounded down."""
    return _floor_divide(F.unix_micros(end) - F.unix_micros(start), unit)
