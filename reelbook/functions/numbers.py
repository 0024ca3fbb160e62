"""Integer and date/time arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def quotient(value: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. Exact for all 64-bit values."""
    return F.call_function("div", value, F.lit(divisor))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide an integer by a positive divisor, rounding towards negative infinity."""
    return quotient(value, divisor) - (value % divisor < 0).cast("long")


def period_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the index, from the epoch, of the `duration`-long period containing `timestamp`."""
    return floor_div(F.unix_micros(timestamp), duration // timedelta(microseconds=1))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(period_index(timestamp, timedelta(hours=1)) * 3600)


def exceeds_gap(later: Column, earlier: Column, gap: timedelta) -> Column:
    """Return whether `later` is more than `gap` after `earlier`."""
    return F.unix_micros(later) - F.unix_micros(earlier) > gap // timedelta(
        microseconds=1
    )
