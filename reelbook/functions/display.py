"""Number formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelbook.functions.numbers import floor_div, quotient


def format_duration(seconds: Column) -> Column:
    """Format seconds as `1h 0m 5s`, `2m 0s` or `7s`, omitting only leading zero units.

    Only the hours are signed, so -1 becomes `-1h 59m 59s` and the parts always sum to the input.
    """
    hours = floor_div(seconds, 3600)
    remainder = F.pmod(seconds, F.lit(3600))
    return F.concat(
        F.when(seconds.between(0, 3599), "").otherwise(_with_unit(hours, "h ")),
        F.when(seconds.between(0, 59), "").otherwise(
            _with_unit(quotient(remainder, 60), "m ")
        ),
        _with_unit(remainder % 60, "s"),
    )


def format_views(views: Column) -> Column:
    """Format a count with dots as thousands separators, regardless of locale: `1.234.567`."""
    return F.translate(F.format_number(views, 0), ",", ".")


def _with_unit(number: Column, unit: str) -> Column:
    return F.concat(number.cast("string"), F.lit(unit))
