"""Percentage, count and date expressions that are independent of session configuration."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    lit,
    pmod,
    try_divide,
    unix_micros,
)

from pantrylake.functions import ColumnOrName, as_column

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return a percentage rounded to two decimal places, or null if `whole` is 0.

    The double is scaled and then rounded to an integer, so 23 of 4,000 gives 0.57. Spark's
    `round(x, 2)` would use the decimal string representation and give 0.58.
    """
    return F.round(try_divide(as_column(part) * 100.0, whole) * 100) / 100


def zero_if_null(count: ColumnOrName) -> Column:
    """Replace a null count, such as one from an outer join or an empty sum, with 0."""
    return coalesce(count, lit(0))


def integer_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division on a non-negative dividend."""
    return call_function("div", as_column(dividend), lit(divisor))


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(instant)
    midnight_micros = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))


def is_within_hours(start: ColumnOrName, end: ColumnOrName, hours: int) -> Column:
    """Check whether the elapsed time from `start` to `end` is at most the given number of hours."""
    return unix_micros(end) - unix_micros(start) <= hours * MICROS_PER_HOUR
