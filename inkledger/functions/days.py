"""Date arithmetic on day keys, the ``yyyyMMdd`` strings that every table is partitioned by.

Windows and date differences use day numbers (days since 1970-01-01); :func:`day_number` and :func:`day_key`
convert between the two. Nothing here depends on the session's time zone or date parser settings.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from inkledger.dates import parse_day
from inkledger.functions.columns import ColumnOrName, as_column
from inkledger.functions.numbers import integer_divide

_DAY_KEY_PATTERN = r"\A(?!0000)[0-9]{8}\z"
_EPOCH_DAYS_AFTER_MONDAY = 3


def to_date(dt: ColumnOrName) -> Column:
    """Convert a day key to a date. An invalid key fails the job, so validate raw input with :func:`is_day_key`.

    The date parts are extracted arithmetically, which is several times faster than parsing.
    """
    digits = as_column(dt).cast("int")
    return F.make_date(
        integer_divide(digits, 10_000), integer_divide(digits, 100) % 100, digits % 100
    )


def is_day_key(text: ColumnOrName) -> Column:
    """Check whether a string is exactly eight ASCII digits that form a valid date."""
    iso_date = F.concat_ws(
        "-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)
    )
    return (
        as_column(text).rlike(_DAY_KEY_PATTERN) & iso_date.try_cast("date").isNotNull()
    )


def day_number(dt: ColumnOrName = "dt") -> Column:
    """Convert a day key to the number of days since 1970-01-01."""
    return F.unix_date(to_date(dt))


def day_number_literal(dt: str) -> Column:
    """Convert a job's date parameter to a day number literal. Raises ``ValueError`` for an invalid date."""
    return F.lit((parse_day(dt) - date(1970, 1, 1)).days)


def day_key(epoch_day: ColumnOrName) -> Column:
    """Convert a day number to a day key."""
    return F.replace(F.date_from_unix_date(epoch_day).cast("string"), F.lit("-"))


def shift_day(dt: ColumnOrName, days: Column | int) -> Column:
    """Return the day key ``days`` calendar days after ``dt``."""
    return day_key(day_number(dt) + days)


def week_start_number(dt: ColumnOrName = "dt") -> Column:
    """Return the day number of the Monday on or before a day key."""
    epoch_day = day_number(dt)
    return epoch_day - F.pmod(epoch_day + _EPOCH_DAYS_AFTER_MONDAY, 7)


def month_key(dt: ColumnOrName = "dt") -> Column:
    """Return the month of a day key as ``yyyyMM``."""
    return F.substring(dt, 1, 6)


def month_start(dt: ColumnOrName = "dt") -> Column:
    """Return the first day key of the month."""
    return F.concat(month_key(dt), F.lit("01"))


def month_end_number(dt: ColumnOrName = "dt") -> Column:
    """Return the day number of the last day of the month."""
    return F.unix_date(F.last_day(to_date(dt)))


def days_elapsed_in_month(dt: ColumnOrName = "dt") -> Column:
    """Return the number of calendar days from the first of the month through ``dt``, inclusive."""
    return F.dayofmonth(to_date(dt))


def is_weekday(dt: ColumnOrName = "dt") -> Column:
    """Check whether a day key falls on Monday to Friday."""
    return F.weekday(to_date(dt)) < 5


def day_number_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the array of day numbers from ``start`` through ``end``, or null if the range is empty."""
    start, end = as_column(start), as_column(end)
    return F.when(start <= end, F.sequence(start, end))


def arrival_delay_days(
    dt: ColumnOrName = "dt", loaded_at: ColumnOrName = "loaded_at"
) -> Column:
    """Return the calendar days between a row's business date and its load date; 1 for a normal nightly load."""
    return F.datediff(as_column(loaded_at).cast("date"), to_date(dt))
