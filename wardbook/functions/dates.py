"""Age calculations, date parts and date formatting.

Records store local timestamps without a time zone. These helpers avoid converting them through the session
time zone, where a daylight saving gap would shift them by an hour.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    datediff,
    dayofmonth,
    expr,
    lit,
    month,
    substring_index,
    trunc,
    when,
    year,
)

from wardbook.functions.columns import ColumnLike, as_column

DAYS_PER_MONTH = 30.4375
DAYS_PER_YEAR = 365.25


def date_literal(day: date) -> Column:
    """Create a date literal. Unlike `F.lit`, this also accepts mistyped years before 1000."""
    return expr(f"DATE '{day.isoformat()}'")


def timestamp_ntz_literal(moment: date | datetime) -> Column:
    """Create a timestamp literal without a time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def as_date(moment: ColumnLike) -> Column:
    return as_column(moment).cast("date")


def truncate_to_month(moment: ColumnLike) -> Column:
    """Return the first day of the month."""
    return trunc(as_date(moment), "month")


def time_of_day(moment: ColumnLike) -> Column:
    """Return the interval since midnight."""
    return as_column(moment) - as_date(moment).cast("timestamp_ntz")


def days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of calendar days from `start` to `end`, negative if `end` is on an earlier date."""
    return datediff(as_date(end), as_date(start))


def age_in_months(birthdate: ColumnLike, as_of: ColumnLike) -> Column:
    """Return the age in fractional months, using the average month length."""
    return days_between(birthdate, as_of) / DAYS_PER_MONTH


def age_in_years(birthdate: ColumnLike, as_of: ColumnLike) -> Column:
    """Return completed years of age, or null before birth. Leap-day birthdays fall on 1 March in non-leap years."""

    def to_yyyymmdd(date_column: Column) -> Column:
        return (
            year(date_column) * 10_000
            + month(date_column) * 100
            + dayofmonth(date_column)
        )

    date_of_birth = as_date(birthdate)
    as_of_date = as_date(as_of)
    return when(
        date_of_birth <= as_of_date,
        ((to_yyyymmdd(as_of_date) - to_yyyymmdd(date_of_birth)) / 10_000).cast("int"),
    )


def format_date(moment: ColumnLike, pattern: str) -> Column:
    """Format the date using a Spark datetime pattern, with English month and day names."""
    return date_format(as_date(moment), pattern)


def format_time(moment: ColumnLike, pattern: str) -> Column:
    """Format the time using a Spark datetime pattern, anchored to a date with no DST transition in any zone."""
    return date_format(
        timestamp_ntz_literal(date(2001, 7, 18)) + time_of_day(moment), pattern
    )


def timestamp_text(moment: ColumnLike) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss."""
    return substring_index(as_column(moment).cast("string"), ".", 1)
