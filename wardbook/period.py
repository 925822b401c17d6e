"""The reporting period: an inclusive range of calendar dates."""

from __future__ import annotations

import calendar
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_add

from wardbook.functions.columns import ColumnLike, as_column
from wardbook.functions.dates import date_literal


def parse_date(value: date | str) -> date:
    """Return a date from a date or ISO string. Raise ValueError for anything else, including datetimes."""
    if isinstance(value, str):
        return date.fromisoformat(value)
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    raise ValueError(f"{value!r} is not a calendar date")


@dataclass(frozen=True, order=True)
class Period:
    """An inclusive date range from `start` to `end`. Either bound may be given as an ISO string."""

    start: date
    end: date

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", parse_date(self.start))
        object.__setattr__(self, "end", parse_date(self.end))
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before its start on {self.start}"
            )

    def __str__(self) -> str:
        return f"{self.start}_{self.end}"

    @classmethod
    def year(cls, year: int) -> Period:
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    @classmethod
    def spanning(cls, periods: Collection[Period]) -> Period:
        return cls(
            min(period.start for period in periods),
            max(period.end for period in periods),
        )

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    @property
    def first_day(self) -> Column:
        return date_literal(self.start)

    @property
    def day_after(self) -> Column:
        """The exclusive end date, computed in Spark because Python dates cannot exceed 9999-12-31."""
        return date_add(date_literal(self.end), 1)

    @property
    def is_calendar_month(self) -> bool:
        return self == Period.month(self.start.year, self.start.month)

    def months(self) -> list[Period]:
        """Split the period at month boundaries. The first and last months may be partial."""
        first_index, last_index = (
            day.year * 12 + day.month - 1 for day in (self.start, self.end)
        )
        full_months = [
            Period.month(index // 12, index % 12 + 1)
            for index in range(first_index, last_index + 1)
        ]
        return [
            Period(max(month.start, self.start), min(month.end, self.end))
            for month in full_months
        ]

    def covers(self, column: ColumnLike) -> Column:
        """Return a predicate for whether a date or timestamp is in the period. Supports predicate pushdown."""
        column = as_column(column)
        return (column >= self.first_day) & (column < self.day_after)

    def overlaps(self, start: ColumnLike, end: ColumnLike) -> Column:
        """Return a predicate for whether an interval overlaps the period. A null `end` means it is open-ended."""
        end = as_column(end)
        return (as_column(start) < self.day_after) & (
            end.isNull() | (end >= self.first_day)
        )
