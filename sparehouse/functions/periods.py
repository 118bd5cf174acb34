"""Reporting periods and calendar expressions."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparehouse.functions.columns import ColumnOrName, as_column

# A date, a yyyy-MM-dd string (which also supports years outside Python's date range), or None for a null date.
Day = date | str | None

_SECONDS_PER_DAY = 86_400
_SATURDAY = 5


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    @classmethod
    def weeks_until(cls, end_date: date, weeks: int = 52) -> Period:
        return cls(end_date - timedelta(weeks=weeks, days=-1), end_date)

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    @property
    def weeks(self) -> int:
        return self.days // 7

    def previous(self) -> Period:
        """Return the immediately preceding period of the same length."""
        return Period(
            self.first - timedelta(days=self.days), self.first - timedelta(days=1)
        )

    def contains(self, day: ColumnOrName) -> Column:
        """Check whether a date is in this period, comparing the column directly to allow predicate pushdown."""
        return as_column(day).between(self.first, self.last)

    def ends_week(self, day: ColumnOrName) -> Column:
        """Check whether a date is one of this period's week-ending dates."""
        return self.contains(day) & (F.datediff(F.lit(self.last), day) % 7 == 0)

    def index(self, day: ColumnOrName, step_days: int = 7) -> Column:
        """Return a date's zero-based bucket index within this period, using buckets of ``step_days`` days."""
        return F.floor(F.datediff(day, F.lit(self.first)) / step_days).cast("int")

    def week_ending(self, week_index: ColumnOrName) -> Column:
        """Return the week-ending date for a week number from ``index``."""
        return F.date_add(F.lit(self.first), 7 * as_column(week_index) + 6)


def last_saturday(day: date) -> date:
    """Return the Saturday on or before ``day``, which ends the last complete trading week."""
    return day - timedelta(days=(day.weekday() - _SATURDAY) % 7)


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def in_months(day: ColumnOrName, months: Collection[Day]) -> Column:
    """Check whether a date falls in any of ``months``, given as month start dates. ``None`` matches null dates.

    An additional range predicate on the untransformed column enables file skipping in the scan.
    """
    day = as_column(day)
    month_starts = F.lit([str(month) for month in months if month is not None]).cast(
        "array<date>"
    )
    in_range = day.between(
        F.array_min(month_starts), F.last_day(F.array_max(month_starts))
    )
    matches_month = in_range & F.array_contains(month_starts, month_start(day))
    return matches_month | day.isNull() if None in months else matches_month


def calendar_months_between(end_date: ColumnOrName, start_date: ColumnOrName) -> Column:
    """Count the calendar months between two dates, ignoring the day of the month."""
    return (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
