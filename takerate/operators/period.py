"""The date range covered by a report."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_DAYS = 30
DAYS_PER_WEEK = 7


@dataclass(frozen=True)
class ReportPeriod:
    """An inclusive range of ``length`` days ending on ``last``, the anchor date.

    ``last`` is ``None`` when the input has no dated lines. The period is then empty, so queries
    over it return no rows and need no special handling.
    """

    last: date | None
    length: int = REPORT_DAYS

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError(f"a period needs at least one day, not {self.length}")

    @property
    def first(self) -> date | None:
        return self.last and self.last - timedelta(self.length - 1)

    @property
    def days(self) -> list[date]:
        """All dates in the period, in ascending order."""
        return (
            [self.first + timedelta(n) for n in range(self.length)] if self.last else []
        )

    def earlier(self, days: int) -> ReportPeriod:
        """Return a period of the same length, shifted back by ``days`` days."""
        return ReportPeriod(self.last and self.last - timedelta(days), self.length)

    def extended(self, days: int) -> ReportPeriod:
        """Return a period with the same end date that starts ``days`` days earlier."""
        return ReportPeriod(self.last, self.length + days)

    def first_day(self) -> Column:
        return date_literal(self.first)

    def last_day(self) -> Column:
        return date_literal(self.last)

    def contains(self, day: Column) -> Column:
        return day.between(self.first_day(), self.last_day())

    def each_day(self) -> Column:
        """Return a generator expression that produces one row per day in the period."""
        return F.explode(F.sequence(self.first_day(), self.last_day()))


def date_literal(day: date | None) -> Column:
    """Return a date literal, cast from an ISO string to avoid time zone or legacy calendar shifts."""
    return F.lit(day and day.isoformat()).cast("date")
