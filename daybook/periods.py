"""Business date ranges for job runs."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions import ColumnOrName, as_column


def previous_weekday(day: date) -> date:
    """Return the last weekday (Monday to Friday) before `day`."""
    day -= timedelta(days=1)
    return day - timedelta(days=max(day.weekday() - 4, 0))


def next_weekday(day: date) -> date:
    """Return the first weekday (Monday to Friday) after `day`."""
    return day + timedelta(days=1 if day.weekday() < 4 else 7 - day.weekday())


@dataclass(frozen=True)
class Period:
    """An inclusive date range. A bound of `None` leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(f"The period {self} ends before it starts.")

    def __str__(self) -> str:
        return f"{self.first or ''}..{self.last or ''}"

    def __contains__(self, day: date) -> bool:
        return (self.first or day) <= day <= (self.last or day)

    @classmethod
    def resolve(cls, dates: Period | date | str | None, default: date) -> Period:
        """Parse a run parameter: `2024-03-01`, `2024-03-01..2024-03-08`, `all`, or empty to use `default`."""
        if isinstance(dates, Period):
            return dates
        text = str(dates or "").strip() or str(default)
        if text == "all":
            return cls()
        bounds = text.split("..", 1) if ".." in text else (text, text)
        return cls(*(date.fromisoformat(bound) if bound else None for bound in bounds))

    @property
    def single_day(self) -> date | None:
        return self.first if self.first == self.last else None

    def days(self) -> list[date]:
        """Return every date in the period, or an empty list if either end is unbounded."""
        num_days = (self.last - self.first).days + 1 if self.first and self.last else 0
        return [self.first + timedelta(days=n) for n in range(num_days)]

    def weekdays(self) -> list[date]:
        return [day for day in self.days() if day.weekday() < 5]

    def covers(self, day: ColumnOrName) -> Column:
        """Return a range predicate on a date column that supports partition pruning."""
        condition = F.lit(True)
        if self.first:
            condition &= as_column(day) >= self.first
        if self.last:
            condition &= as_column(day) <= self.last
        return condition

    def split(self, max_days: int) -> list[Period]:
        """Split into consecutive periods of at most `max_days` days. An unbounded period is not split."""
        dates = self.days()
        chunks = (
            dates[start : start + max_days] for start in range(0, len(dates), max_days)
        )
        return [Period(chunk[0], chunk[-1]) for chunk in chunks] or [self]

    def split_around(self, dates: Iterable[date], max_days: int) -> list[Period]:
        """Return the fewest periods of at most `max_days` days that cover `dates`.

        The dates must fall within this period but can be any distance apart.
        """
        periods: list[Period] = []
        for day in sorted(dates):
            if not periods or day > periods[-1].last:
                periods.append(
                    Period(
                        day,
                        day
                        + min(
                            timedelta(days=max_days - 1), (self.last or date.max) - day
                        ),
                    )
                )
        return periods


ALL_DATES = Period()
