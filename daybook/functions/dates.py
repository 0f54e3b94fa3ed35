"""Business-day arithmetic. Business days are Monday to Friday, with no holiday calendar."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions import ColumnOrName, as_column

# Business date formats that counterparties use in file names, file contents and email searches.
FEED_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyyMMdd",
    "dd.MM.yyyy",
    "ddMMyyyy",
    "ddMMyy",
    "dd-MM-yyyy",
    "dd-MMM-yyyy",
)


def is_weekday(day: ColumnOrName) -> Column:
    return F.weekday(day) < 5


def shift_business_days(day: ColumnOrName, num_days: int) -> Column:
    """Add `num_days` business days to `day`. Negative values shift backwards."""
    if num_days == 0:
        return as_column(day)
    # The calendar offset depends only on the day of the week, so precompute all seven.
    direction = 1 if num_days > 0 else -1
    candidate_offsets = range(
        direction, direction * 7 * (abs(num_days) // 5 + 2), direction
    )
    offsets_by_weekday = [
        [n for n in candidate_offsets if (weekday + n) % 7 < 5][abs(num_days) - 1]
        for weekday in range(7)
    ]
    return F.date_add(day, F.get(F.lit(offsets_by_weekday), F.weekday(day)))


def weekday_on_or_before(day: ColumnOrName) -> Column:
    return shift_business_days(F.date_add(day, 1), -1)


def month_start(day: ColumnOrName) -> Column:
    return F.trunc(day, "month")


def last_business_day(day: ColumnOrName) -> Column:
    """Return the last business day of the month containing `day`."""
    return weekday_on_or_before(F.last_day(day))


def is_last_business_day(day: ColumnOrName) -> Column:
    """Check whether the next business day falls in the following month."""
    return shift_business_days(day, 1) > F.last_day(day)


def in_month_to_date(
    day: ColumnOrName, report_date: ColumnOrName, include_first: bool = False
) -> Column:
    """Check whether `day` is in the month-to-date period of `report_date`. Statements conventionally omit the 1st."""
    period_start = F.date_add(month_start(report_date), 0 if include_first else 1)
    return as_column(day).between(period_start, as_column(report_date))


def resolve_business_date(
    override: ColumnOrName, today: ColumnOrName, lag: int = 1
) -> Column:
    """Return the ISO date in `override`, falling back to `lag` business days before `today` if null or empty."""
    return F.coalesce(
        F.to_date(F.nullif(override, F.lit(""))), shift_business_days(today, -lag)
    )


def previous_midnight(now: ColumnOrName) -> Column:
    """Return the start of the calendar day before `now`."""
    return F.date_sub(F.to_date(now), 1).cast("timestamp")


def parse_date(text: ColumnOrName, pattern: str) -> Column:
    """Parse a date that strictly matches `pattern`, or return null. Rejects year zero, which Spark accepts."""
    day = F.try_to_date(text, pattern)
    return F.when(F.year(day) > 0, day)
