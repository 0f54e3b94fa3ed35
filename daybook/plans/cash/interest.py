"""Interest on client cash, accrued per calendar day and published in daily and month-end reports."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import in_month_to_date, is_weekday, last_business_day
from daybook.operators.calendars import forward_fill_daily, get_latest_date
from daybook.operators.reuse import materialize
from daybook.periods import ALL_DATES, Period, next_weekday, previous_weekday
from daybook.plans.cash.balances import CASH_KEY, restated_balances
from daybook.plans.market.history import market_until
from daybook.plans.market.rates import interest_rates
from daybook.plans.runs import Run
from daybook.sinks.warehouse import TableSpec

ACCRUALS = TableSpec(
    "interest_accruals",
    """accrual_date date, account_number string, currency string, balance decimal(18,6),
    interest_rate double, interest double""",
    partition="accrual_date",
)
SHEET_NAME = "Interest"


def accrue_interest(
    balances: DataFrame,
    rates: DataFrame,
    period: Period = ALL_DATES,
    day_count_basis: int = 360,
) -> DataFrame:
    """Compute simple interest per account, currency and calendar day, up to the latest balance date.

    Balances and rates are forward-filled. If a currency has several benchmarks, the first ticker
    alphabetically is used; if it has none, the row is kept with null interest.
    """
    end_date = get_latest_date(
        balances, F.least("balance_date", F.lit(period.last).cast("date"))
    )
    selected_rates = (
        rates.where("currency IS NOT NULL AND interest_rate IS NOT NULL")
        .groupBy("currency", "valid_to")
        .agg(F.min_by("interest_rate", "ticker").alias("interest_rate"))
    )
    # Materialize so Spark knows the rates are small enough to broadcast and avoids shuffling accruals by currency.
    daily_rates = materialize(
        forward_fill_daily(
            selected_rates, ["currency"], "valid_to", "accrual_date", end_date
        )
    )
    # Collapse history before the period into an opening balance before expanding to one row per day.
    balance_changes = restated_balances(
        balances, F.greatest("balance_date", F.lit(period.first).cast("date"))
    )
    return (
        forward_fill_daily(
            balance_changes, CASH_KEY, "balance_date", "accrual_date", end_date
        )
        .join(daily_rates, ["currency", "accrual_date"], "left")
        .selectExpr(
            "accrual_date",
            *CASH_KEY,
            "amount AS balance",
            "interest_rate",
            f"double(amount) * interest_rate / {day_count_basis} AS interest",
        )
    )


def build_monthly_lines(
    accruals: DataFrame, end_date: date | None, include_first: bool = False
) -> DataFrame:
    """Return monthly statement lines: accruals with their `report_date`, for months that close by `end_date`."""
    with_report_date = accruals.withColumn(
        "report_date", last_business_day("accrual_date")
    )
    is_due = F.col("report_date") <= F.lit(end_date).cast("date")
    return with_report_date.where(
        is_due & in_month_to_date("accrual_date", "report_date", include_first)
    )


def compute_monthly_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("report_date", *CASH_KEY).agg(
        F.count("*").alias("accrual_days"),
        F.count_if(F.isnull("interest")).alias("unrated_days"),
        F.sum("interest").alias("interest"),
        F.max_by("balance", "accrual_date").alias("closing_balance"),
    )


def interest_report(run: Run) -> None:
    """Run the nightly job. Only scheduled runs (no explicit date) also publish the monthly report at month end."""
    daily_interest_report(run)
    business_date = run.period.single_day
    if run.is_scheduled and next_weekday(business_date).month != business_date.month:
        monthly_interest_report(run)


def daily_interest_report(run: Run) -> None:
    """Write accruals for the run period and publish a workbook for each weekday in it.

    A period starting on a Monday is extended to include the preceding weekend, which no nightly run covers.
    """
    start_date = run.period.first and previous_weekday(run.period.first) + timedelta(
        days=1
    )
    extended_run = replace(run, dates=replace(run.period, first=start_date))
    accruals = _compute_accruals(run, extended_run.period)
    table = run.warehouse[ACCRUALS]
    table.replace_partitions(
        table.clustered(accruals), extended_run.dates_loaded(accruals, "accrual_date")
    )
    weekday_accruals = table.read_period(run.period).where(is_weekday("accrual_date"))
    run.publish_workbooks(
        "daily_interest", weekday_accruals, "accrual_date", SHEET_NAME, order=CASH_KEY
    )


def monthly_interest_report(run: Run) -> DataFrame:
    """Publish the daily accruals of each month whose last weekday is in the run period, and return the totals."""
    extended_period = replace(
        run.period, first=run.period.first and run.period.first.replace(day=1)
    )
    end_date = get_latest_date(run.inputs["cash_balances"], "balance_date")
    lines = materialize(
        build_monthly_lines(_compute_accruals(run, extended_period), end_date).where(
            run.period.covers("report_date")
        )
    )
    run.publish_workbooks(
        "monthly_interest",
        lines,
        "report_date",
        SHEET_NAME,
        order=(*CASH_KEY, "accrual_date"),
    )
    return compute_monthly_totals(lines)


def _compute_accruals(run: Run, period: Period) -> DataFrame:
    market_days, quotes = market_until(run, period.last)
    rates = interest_rates(run.inputs["rate_benchmarks"], quotes, market_days)
    return accrue_interest(run.inputs["cash_balances"], rates, period)
