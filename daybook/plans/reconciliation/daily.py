"""Daily price and position reconciliation jobs. Results are stored by date so staff can review the previous day's breaks."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.copies import drop_duplicate_rows
from daybook.operators.reshape import union_all, union_tagged
from daybook.periods import Period
from daybook.plans.lines import POSITION_KEY
from daybook.plans.reconciliation.positions import (
    reconcile_open_positions,
    reconcile_settlement_prices,
)
from daybook.plans.reconciliation.trades import reconcile_prices
from daybook.plans.runs import Run
from daybook.session import run_concurrently
from daybook.sinks.warehouse import TableSpec, Warehouse


class Books(NamedTuple):
    """Inputs to a run's reconciliation checks, with the run's date filter pushed down to each scan.

    Positions are cumulative, so `fills_so_far` includes all fills up to the end of the run period.
    """

    fills: DataFrame
    fills_so_far: DataFrame
    trades: DataFrame
    positions: DataFrame
    prices: DataFrame
    master: DataFrame

    @classmethod
    def of(cls, run: Run) -> "Books":
        return cls(
            fills=run.inputs["fills"].where(run.period.covers("trade_date")),
            fills_so_far=run.inputs["fills"].where(
                Period(last=run.period.last).covers("trade_date")
            ),
            trades=run.inputs["broker_trades"].where(
                run.period.covers("business_date")
            ),
            positions=run.inputs["broker_positions"].where(
                run.period.covers("business_date")
            ),
            prices=run.inputs["security_prices"].where(run.period.covers("price_date")),
            master=run.inputs["security_master"],
        )


class ReconciliationCheck(NamedTuple):
    name: str
    reconcile: Callable[[Books], DataFrame]
    columns: str

    @property
    def table(self) -> TableSpec:
        return TableSpec(
            f"{self.name}_reconciliation",
            f"business_date date, {self.columns}, status string",
        )


TRADE_PRICE_CHECK = ReconciliationCheck(
    "trade_price",
    lambda books: reconcile_prices(books.fills, books.trades),
    "account_number string, security_code bigint, side string, book_price double, broker_price double",
)
SETTLEMENT_PRICE_CHECK = ReconciliationCheck(
    "settlement_price",
    lambda books: reconcile_settlement_prices(
        books.prices, books.master, books.positions
    ),
    """security_code bigint, book_low decimal(18,6), book_high decimal(18,6), broker_low decimal(18,6),
    broker_high decimal(18,6)""",
)
OPEN_POSITION_CHECK = ReconciliationCheck(
    "open_position",
    lambda books: reconcile_open_positions(books.fills_so_far, books.positions),
    "account_number string, security_code bigint, book_lots bigint, broker_lots bigint, difference bigint",
)
CHECKS = (TRADE_PRICE_CHECK, SETTLEMENT_PRICE_CHECK, OPEN_POSITION_CHECK)


def store_daily_reconciliations(run: Run) -> None:
    """Reconcile trade prices, settlement prices and open positions for the run period and write all result rows."""
    run_concurrently(
        run.spark, *(partial(_write_check_results, run, check) for check in CHECKS)
    )


def store_trade_price_reconciliation(run: Run) -> None:
    """Reconcile book and broker average trade prices for the run period and write the results."""
    _write_check_results(run, TRADE_PRICE_CHECK)


def store_settlement_reconciliation(run: Run) -> None:
    """Reconcile book and broker settlement prices for the run period and write the results."""
    _write_check_results(run, SETTLEMENT_PRICE_CHECK)


def store_position_reconciliation(run: Run) -> None:
    """Reconcile book and broker open positions for the run period and write the results."""
    _write_check_results(run, OPEN_POSITION_CHECK)


def summarize_check_statuses(warehouse: Warehouse) -> DataFrame:
    """Count rows, distinct securities and distinct accounts in the stored results by check, date and status."""
    results = union_tagged(
        {check.name: warehouse[check.table].read() for check in CHECKS}, "check_name"
    )
    group_keys = ["check_name", "business_date", "status"]
    row_count = results.count()
    # Avoid `count_distinct`: its tasks would be sized by compressed bytes and hold millions of accounts and securities.
    distinct_dfs = (
        drop_duplicate_rows(
            results.select(*group_keys, name).dropna(subset=name), row_count
        )
        for name in POSITION_KEY
    )
    combined = union_all(
        results.selectExpr(*group_keys, "true AS is_stored_row"), *distinct_dfs
    )
    return combined.groupBy(*group_keys).agg(
        F.count("is_stored_row").alias("row_count"),
        F.count("security_code").alias("security_count"),
        F.nullifzero(F.count("account_number")).alias("account_count"),
    )


def _write_check_results(run: Run, check: ReconciliationCheck) -> None:
    run.warehouse[check.table].replace_period(
        check.reconcile(Books.of(run)), run.period
    )
