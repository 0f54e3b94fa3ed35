"""Entry points that run the position jobs over all dates in a data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from daybook.plans.positions import book, exchange, filing, holdings, margin
from daybook.plans.runs import Run
from daybook.settings import Settings
from daybook.sources.tables import TableFolder


def running_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running position after each fill, per account and security."""
    return book.running_positions(TableFolder(spark, data_dir)["fills"])


def fifo_closeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book's FIFO close-outs and realised P&L."""
    tables = TableFolder(spark, data_dir)
    return book.compute_fifo_closeouts(tables["fills"], tables["security_master"])


def average_cost_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's end-of-day size and average entry price for every day it traded."""
    return book.compute_average_cost_positions(TableFolder(spark, data_dir)["fills"])


def daily_variation_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return futures variation margin by weekday, account and currency."""
    tables = TableFolder(spark, data_dir)
    return margin.variation_margin(
        tables["fills"], tables["security_prices"], tables["security_master"]
    )


def mark_positions_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrealised P&L on open broker positions by date, account and currency."""
    tables = TableFolder(spark, data_dir)
    return holdings.mark_to_market(
        tables["broker_positions"], tables["security_master"]
    )


def top_position_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest holders of each security per day."""
    return holdings.rank_top_holders(TableFolder(spark, data_dir)["broker_positions"])


def link_accounts_by_block_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are linked by shared block orders."""
    return holdings.find_linked_account_groups(TableFolder(spark, data_dir)["fills"])


def exchange_position_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the large position report and return the reported positions."""
    return exchange.exchange_position_report(Run.trial(spark, data_dir))


def reportable_group_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions that meet the reporting threshold after aggregating linked accounts."""
    tables = TableFolder(spark, data_dir)
    account_groups = holdings.find_linked_account_groups(tables["fills"])
    return exchange.find_reportable_group_positions(
        tables["broker_positions"], account_groups, tables["security_master"]
    )


def exchange_filing_layout(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return each reportable position as an 80-character large-trader record, or as a draft if codes are missing."""
    return filing.exchange_filing(
        replace(Run.trial(spark, data_dir), settings=settings or Settings())
    )
