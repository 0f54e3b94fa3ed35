"""Entry points that run the reconciliations over all dates in a data folder."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.calendars import get_latest_date
from daybook.plans.reconciliation import (
    brokers,
    daily,
    matching,
    positions,
    risk,
    trades,
)
from daybook.plans.runs import Run
from daybook.sources.tables import TableFolder


def reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store, publish and return the daily reconciliation of net traded lots between the book and the brokers."""
    run = Run.trial(spark, data_dir)
    trades.reconciliation_report(run)
    return run.warehouse[trades.RECONCILIATION].read()


def reconcile_trade_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean trade prices between the book and the brokers."""
    tables = TableFolder(spark, data_dir)
    return trades.reconcile_prices(tables["fills"], tables["broker_trades"])


def pair_offsetting_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair accounts with offsetting differences, as when a trade is booked to the wrong account."""
    tables = TableFolder(spark, data_dir)
    return trades.find_offsetting_breaks(tables["fills"], tables["broker_trades"])


def broker_error_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the broker lines that disagree with the fills they reference, per broker and month."""
    tables = TableFolder(spark, data_dir)
    return trades.build_broker_scorecard(tables["fills"], tables["broker_trades"])


def match_fills_to_broker_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match fills to broker lines with equal terms, keeping the unmatched rows from both sides."""
    tables = TableFolder(spark, data_dir)
    return matching.match_one_to_one(tables["fills"], tables["broker_trades"])


def match_split_and_averaged_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the rows left after one-to-one matching where the broker split, averaged or booked a trade a day late."""
    tables = TableFolder(spark, data_dir)
    return matching.match_in_groups(tables["fills"], tables["broker_trades"])


def reconcile_open_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the positions accumulated from fills with the brokers' snapshots."""
    tables = TableFolder(spark, data_dir)
    return positions.reconcile_open_positions(
        tables["fills"], tables["broker_positions"]
    )


def age_position_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each position break and whether it is still open."""
    tables = TableFolder(spark, data_dir)
    return positions.find_break_episodes(tables["fills"], tables["broker_positions"])


def roll_forward_broker_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes in the brokers' positions that their own trade lines do not explain."""
    tables = TableFolder(spark, data_dir)
    return positions.find_roll_forward_breaks(
        tables["broker_positions"], tables["broker_trades"]
    )


def reconcile_settlement_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare settlement prices between the book and the brokers."""
    tables = TableFolder(spark, data_dir)
    return positions.reconcile_settlement_prices(
        tables["security_prices"], tables["security_master"], tables["broker_positions"]
    )


def store_daily_reconciliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the reconciliations for all dates, rerun the latest date, and return counts per check, date and status."""
    run = Run.trial(spark, data_dir)
    daily.store_daily_reconciliations(run)
    if latest_date := get_latest_date(run.inputs["broker_positions"], "business_date"):
        daily.store_daily_reconciliations(replace(run, dates=latest_date))
    return daily.summarize_check_statuses(run.warehouse)


def breaks_by_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all breaks in lots, trade prices, positions and settlement prices, with the brokers to contact."""
    run = Run.trial(spark, data_dir)
    brokers.breaks_by_broker(run)
    return run.warehouse[brokers.BREAKS].read()


def predict_unconfirmed_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted risk of being unconfirmed and the actual outcome for fills on the latest (holdout) dates."""
    run = Run.trial(spark, data_dir)
    risk.train_unconfirmed_fills(run)
    return run.warehouse[risk.HELD_OUT_RISKS].read()
