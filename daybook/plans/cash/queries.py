"""Queries that run the cash jobs over all dates in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from daybook.plans.cash import interest
from daybook.plans.runs import Run
from daybook.sources.tables import TableFolder


def daily_interest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily interest report and return the stored accruals per client, currency and day."""
    run = Run.trial(spark, data_dir)
    interest.daily_interest_report(run)
    return run.warehouse[interest.ACCRUALS].read()


def monthly_interest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the statement for each completed month and return its totals per client and currency."""
    return interest.monthly_interest_report(Run.trial(spark, data_dir))
