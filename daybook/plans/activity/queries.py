"""Activity queries over all fills in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from daybook.plans.activity import estimates
from daybook.plans.activity.run_dates import derive_run_dates
from daybook.plans.runs import Run
from daybook.sources.tables import TableFolder


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts trading on each exchange, per day and month to date."""
    run = Run.trial(spark, data_dir)
    estimates.store_account_sketches(run)
    return estimates.estimate_active_accounts(
        run.warehouse[estimates.ACCOUNT_SKETCHES].read()
    )


def approx_fill_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and tail quantiles of fill delay for each route."""
    return estimates.estimate_fill_delay_quantiles(
        TableFolder(spark, data_dir)["fills"]
    )


def approx_busiest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which account and security pairs make up a large share of all fills."""
    return estimates.estimate_busiest_positions(TableFolder(spark, data_dir)["fills"])


def resolve_run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business dates and file name tokens of a scheduled run for each date on which fills arrived."""
    fills = TableFolder(spark, data_dir)["fills"]
    return derive_run_dates(
        fills.selectExpr(
            "to_date(received_at) AS run_date", "'' AS override"
        ).distinct()
    )
