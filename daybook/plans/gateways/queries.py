"""Queries that run the gateway jobs over the current logs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from daybook.plans.gateways import logs
from daybook.plans.runs import Run
from daybook.sources.deliveries import get_latest_deliveries
from daybook.sources.feeds import GATEWAY_LOGS
from daybook.sources.tables import TableFolder


def consolidate_gateway_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both gateways' logs, partitioned by source and date, and return the stored raw lines."""
    run = Run.trial(spark, data_dir)
    logs.consolidate_gateway_logs(run)
    return logs.read_stored_log_lines(run.warehouse)


def parse_gateway_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the gateway logs into typed, deduplicated executions."""
    return logs.parse_executions(
        get_latest_deliveries(
            TableFolder(spark, data_dir)["landed_files"], GATEWAY_LOGS
        )
    )


def gateway_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of message sequence numbers missing from each log."""
    return logs.find_sequence_gaps(
        get_latest_deliveries(
            TableFolder(spark, data_dir)["landed_files"], GATEWAY_LOGS
        )
    )
