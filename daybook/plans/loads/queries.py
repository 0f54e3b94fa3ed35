"""Queries that load all dates in a data directory into a new warehouse and return the stored rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.numbers import MONEY_TOTAL_TYPE
from daybook.operators.reshape import union_all, union_tagged
from daybook.plans.loads import (
    client_files,
    unified,
)
from daybook.plans.runs import SAMPLE_PASSWORD, Run
from daybook.sources.containers import parse_workbooks
from daybook.sources.deliveries import get_latest_deliveries
from daybook.sources.feeds import HAZEL_STATEMENTS, LARCH_CLOSEOUTS
from daybook.sources.tables import TableFolder


def load_multifile_closeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load larch's close-outs from all current client files and return typed rows with internal column names."""
    run = Run.trial(spark, data_dir)
    client_files.load_multifile_closeouts(run)
    client_col, *other_cols = client_files.CLOSEOUT_LAYOUT.columns
    closeouts = run.warehouse[client_files.CLOSEOUTS].read()
    return closeouts.select(
        "business_date", "settlement_date", client_col, "record_no", *other_cols
    )


def load_multifile_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load larch's open positions from all current client files and return typed rows."""
    run = Run.trial(spark, data_dir)
    client_files.load_multifile_positions(run)
    positions = run.warehouse[client_files.POSITIONS].read()
    return positions.select("business_date", *client_files.POSITION_LAYOUT.columns)


def unify_broker_trade_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize alder, birch and cedar trades to a common schema and return each with its validation `verdict`."""
    run = Run.trial(spark, data_dir)
    unified.unify_broker_trade_files(run)
    return union_all(
        run.warehouse[unified.TRADES].read().withColumn("verdict", F.lit("ok")),
        run.warehouse[unified.QUARANTINED_TRADES]
        .read()
        .drop("file_name", "record_text"),
    )
