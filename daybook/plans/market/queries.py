"""Entry points that run the market data jobs over all quote dates in a data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.reshape import union_tagged
from daybook.plans.market import surveillance
from daybook.plans.runs import Run
from daybook.sources.database import Database, create_embedded_database, read_table
from daybook.sources.tables import TableFolder


def flag_quote_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last prices that deviate from their rolling median by more than 20%."""
    return surveillance.detect_quote_spikes(
        TableFolder(spark, data_dir)["market_quotes"]
    )


def check_fills_against_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fill's price with the latest quote as of its execution time."""
    tables = TableFolder(spark, data_dir)
    return surveillance.compare_fills_to_quotes(
        tables["fills"], tables["security_master"], tables["market_quotes"]
    )
