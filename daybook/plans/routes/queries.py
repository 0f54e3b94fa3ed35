"""Entry points that run the route jobs over all dates in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from daybook.plans.routes import discovery, suggestions, usage
from daybook.plans.runs import Run
from daybook.sources.tables import TableFolder


def discover_account_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that the daily fill files add to the route table, with broker code and date."""
    return discovery.discover_account_routes(Run.trial(spark, data_dir))


def read_headerless_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the router's latest fill files and return the staged records."""
    run = Run.trial(spark, data_dir)
    discovery.stage_router_fills(run)
    return run.warehouse[discovery.STAGED_FILLS].read()


def account_route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the omnibus and route that each account used on each exchange, with validity intervals."""
    return usage.build_route_history(TableFolder(spark, data_dir)["fills"])


def route_mapping_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes in use that have no code or multiple codes in the broker map."""
    tables = TableFolder(spark, data_dir)
    return usage.find_mapping_gaps(tables["fills"], tables["broker_map"])


def suggest_broker_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a broker code for each route that has none or is in the holdout set."""
    run = Run.trial(spark, data_dir)
    suggestions.suggest_broker_codes(run)
    return run.warehouse[suggestions.SUGGESTIONS].read()
