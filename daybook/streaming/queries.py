"""Run each streaming job over a data directory into a temporary warehouse and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.folders import scratch_folder
from daybook.functions.numbers import MONEY_TOTAL_TYPE
from daybook.plans.loads.client_files import CLOSEOUTS
from daybook.sinks.warehouse import TableSpec, Warehouse
from daybook.sources.tables import TableFolder
from daybook.streaming import balances, deliveries, fills, quotes


def stream_ingest_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status of every delivery of the daily CSV feeds."""
    landed = TableFolder(spark, data_dir).stream("landed_files")
    return _run_stream_to_completion(
        deliveries.ingest_on_arrival, deliveries.INGESTED, landed
    ).drop("reason")


def stream_restate_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return close-out totals per date, client and currency after all corrections."""
    landed = TableFolder(spark, data_dir).stream("landed_files")
    return (
        _run_stream_to_completion(deliveries.restate_late_deliveries, CLOSEOUTS, landed)
        .groupBy("business_date", "short_client_code", "trade_pl_ccy")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("realised_pl").cast(MONEY_TOTAL_TYPE).alias("realised_pl"),
        )
    )


def stream_first_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first delivery of each email attachment, with its delivery count."""
    landed = TableFolder(spark, data_dir).stream("landed_files")
    attachments = _run_stream_to_completion(
        deliveries.collect_first_attachments, deliveries.FIRST_ATTACHMENTS, landed
    )
    return attachments.drop("attachment_no", "content", "name_date")


def stream_quote_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quoted value per ticker and field."""
    market_quotes = TableFolder(spark, data_dir).stream("market_quotes")
    return _run_stream_to_completion(
        quotes.maintain_quote_snapshot, quotes.SNAPSHOT, market_quotes
    )


def stream_hourly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly OHLC bars per ticker."""
    market_quotes = TableFolder(spark, data_dir).stream("market_quotes")
    return _run_stream_to_completion(
        quotes.maintain_hourly_bars, quotes.BARS, market_quotes
    ).drop("first_quote", "last_quote", "quote_date")


def stream_new_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that appear in fills but not in `known_routes`, each with its first fill."""
    tables = TableFolder(spark, data_dir)
    return _run_stream_to_completion(
        fills.announce_new_routes,
        fills.NEW_ROUTES,
        tables.stream("fills"),
        tables["known_routes"],
    )


def stream_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net positions from all fills, flagging those at or above the exchange's reporting threshold."""
    tables = TableFolder(spark, data_dir)
    inputs = (tables.stream("fills"), tables["security_master"])
    return _run_stream_to_completion(
        fills.maintain_net_positions, fills.NET_POSITIONS, *inputs
    ).drop("report_lots")


def stream_fill_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fill's status and the lots that brokers confirmed within three days."""
    tables = TableFolder(spark, data_dir)
    inputs = (tables.stream("fills"), tables.stream("broker_trades"))
    return _run_stream_to_completion(
        fills.track_confirmations, fills.CONFIRMATIONS, *inputs
    ).drop("executed_at", "event_date")


def stream_balance_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest balance per account, currency and date after all restatements."""
    cash_balances = TableFolder(spark, data_dir).stream("cash_balances")
    return _run_stream_to_completion(
        balances.maintain_balances, balances.BALANCES, cash_balances
    )


def _run_stream_to_completion(
    job: Callable[..., StreamingQuery], result: TableSpec, *inputs: DataFrame
) -> DataFrame:
    spark = inputs[0].sparkSession
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    job(*inputs, warehouse).awaitTermination()
    return warehouse[result].read().drop("layer", "batch_id")
