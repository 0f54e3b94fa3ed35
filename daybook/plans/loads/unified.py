"""Unified views across brokers that each report in a different format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.headers import SEPARATOR_PATTERN
from daybook.functions.numbers import MONEY_TOTAL_TYPE
from daybook.operators.reshape import union_tagged
from daybook.operators.reuse import cached
from daybook.plans.runs import Run
from daybook.session import run_concurrently
from daybook.sinks.warehouse import TableSpec
from daybook.sources.csv_files import inspect_csv, read_by_name
from daybook.sources.deliveries import get_latest_deliveries
from daybook.sources.feeds import ALDER_TRADES, BIRCH_TRADES, CEDAR_TRADES
from daybook.sources.layouts import GROUPED_NUMBER, TEXT, WHOLE_NUMBER, Field, Layout

TRADE_FEEDS = (ALDER_TRADES, BIRCH_TRADES, CEDAR_TRADES)
TRADE_LAYOUT = Layout(
    (
        Field("account", TEXT, "Account"),
        Field("contract", TEXT, "Contract"),
        Field("side", TEXT, "BS"),
        Field("lots", WHOLE_NUMBER, "Lots"),
        Field("price", GROUPED_NUMBER, "Price"),
        Field("currency", TEXT, "Ccy"),
    ),
    noise=SEPARATOR_PATTERN,
    strict=False,
)
_REQUIRED_FIELDS = ("account", "contract", "side", "lots", "price")

_TRADE_COLUMNS_DDL = (
    f"source_name string, folder string, business_date date, {TRADE_LAYOUT.schema}"
)
TRADES = TableSpec("unified_trades", _TRADE_COLUMNS_DDL)
QUARANTINED_TRADES = TableSpec(
    "quarantined_trades",
    f"{_TRADE_COLUMNS_DDL}, verdict string, file_name string, record_text string",
)


def validate_trades(deliveries: DataFrame) -> DataFrame:
    """Parse and validate trade files. `verdict` is `ok`, or `bad_<field>` for the first invalid required field."""
    side = F.upper(F.trim("side"))
    trades = read_by_name(
        inspect_csv(deliveries, TRADE_FEEDS), TRADE_LAYOUT
    ).withColumns(
        {
            "side": F.when(side.isin("B", "S"), side),
            "lots": F.expr("IF(lots > 0, lots, NULL)"),
        }
    )
    verdict = F.coalesce(
        *(F.when(F.isnull(name), f"bad_{name}") for name in _REQUIRED_FIELDS),
        F.lit("ok"),
    )
    lineage_columns = ("source_name", "folder", "business_date", "file_name")
    return trades.withColumn("verdict", verdict).selectExpr(
        *lineage_columns,
        *TRADE_LAYOUT.columns,
        "verdict",
        "IF(verdict = 'ok', NULL, record_text) AS record_text",
    )


def unify_broker_trade_files(run: Run) -> None:
    """Load three brokers' trades into one table, overwriting each loaded date's partition.

    Invalid records are quarantined with their raw text.
    """
    deliveries = get_latest_deliveries(
        run.inputs["landed_files"], TRADE_FEEDS, run.period
    )
    dates = run.dates_loaded(deliveries)
    with cached(validate_trades(deliveries)) as trades:
        run_concurrently(
            run.spark,
            lambda: run.warehouse[TRADES].replace_partitions(
                trades.where("verdict = 'ok'"), dates
            ),
            lambda: run.warehouse[QUARANTINED_TRADES].replace_partitions(
                trades.where("verdict != 'ok'"), dates
            ),
        )


def consolidate_pnl(
    statement_closeouts: DataFrame, client_closeouts: DataFrame
) -> DataFrame:
    """Aggregate realised P&L by currency, broker and month. Subtotal rows are labelled `all`."""
    closeouts = union_tagged(
        {
            "hazel": statement_closeouts.select("business_date", "currency", "pnl"),
            "larch": client_closeouts.selectExpr(
                "business_date", "trade_pl_ccy AS currency", "realised_pl AS pnl"
            ),
        },
        "source_name",
    ).dropna()
    # Pre-aggregate so that the subtotals explode the monthly totals rather than every close-out row.
    monthly_totals = closeouts.groupBy(
        "currency",
        "source_name",
        F.date_format("business_date", "yyyyMM").alias("month"),
    ).agg(
        F.count("*").alias("closeouts"),
        F.expr("sum(greatest(pnl, 0)) AS gains"),
        F.expr("sum(least(pnl, 0)) AS losses"),
    )
    return (
        monthly_totals.withColumn(
            "source_name", F.explode(F.array("source_name", F.lit("all")))
        )
        .withColumn("pnl_month", F.explode(F.array("month", F.lit("all"))))
        .groupBy("currency", "source_name", "pnl_month")
        .agg(
            F.sum("closeouts").alias("closeout_count"),
            F.sum("gains").cast(MONEY_TOTAL_TYPE).alias("gains"),
            F.sum("losses").cast(MONEY_TOTAL_TYPE).alias("losses"),
        )
        .withColumn("net_pnl", F.expr("gains + losses").cast(MONEY_TOTAL_TYPE))
    )
