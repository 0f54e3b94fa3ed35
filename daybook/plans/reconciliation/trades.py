"""Reconcile daily trading totals in the book against the brokers' trade lines.

Both sides are unioned and summed in a single aggregation, which replaces a full outer join and
partially aggregates a high-volume account's rows before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import month_start
from daybook.operators.pairing import pair_by_rank
from daybook.operators.reshape import union_all
from daybook.operators.reuse import materialize
from daybook.plans.lines import (
    POSITION_KEY,
    select_signed_lots,
    deduplicate_valid_lines,
)
from daybook.plans.runs import Run
from daybook.sinks.warehouse import TableSpec

RECONCILIATION = TableSpec(
    "trade_reconciliation",
    """business_date date, account_number string, security_code bigint, client_lots bigint,
    broker_lots bigint, difference bigint, status string""",
)


def reconcile_lots(fills: DataFrame, trades: DataFrame) -> DataFrame:
    """Classify net lots per date, account and security as `matched`, `break`, `client_only` or `broker_only`."""
    return (
        union_all(
            select_signed_lots(fills, "fill_id", "trade_date", "client_lots"),
            select_signed_lots(trades, "trade_id", "business_date", "broker_lots"),
        )
        .groupBy("business_date", *POSITION_KEY)
        .agg(
            F.sum("client_lots").alias("client_lots"),
            F.sum("broker_lots").alias("broker_lots"),
        )
        .selectExpr(
            "*", "coalesce(client_lots, 0) - coalesce(broker_lots, 0) AS difference"
        )
        .selectExpr(
            "*",
            """CASE WHEN broker_lots IS NULL THEN 'client_only'
                    WHEN client_lots IS NULL THEN 'broker_only'
                    WHEN difference = 0 THEN 'matched'
                    ELSE 'break' END AS status""",
        )
    )


def reconciliation_report(run: Run) -> None:
    """Store the reconciliation for the run's dates and publish one workbook per date."""
    fills = run.inputs["fills"].where(run.period.covers("trade_date"))
    trades = run.inputs["broker_trades"].where(run.period.covers("business_date"))
    table = run.warehouse[RECONCILIATION]
    dates = run.dates_loaded(
        trades.select("business_date").union(fills.select("trade_date"))
    )
    table.replace_partitions(table.clustered(reconcile_lots(fills, trades)), dates)
    stored = table.read_period(run.period)
    run.publish_workbooks(
        "reconciliation",
        stored,
        "business_date",
        sheet="Reco",
        order=POSITION_KEY,
        nil_report=True,
    )


def reconcile_prices(fills: DataFrame, trades: DataFrame) -> DataFrame:
    """Compare lot-weighted mean prices per date, account, security and side. A difference above 1e-6 is a `break`."""

    def select_values(
        df: DataFrame, id_column: str, date_column: str, party: str
    ) -> DataFrame:
        deduplicated = deduplicate_valid_lines(
            df.where("price IS NOT NULL"),
            id_column,
            f"{date_column} AS business_date",
            "price",
        )
        value_micros = (
            f"bigint(price * 1000000) * CAST(lots AS decimal(19, 0)) AS {party}_value"
        )
        return deduplicated.selectExpr(
            "business_date",
            *POSITION_KEY,
            "side",
            f"lots AS {party}_lots",
            value_micros,
        )

    totals = (
        union_all(
            select_values(fills, "fill_id", "trade_date", "book"),
            select_values(trades, "trade_id", "business_date", "broker"),
        )
        .groupBy("business_date", *POSITION_KEY, "side")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("book_lots", "book_value", "broker_lots", "broker_value")
            )
        )
    )
    # Compare the means exactly by cross-multiplying. Subtracting the integer part of the book's mean
    # from both first preserves their difference and keeps the products within 38 digits of precision.
    offset = "CAST(book_value DIV book_lots AS decimal(19, 0))"
    scaled_diff = f"(book_value - {offset} * book_lots) * broker_lots - (broker_value - {offset} * broker_lots) * book_lots"
    return totals.selectExpr(
        "business_date",
        *POSITION_KEY,
        "side",
        "double(book_value) / (book_lots * 1e6) AS book_price",
        "double(broker_value) / (broker_lots * 1e6) AS broker_price",
        f"""CASE WHEN broker_lots IS NULL THEN 'book_only'
                 WHEN book_lots IS NULL THEN 'broker_only'
                 WHEN abs({offset} - broker_value DIV broker_lots) > 2 THEN 'break'
                 WHEN abs({scaled_diff}) > CAST(book_lots AS decimal(19, 0)) * broker_lots THEN 'break'
                 ELSE 'matched' END AS status""",
    )


def find_offsetting_breaks(fills: DataFrame, trades: DataFrame) -> DataFrame:
    """Find pairs of accounts with equal and opposite differences, which suggest a trade booked to the wrong account.

    Surplus and deficit accounts with the same absolute difference are paired by rank, so none is paired twice.
    """
    breaks = reconcile_lots(fills, trades).where("difference != 0")
    break_sizes = breaks.selectExpr(
        "business_date",
        *POSITION_KEY,
        "abs(difference) AS lots",
        "difference > 0 AS is_over",
    )
    pairs = pair_by_rank(
        materialize(break_sizes),
        ["business_date", "security_code", "lots"],
        "is_over",
        "account_number",
    )
    return pairs.dropna().selectExpr(
        "business_date",
        "security_code",
        "left AS surplus_account",
        "right AS deficit_account",
        "lots",
    )


def build_broker_scorecard(fills: DataFrame, trades: DataFrame) -> DataFrame:
    """Count lines per broker and month that reference no known fill or differ from it in date, account or price."""
    fill_details = fills.selectExpr(
        "fill_id", "trade_date", "account_number AS fill_account", "price AS fill_price"
    )
    lines = trades.select(
        "trade_id", "broker_code", "business_date", "account_number", "price", "fill_id"
    ).distinct()
    # Lines without a fill id bypass the join to avoid skew on the null join key.
    flagged_lines = union_all(
        lines.where("fill_id IS NOT NULL").join(
            fill_details.distinct(), "fill_id", "left"
        ),
        lines.where("fill_id IS NULL"),
    ).withColumns(
        {
            "is_orphan": F.isnull("trade_date"),
            "wrong_date": F.expr("business_date IS DISTINCT FROM trade_date"),
            "wrong_account": F.expr("account_number IS DISTINCT FROM fill_account"),
            "wrong_price": F.expr("price IS DISTINCT FROM fill_price"),
        }
    )
    error_flags = ("wrong_date", "wrong_account", "wrong_price")
    return flagged_lines.groupBy(
        "broker_code", month_start("business_date").alias("month_start")
    ).agg(
        F.count("*").alias("line_count"),
        F.count_if("is_orphan").alias("orphan_count"),
        *(
            F.expr(f"count_if({flag} AND NOT is_orphan) AS {flag}_count")
            for flag in error_flags
        ),
        F.expr(
            f"count_if(NOT (is_orphan OR {' OR '.join(error_flags)})) / count(*) AS clean_share"
        ),
    )
