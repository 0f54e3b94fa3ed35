"""Reconcile the brokers' daily position snapshots against the book and against the brokers' own trades.

Rows are pre-aggregated per account, security and snapshot, so no window partition has more rows than
there are snapshot dates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.calendars import Calendar
from daybook.operators.reshape import union_all
from daybook.plans.lines import POSITION_KEY, select_signed_lots
from daybook.plans.market.securities import listed_contracts


def reconcile_open_positions(fills: DataFrame, positions: DataFrame) -> DataFrame:
    """Compare cumulative book positions with broker positions on each snapshot date where either is open."""
    snapshot_calendar = Calendar.of(positions, "business_date")
    return _align_open_positions(fills, positions, snapshot_calendar).selectExpr(
        "business_date",
        *POSITION_KEY,
        "book_lots",
        "broker_lots",
        "difference",
        """CASE WHEN difference = 0 THEN 'matched'
                WHEN broker_lots = 0 THEN 'book_only'
                WHEN book_lots = 0 THEN 'broker_only'
                ELSE 'break' END AS status""",
    )


def find_break_episodes(fills: DataFrame, positions: DataFrame) -> DataFrame:
    """Group position breaks on consecutive snapshots into episodes, and flag those that are still open."""
    snapshot_calendar = Calendar.of(positions, "business_date")
    break_number = F.row_number().over(
        Window.partitionBy(*POSITION_KEY).orderBy("slot")
    )
    return (
        _align_open_positions(fills, positions, snapshot_calendar)
        .where("difference != 0")
        .withColumn("episode", F.col("slot") - break_number)
        .groupBy(*POSITION_KEY, "episode")
        .agg(
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
            F.count("*").alias("snapshot_days"),
            F.max(F.abs("difference")).alias("peak_lots"),
            F.max_by("difference", "slot").alias("last_difference"),
            (F.max("slot") == len(snapshot_calendar) - 1).alias("is_open"),
        )
        .drop("episode")
    )


def find_roll_forward_breaks(positions: DataFrame, trades: DataFrame) -> DataFrame:
    """Return positions where the previous snapshot plus subsequent trades does not equal the current snapshot."""
    snapshot_calendar = Calendar.of(positions, "business_date")
    slot = snapshot_calendar.slot("business_date")
    # Each position is the closing balance of its own snapshot and the opening balance of the next.
    balances = (
        select_signed_lots(positions, "position_id", "business_date", "lots")
        .withColumn("own_slot", slot)
        .selectExpr(
            *POSITION_KEY,
            "stack(2, own_slot, 0L, lots, own_slot + 1, lots, 0L) AS (slot, opening_lots, closing_lots)",
        )
    )
    traded_lots = select_signed_lots(
        trades, "trade_id", "business_date", "traded_lots"
    ).withColumn("slot", slot)
    lot_columns = ("opening_lots", "traded_lots", "closing_lots")
    return (
        union_all(balances, traded_lots)
        .where(F.col("slot").between(1, len(snapshot_calendar) - 1))
        .groupBy(snapshot_calendar.day("slot").alias("business_date"), *POSITION_KEY)
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in lot_columns))
        .withColumn(
            "unexplained_lots", F.expr("closing_lots - opening_lots - traded_lots")
        )
        .where("unexplained_lots != 0")
    )


def reconcile_settlement_prices(
    prices: DataFrame, security_master: DataFrame, positions: DataFrame
) -> DataFrame:
    """Compare book and broker settlement prices. Multiple distinct prices on one side for a day are a `conflict`."""
    snapshot_calendar = Calendar.of(positions, "business_date")
    book_prices = (
        prices.where(F.isnotnull("rate") & snapshot_calendar.contains("price_date"))
        .join(listed_contracts(security_master), "security_code", "left_semi")
        .selectExpr("price_date AS business_date", "security_code", "rate AS book")
    )
    broker_prices = positions.selectExpr(
        "business_date", "security_code", "settlement_price AS broker"
    )
    return (
        union_all(
            book_prices,
            broker_prices.where("security_code IS NOT NULL AND broker IS NOT NULL"),
        )
        .groupBy("business_date", "security_code")
        .agg(
            F.min("book").alias("book_low"),
            F.max("book").alias("book_high"),
            F.min("broker").alias("broker_low"),
            F.max("broker").alias("broker_high"),
        )
        .selectExpr(
            "*",
            """CASE WHEN broker_low IS NULL THEN 'book_only'
                    WHEN book_low IS NULL THEN 'broker_only'
                    WHEN book_low != book_high OR broker_low != broker_high THEN 'conflict'
                    WHEN book_low != broker_low THEN 'break'
                    ELSE 'matched' END AS status""",
        )
    )


def _align_open_positions(
    fills: DataFrame, positions: DataFrame, snapshot_calendar: Calendar
) -> DataFrame:
    cumulative_window = Window.partitionBy(*POSITION_KEY).orderBy("slot")
    changes = (
        union_all(
            select_signed_lots(fills, "fill_id", "trade_date", "traded"),
            select_signed_lots(positions, "position_id", "business_date", "reported"),
        )
        .withColumn("slot", snapshot_calendar.slot("business_date"))
        .where("slot IS NOT NULL")
        .groupBy(*POSITION_KEY, "slot")
        .agg(
            F.expr("coalesce(sum(traded), 0) AS traded"),
            F.expr("coalesce(sum(reported), 0) AS reported"),
        )
        .withColumn("book_lots", F.sum("traded").over(cumulative_window))
    )
    return (
        snapshot_calendar.hold(changes, POSITION_KEY)
        .withColumn("broker_lots", F.expr("IF(slot = source_slot, reported, 0)"))
        .where("book_lots != 0 OR broker_lots != 0")
        .withColumns(
            {
                "business_date": snapshot_calendar.day("slot"),
                "difference": F.expr("book_lots - broker_lots"),
            }
        )
    )
