"""Attribute reconciliation breaks to clearing brokers so that staff know which broker to contact.

A break is attributed to every broker that reported data for it, along with that broker's value. If no broker
reported any, the broker is resolved from the route of the latest fill.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.joins import broadcast_if_small, reshuffle_for_skew_join
from daybook.operators.reshape import union_all, union_tagged
from daybook.operators.reuse import materialize
from daybook.plans.lines import (
    POSITION_KEY,
    SIGNED_LOTS,
    materialize_deduplicated_lines,
    filter_valid_lines,
    deduplicate_valid_lines,
)
from daybook.plans.market.securities import listed_contracts
from daybook.plans.reconciliation.daily import (
    OPEN_POSITION_CHECK,
    SETTLEMENT_PRICE_CHECK,
    TRADE_PRICE_CHECK,
    Books,
)
from daybook.plans.reconciliation.trades import reconcile_lots
from daybook.plans.routes.discovery import ROUTE_KEY
from daybook.plans.runs import Run
from daybook.session import run_concurrently
from daybook.sinks.warehouse import TableSpec

BREAKS = TableSpec(
    "breaks_by_broker",
    """check_name string, business_date date, broker_code string, account_number string, security_code bigint,
    side string, status string, book_value double, broker_value double""",
)
_DAILY_POSITION_KEY = ["business_date", *POSITION_KEY]
_FILL_ROUTE_COLUMNS = [name for name in ROUTE_KEY if name not in POSITION_KEY]


def breaks_by_broker(run: Run) -> None:
    """Write the run's lot, trade price, position and settlement price breaks, attributed to brokers."""
    breaks = find_broker_breaks(
        Books.of(run), run.inputs["known_routes"], run.inputs["broker_map"]
    )
    run.warehouse[BREAKS].replace_period(breaks, run.period)


def find_broker_breaks(
    books: Books, known_routes: DataFrame, broker_map: DataFrame
) -> DataFrame:
    """Return the breaks from all four checks, with the columns of the `BREAKS` table."""
    spark = known_routes.sparkSession
    fills, trades, positions = run_concurrently(
        spark,
        lambda: materialize_deduplicated_lines(books.fills, "fill_id", "trade_date"),
        lambda: materialize_deduplicated_lines(
            books.trades, "trade_id", "business_date"
        ),
        lambda: materialize_deduplicated_lines(
            books.positions, "position_id", "business_date"
        ),
    )
    # Only the position check needs fills from before the run period, so they are not materialized for reuse.
    is_full_history = books.fills.sameSemantics(books.fills_so_far)
    fills_to_date = fills if is_full_history else books.fills_so_far
    materialized_books = books._replace(
        fills=fills, fills_so_far=fills_to_date, trades=trades, positions=positions
    )
    lot_breaks, price_breaks, position_breaks = run_concurrently(
        spark,
        lambda: _find_lot_breaks(materialized_books),
        lambda: _find_trade_price_breaks(materialized_books),
        lambda: _find_position_breaks(materialized_books),
    )
    account_breaks = union_tagged(
        {
            "lots": lot_breaks,
            TRADE_PRICE_CHECK.name: price_breaks,
            OPEN_POSITION_CHECK.name: position_breaks,
        },
        "check_name",
    )
    settlement_breaks = _find_settlement_price_breaks(books).withColumn(
        "check_name", F.lit(SETTLEMENT_PRICE_CHECK.name)
    )
    unattributed_breaks = account_breaks.where("broker_code IS NULL")
    is_position_break = F.col("check_name") == OPEN_POSITION_CHECK.name
    if is_full_history:
        breaks_with_fill = _with_last_fill(unattributed_breaks, books.fills)
    else:
        breaks_with_fill = union_all(
            _with_last_fill(unattributed_breaks.where(~is_position_break), books.fills),
            _with_last_fill(
                unattributed_breaks.where(is_position_break), books.fills_so_far
            ),
        )
    routed_breaks = _with_routed_broker(
        breaks_with_fill, known_routes, broker_map
    ).drop("last_fill")
    return union_all(
        account_breaks.where("broker_code IS NOT NULL"),
        routed_breaks,
        settlement_breaks,
    )


def _find_lot_breaks(books: Books) -> DataFrame:
    broker_values = _aggregate_by_broker(
        books.trades, "trade_id", _DAILY_POSITION_KEY, f"sum({SIGNED_LOTS})"
    )
    breaks = _select_breaks(
        reconcile_lots(books.fills, books.trades), _DAILY_POSITION_KEY, "client_lots"
    )
    return _attribute_to_brokers(breaks, broker_values, _DAILY_POSITION_KEY)


def _find_trade_price_breaks(books: Books) -> DataFrame:
    join_keys = [*_DAILY_POSITION_KEY, "side"]
    has_price = "price IS NOT NULL"
    weighted_avg_price_sql = "double(sum(lots * price)) / sum(lots)"
    broker_values = _aggregate_by_broker(
        books.trades.where(has_price),
        "trade_id",
        join_keys,
        weighted_avg_price_sql,
        "price",
    )
    breaks = _select_breaks(TRADE_PRICE_CHECK.reconcile(books), join_keys, "book_price")
    return _attribute_to_brokers(breaks, broker_values, join_keys)


def _find_position_breaks(books: Books) -> DataFrame:
    broker_values = _aggregate_by_broker(
        books.positions, "position_id", _DAILY_POSITION_KEY, f"sum({SIGNED_LOTS})"
    )
    breaks = _select_breaks(
        OPEN_POSITION_CHECK.reconcile(books), _DAILY_POSITION_KEY, "book_lots"
    )
    return _attribute_to_brokers(breaks, broker_values, _DAILY_POSITION_KEY)


def _find_settlement_price_breaks(books: Books) -> DataFrame:
    """Return settlement price breaks, attributed only to brokers that reported a price not found in the book."""
    join_keys = ["business_date", "security_code"]
    book_prices = books.prices.join(
        listed_contracts(books.master), "security_code", "left_semi"
    ).selectExpr(
        "price_date AS business_date",
        "security_code",
        "rate AS settlement_price",
        "true AS is_booked",
    )
    broker_prices = (
        books.positions.select(*join_keys, "broker_code", "settlement_price")
        .dropna()
        .distinct()
    )
    breaks = _select_breaks(
        SETTLEMENT_PRICE_CHECK.reconcile(books), join_keys, "book_high"
    ).where("status != 'book_only'")
    return (
        broker_prices.join(reshuffle_for_skew_join(breaks), join_keys)
        .join(
            reshuffle_for_skew_join(book_prices.distinct()),
            [*join_keys, "settlement_price"],
            "left",
        )
        .groupBy(*breaks.columns, "broker_code")
        .agg(
            F.expr("double(max(settlement_price)) AS broker_value"),
            F.expr("any(is_booked IS NULL) AS differs"),
        )
        .where("differs")
        .drop("differs")
    )


def _select_breaks(
    reconciled: DataFrame, keys: Sequence[str], book_value_column: str
) -> DataFrame:
    return reconciled.where("status != 'matched'").selectExpr(
        *keys, "status", f"double({book_value_column}) AS book_value"
    )


def _aggregate_by_broker(
    df: DataFrame,
    id_column: str,
    keys: Sequence[str],
    agg_sql: str,
    *extra_columns: str,
) -> DataFrame:
    deduplicated = deduplicate_valid_lines(
        df, id_column, "business_date", "broker_code", *extra_columns
    )
    return deduplicated.groupBy(*keys, "broker_code").agg(
        F.expr(f"double({agg_sql}) AS broker_value")
    )


def _attribute_to_brokers(
    breaks: DataFrame, broker_values: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return one row per break and reporting broker, or a single row with a null broker if none reported."""
    return materialize(breaks.join(broker_values, join_keys, "left"))


def _with_last_fill(breaks: DataFrame, fills: DataFrame) -> DataFrame:
    """Add `last_fill`, the position's latest fill as of the break date.

    Side-specific breaks use the latest priced fill on that side.
    """
    fill_struct_sql = f"struct(fill_id, {', '.join(_FILL_ROUTE_COLUMNS)}) AS fill"
    last_fills = (
        filter_valid_lines(
            fills,
            "trade_date AS business_date",
            "IF(price IS NULL, NULL, side) AS priced_side",
            fill_struct_sql,
        )
        .groupBy(*_DAILY_POSITION_KEY, "priced_side")
        .agg(F.max("fill").alias("fill"))
    )
    # Window partitions stay small: each position has at most four breaks and three last fills per date.
    as_of_window = Window.partitionBy(*POSITION_KEY).orderBy("business_date")

    def get_latest_fill(condition: str) -> Column:
        return F.max(F.when(F.expr(condition), F.struct("business_date", "fill"))).over(
            as_of_window
        )["fill"]

    last_fill = (
        F.when(F.col("side") == "B", get_latest_fill("priced_side = 'B'"))
        .when(F.col("side") == "S", get_latest_fill("priced_side = 'S'"))
        .otherwise(get_latest_fill("fill IS NOT NULL"))
    )
    breaks_and_fills = union_all(breaks, last_fills).repartition(*POSITION_KEY)
    return breaks_and_fills.select(*breaks.columns, last_fill.alias("last_fill")).where(
        "status IS NOT NULL"
    )


def _with_routed_broker(
    breaks: DataFrame, known_routes: DataFrame, broker_map: DataFrame
) -> DataFrame:
    """Resolve `broker_code` from the last fill's full route key, falling back to its route name, then its omnibus name.

    If a lookup matches several broker codes, the minimum is used.
    """
    codes_by_route = known_routes.groupBy(*ROUTE_KEY).agg(
        F.min("broker_code").alias("stored_code")
    )
    codes_by_name = broadcast_if_small(
        broker_map.groupBy("broker_name").agg(F.min("broker_code"))
    )
    return (
        breaks.withColumns(
            {name: F.col("last_fill")[name] for name in _FILL_ROUTE_COLUMNS}
        )
        .join(reshuffle_for_skew_join(codes_by_route), list(ROUTE_KEY), "left")
        .join(codes_by_name.toDF("route_name", "route_code"), "route_name", "left")
        .join(
            codes_by_name.toDF("omnibus_name", "omnibus_code"), "omnibus_name", "left"
        )
        .withColumn(
            "broker_code", F.coalesce("stored_code", "route_code", "omnibus_code")
        )
        .select(*breaks.columns)
    )
