"""Book positions computed from fills. Fills are not processed in a loop, so skewed accounts can be split across tasks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.numbers import MONEY_TOTAL_TYPE
from daybook.operators.ordered import BLOCK_COLUMN, OrderedGroups
from daybook.plans.lines import POSITION_KEY, SIGNED_LOTS, filter_valid_lines

EXECUTION_ORDER = ("executed_at", "fill_id")

_POSITION_EFFECT_SQL = f"""CASE WHEN position_lots = {SIGNED_LOTS} THEN 'open'
                   WHEN position_lots = 0 THEN 'close'
                   WHEN (position_lots > 0) != (side = 'B') THEN 'reduce'
                   WHEN abs(position_lots) < lots THEN 'flip'
                   ELSE 'increase' END AS effect"""


def running_positions(fills: DataFrame) -> DataFrame:
    """Return the position after each fill and whether the fill opened, increased, reduced, closed or flipped it."""
    return (
        OrderedGroups.of(
            filter_valid_lines(fills, *EXECUTION_ORDER), POSITION_KEY, EXECUTION_ORDER
        )
        .distinct()
        .running_sum(position_lots=F.expr(SIGNED_LOTS))
        .rows.selectExpr(
            "fill_id", *POSITION_KEY, "position_lots", _POSITION_EFFECT_SQL
        )
    )


def compute_fifo_closeouts(fills: DataFrame, security_master: DataFrame) -> DataFrame:
    """Match buys to sells in FIFO order and return the matched lots and realised P&L for each pair.

    Cumulative lot counts per side map each fill to an interval, and a close-out is the overlap of a buy
    interval and a sell interval. Every overlap starts at the start of a fill, so one pass ordered by interval
    start, forward-filling the current buy and sell, finds them all without exploding lots or joining buys to sells.
    """
    priced_fills = filter_valid_lines(
        fills.where("price IS NOT NULL"), *EXECUTION_ORDER, "trade_date", "price"
    )
    fill_struct_sql = "struct(fill_id, trade_date, price, first_lot + lots AS end_lot)"
    overlaps = (
        OrderedGroups.of(priced_fills, POSITION_KEY, EXECUTION_ORDER)
        .distinct()
        .running_sum(
            bought=F.expr("IF(side = 'B', lots, 0)"),
            sold=F.expr("IF(side = 'S', lots, 0)"),
        )
        .apply(
            lambda df: df.withColumn(
                "first_lot", F.expr("IF(side = 'B', bought, sold) - lots")
            )
        )
        .reorder("first_lot", "side")
        .last_seen(
            buy=F.expr(f"IF(side = 'B', {fill_struct_sql}, NULL)"),
            sell=F.expr(f"IF(side = 'S', {fill_struct_sql}, NULL)"),
        )
        .rows.where("buy.end_lot > first_lot AND sell.end_lot > first_lot")
        .withColumn("lots", F.expr("least(buy.end_lot, sell.end_lot) - first_lot"))
    )
    return overlaps.join(
        security_master.select("security_code", "point_value"), "security_code", "left"
    ).selectExpr(
        "buy.fill_id AS buy_fill_id",
        "sell.fill_id AS sell_fill_id",
        *POSITION_KEY,
        "greatest(buy.trade_date, sell.trade_date) AS close_date",
        "lots",
        "buy.price AS long_price",
        "sell.price AS short_price",
        f"CAST((sell.price - buy.price) * lots * point_value AS {MONEY_TOTAL_TYPE}) AS realised_pl",
    )


def compute_average_cost_positions(fills: DataFrame) -> DataFrame:
    """Return each position's end-of-day size and average entry price for every day it traded.

    Each fill applies the affine update `kept * cost + added` to the average cost. `kept` is 0 for an opening
    or flipping fill, 1 for a reducing fill, and the existing lots' share of the new position for an increasing
    fill. Affine updates compose, so they are combined per block, then per day, and only the daily updates are
    applied sequentially.
    """
    sort_columns = ("trade_date", *EXECUTION_ORDER)
    cost_updates = (
        OrderedGroups.of(
            filter_valid_lines(
                fills.where("price IS NOT NULL"), *sort_columns, "price"
            ),
            POSITION_KEY,
            sort_columns,
        )
        .distinct()
        .running_sum(position_lots=F.expr(SIGNED_LOTS))
        .blocked_rows.selectExpr("*", _POSITION_EFFECT_SQL)
        .selectExpr(
            "*",
            """CASE effect WHEN 'increase' THEN (abs(position_lots) - lots) / abs(position_lots)
                           WHEN 'reduce' THEN 1 ELSE 0 END AS kept""",
            """CASE effect WHEN 'increase' THEN double(price) * lots / abs(position_lots)
                           WHEN 'reduce' THEN 0 ELSE double(price) END AS added""",
        )
    )
    daily_key = (*POSITION_KEY, "trade_date")
    daily_updates = _compose_cost_updates(
        _compose_cost_updates(
            cost_updates, (*daily_key, BLOCK_COLUMN), EXECUTION_ORDER
        ),
        daily_key,
        (BLOCK_COLUMN,),
    )
    running_costs_sql = """aggregate(days, array(0D), (costs, day) ->
        array_append(costs, day.kept * element_at(costs, -1) + day.added))"""
    return (
        daily_updates.groupBy(*POSITION_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(trade_date, position_lots, kept, added))) AS days"
            )
        )
        .selectExpr(
            *POSITION_KEY,
            f"inline(arrays_zip(days, slice({running_costs_sql}, 2, size(days)))) AS (day, cost)",
        )
        .withColumn("average_cost", F.expr("IF(day.position_lots = 0, NULL, cost)"))
        .select(*POSITION_KEY, "day.trade_date", "day.position_lots", "average_cost")
    )


def _compose_cost_updates(
    updates: DataFrame, keys: tuple[str, ...], sort_columns: tuple[str, ...]
) -> DataFrame:
    """Compose each key's ordered cost updates into one equivalent update. Products are computed as sums of logarithms."""
    later_rows_window = (
        Window.partitionBy(*keys)
        .orderBy(*map(F.desc, sort_columns))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        updates.withColumn("log_kept", F.expr("IF(kept = 0, double('-inf'), ln(kept))"))
        .withColumn("log_kept_later", F.sum("log_kept").over(later_rows_window))
        .groupBy(*keys)
        .agg(
            F.expr("exp(sum(log_kept)) AS kept"),
            F.expr("sum(added * exp(coalesce(log_kept_later, 0))) AS added"),
            F.expr(
                "max(IF(log_kept_later IS NULL, position_lots, NULL)) AS position_lots"
            ),
        )
    )
