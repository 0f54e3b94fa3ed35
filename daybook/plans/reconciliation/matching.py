"""Match fills to broker lines one-to-one, then match the remaining rows in groups."""

from collections.abc import Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import shift_business_days
from daybook.functions.numbers import MONEY_TYPE
from daybook.operators.joins import reshuffle_for_skew_join
from daybook.operators.pairing import pair_by_rank
from daybook.operators.reshape import union_all
from daybook.operators.reuse import materialize
from daybook.plans.lines import POSITION_KEY, filter_valid_lines

MATCH_KEY = ("business_date", *POSITION_KEY, "side", "lots", "price")
_POSITION_SIDE_KEY = (*POSITION_KEY, "side")


def match_one_to_one(fills: DataFrame, trades: DataFrame) -> DataFrame:
    """Return each valid fill and broker line once, as a `matched` pair, `book_only` or `broker_only`.

    Within each `MATCH_KEY`, the n-th fill is paired with the n-th line, ordered by id. Null prices never match.
    """
    combined = union_all(
        filter_valid_lines(
            fills,
            "trade_date AS business_date",
            "price",
            "true AS is_fill",
            "fill_id AS id",
        ),
        filter_valid_lines(
            trades, "business_date", "price", "false AS is_fill", "trade_id AS id"
        ),
    ).withColumn("is_unpriced_fill", F.expr("is_fill AND price IS NULL"))
    return pair_by_rank(
        combined, [*MATCH_KEY, "is_unpriced_fill"], "is_fill", "id"
    ).selectExpr(
        "left AS fill_id",
        "right AS trade_id",
        *MATCH_KEY,
        "CASE WHEN right IS NULL THEN 'book_only' WHEN left IS NULL THEN 'broker_only' ELSE 'matched' END AS status",
    )


def match_in_groups(
    fills: DataFrame, trades: DataFrame, tolerance: Decimal = Decimal("0.000001")
) -> DataFrame:
    """Return the fills and lines with no one-to-one match, labelled with their group match `rule` or `unmatched`.

    A group matches when both sides have the same total lots, their mean prices are within `tolerance`, and
    the lines are booked on the trade date or the next weekday. Its rows share a `group_id`, the minimum fill id.
    The rule is `split` if all prices are equal and `averaged` otherwise, suffixed with `_late` if any line was booked
    a day late. It is just `late` if all lines were late and all prices are equal.

    Arbitrary subsets could balance by chance, so only whole groups are tried, in descending order of confidence:
    a fill or an order with the lines that reference it; an order with a single line matching its total lots and
    mean price; and finally a day's remaining rows, first per price and then across all prices.
    """
    unpaired = materialize(
        match_one_to_one(fills, trades).where("status != 'matched'").drop("status")
    )
    fill_references = trades.selectExpr(
        "trade_id", "fill_id AS cited_fill_id"
    ).distinct()
    orders = fills.selectExpr("fill_id AS cited_fill_id", "order_id").distinct()
    items = union_all(
        unpaired.where("fill_id IS NOT NULL").withColumn(
            "cited_fill_id", F.col("fill_id")
        ),
        unpaired.join(fill_references, "trade_id"),
    ).join(reshuffle_for_skew_join(orders), "cited_fill_id", "left")
    match_groups = partial(_match_balanced_groups, tolerance=tolerance)
    matchers = (
        partial(match_groups, same=["cited_fill_id"], days_late=None),
        partial(match_groups, same=["order_id"], days_late=None),
        *(partial(_match_averaged_orders, days_late=days) for days in (0, 1)),
        *(
            partial(match_groups, same=columns, days_late=days)
            for columns in (["price"], [])
            for days in (0, 1)
        ),
    )
    matched_dfs, items = [], materialize(items)
    for matcher in matchers:
        result = materialize(matcher(items).select(*items.columns, "rule", "group_id"))
        matched_dfs.append(result.where("group_id IS NOT NULL"))
        items = result.where("group_id IS NULL").select(*items.columns)
    unmatched = items.withColumn("rule", F.lit("unmatched"))
    return union_all(*matched_dfs, unmatched).select(
        "fill_id", "trade_id", *MATCH_KEY, "rule", "group_id"
    )


def _effective_trade_date(days_late: int) -> Column:
    return F.nvl2(
        "fill_id", "business_date", shift_business_days("business_date", -days_late)
    )


def _match_balanced_groups(
    items: DataFrame, same: Sequence[str], days_late: int | None, tolerance: Decimal
) -> DataFrame:
    """Add `rule` and `group_id` to balanced groups of items that share the `same` columns.

    If `days_late` is None, lines booked on either the trade date or the next weekday can match.
    """
    group_key = [
        *_POSITION_SIDE_KEY,
        *same,
        "is_priced",
        *([] if days_late is None else ["traded_on"]),
    ]
    keyed = items.withColumns(
        {
            "traded_on": _effective_trade_date(days_late or 0),
            "is_priced": F.isnotnull("price"),
        }
    )
    fill_date, line_date = (
        F.expr(f"nvl2({id_column}, business_date, NULL)")
        for id_column in ("fill_id", "trade_id")
    )
    trade_date = F.min(fill_date)
    is_timely = (F.min(line_date) >= F.max(fill_date)) & (
        F.max(line_date) <= shift_business_days(trade_date, 1)
    )
    is_balanced = F.expr(
        f"sum(excess) = 0 AND 2 * abs(sum(excess * price)) <= sum(lots) * {tolerance:f}"
    )
    base_rule = F.expr("IF(min(price) = max(price), 'split', 'averaged')")
    rule = (
        F.when((base_rule == "split") & (F.min(line_date) > trade_date), "late")
        .when(F.max(line_date) > trade_date, F.concat(base_rule, F.lit("_late")))
        .otherwise(base_rule)
    )
    balanced_groups = (
        keyed.withColumn("excess", F.expr("nvl2(fill_id, lots, -lots)"))
        .groupBy(*group_key)
        .agg(
            F.when(is_balanced & is_timely, rule).alias("rule"),
            F.min("fill_id").alias("group_id"),
        )
        .where("rule IS NOT NULL")
    )
    return keyed.join(reshuffle_for_skew_join(balanced_groups), group_key, "left")


def _match_averaged_orders(items: DataFrame, days_late: int) -> DataFrame:
    """Add `rule` and `group_id` where a single line matches an order's daily total lots and rounded mean price.

    Orders and lines with equal terms are paired by rank, so a busy account's other unmatched rows do not block a match.
    """
    order_key = [*_POSITION_SIDE_KEY, "traded_on", "order_id"]
    dated = items.withColumn("traded_on", _effective_trade_date(days_late))
    fills = dated.where("fill_id IS NOT NULL")
    lines = dated.where("fill_id IS NULL")
    mean_price = f"IF(count(price) = count(*), CAST(sum(lots * price) / sum(lots) AS {MONEY_TYPE}), NULL)"
    order_totals = materialize(
        fills.groupBy(*order_key)
        .agg(
            F.min("fill_id").alias("id"),
            F.sum("lots").alias("lots"),
            F.expr(mean_price).alias("price"),
        )
        .dropna()
    )
    candidates = union_all(
        order_totals.withColumn("is_order", F.lit(True)),
        lines.selectExpr("*", "trade_id AS id", "false AS is_order"),
    )
    pairs = pair_by_rank(
        candidates,
        [*_POSITION_SIDE_KEY, "traded_on", "lots", "price"],
        "is_order",
        "id",
    ).dropna()
    rule = "averaged_late" if days_late else "averaged"
    pairs = materialize(
        pairs.selectExpr("left AS group_id", "right AS trade_id", f"'{rule}' AS rule")
    )
    paired_orders = order_totals.selectExpr(*order_key, "id AS group_id").join(
        pairs.drop("trade_id"), "group_id"
    )
    return union_all(
        fills.join(paired_orders, order_key, "left"),
        lines.join(pairs, "trade_id", "left"),
    )
