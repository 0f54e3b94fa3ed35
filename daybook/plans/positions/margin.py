"""Variation margin: the daily cash-settled gain or loss on futures positions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import is_weekday, shift_business_days
from daybook.functions.numbers import MONEY_TOTAL_TYPE
from daybook.operators.calendars import forward_fill_daily, get_latest_date
from daybook.operators.joins import broadcast_if_small
from daybook.plans.lines import POSITION_KEY, SIGNED_LOTS, filter_valid_lines
from daybook.plans.market.prices import carried_prices


def variation_margin(
    fills: DataFrame, prices: DataFrame, security_master: DataFrame
) -> DataFrame:
    """Compute variation margin by weekday, account and currency for futures held overnight or traded that day.

    Overnight lots are marked from the previous settlement price to the current one, and traded lots from
    their trade price to the current settlement price. A position missing a required fill or settlement
    price is counted as unpriced for that day, but its lots still count towards the running position.
    """
    futures = security_master.where("product_code = 'FUT'").select(
        "security_code", "currency", "point_value"
    )
    settlement_date = shift_business_days(F.date_sub("trade_date", 1), 1)
    futures_fills = filter_valid_lines(fills, "fill_id", "trade_date", "price").join(
        broadcast_if_small(futures), "security_code"
    )
    traded_cost_sql = f"IF(count(price) = count(*), sum({SIGNED_LOTS} * price), NULL)"
    end_date = max(
        filter(
            None,
            (
                get_latest_date(prices, "price_date"),
                get_latest_date(futures_fills, settlement_date),
            ),
        ),
        default=None,
    )
    daily_positions = (
        futures_fills.distinct()
        .groupBy(
            *POSITION_KEY, "currency", "point_value", settlement_date.alias("traded_on")
        )
        .agg(
            F.expr(f"sum({SIGNED_LOTS}) AS traded_lots"),
            F.expr(f"{traded_cost_sql} AS traded_cost"),
        )
        .withColumn(
            "held_lots",
            F.sum("traded_lots").over(
                Window.partitionBy(*POSITION_KEY).orderBy("traded_on")
            ),
        )
    )
    previous_rate = F.lag("rate").over(
        Window.partitionBy("security_code").orderBy("price_date")
    )
    settlement_prices = carried_prices(prices).select(
        "security_code",
        F.col("price_date").alias("business_date"),
        "rate",
        previous_rate.alias("previous_rate"),
    )
    pnl_points_sql = "held_lots * rate - IF(overnight_lots = 0, 0, overnight_lots * previous_rate) - IF(traded, traded_cost, 0)"
    return (
        forward_fill_daily(
            daily_positions, POSITION_KEY, "traded_on", "business_date", end_date
        )
        .withColumn("traded", F.expr("business_date = traded_on"))
        .withColumn("overnight_lots", F.expr("held_lots - IF(traded, traded_lots, 0)"))
        .where(is_weekday("business_date") & F.expr("traded OR overnight_lots != 0"))
        .join(settlement_prices, ["security_code", "business_date"], "left")
        .withColumn("gain", F.expr(f"({pnl_points_sql}) * point_value"))
        .groupBy("business_date", "account_number", "currency")
        .agg(
            F.count("*").alias("position_count"),
            F.count_if(F.isnull("gain")).alias("unpriced_count"),
            F.sum("gain").cast(MONEY_TOTAL_TYPE).alias("variation_margin"),
        )
    )
