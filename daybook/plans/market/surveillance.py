"""Price anomaly detection: quote spikes and off-market fills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.numbers import MONEY_TYPE
from daybook.operators.ordered import OrderedGroups
from daybook.operators.reshape import union_all
from daybook.operators.reuse import evaluate_once, materialize
from daybook.plans.market.quotes import last_prices

SPIKE_WINDOW = 5
SPIKE_DIVISOR = 5


def detect_quote_spikes(quotes: DataFrame) -> DataFrame:
    """Return last prices that deviate by more than 20% from the median of the ticker's previous five prices."""
    # Scale prices to integer millionths: bigint arrays are much faster to build and sort than decimal arrays.
    with_history = (
        OrderedGroups.of(
            last_prices(quotes), keys=["ticker"], order=["quoted_at", "quote_id"]
        )
        .distinct()
        .apply(
            lambda df: df.withColumn("millionths", F.expr("bigint(price * 1000000)"))
        )
        .preceding("recent", F.col("millionths"), SPIKE_WINDOW)
        .rows
    )
    median = F.when(
        F.size("recent") == SPIKE_WINDOW,
        F.get(F.sort_array("recent"), SPIKE_WINDOW // 2),
    )
    return (
        evaluate_once(with_history, median=median)
        .where(f"abs(millionths - median) > abs(median) DIV {SPIKE_DIVISOR}")
        .selectExpr(
            "quote_id",
            "ticker",
            "quoted_at",
            "price",
            f"CAST(median * 0.000001 AS {MONEY_TYPE}) AS recent_median",
        )
    )


def compare_fills_to_quotes(
    fills: DataFrame,
    security_master: DataFrame,
    quotes: DataFrame,
    tolerance_pct: int = 1,
    max_age_hours: int = 24,
) -> DataFrame:
    """Match each priced fill to the latest quote as of its execution and label it `ok`, `off_market` or `no_quote`.

    The as-of join unions fills and quotes into one timeline per ticker and forward-fills the latest
    quote, so a fill never matches more than one quote.
    """
    executions = (
        fills.where("price IS NOT NULL")
        .selectExpr("fill_id", "security_code", "price", "executed_at AS instant")
        .distinct()
        .join(
            security_master.select("security_code", "ticker"), "security_code", "left"
        )
        .selectExpr("ticker", "instant", "true AS is_fill", "fill_id AS id", "price")
    )
    valid_quotes = last_prices(quotes).where("price > 0").distinct()
    timeline = union_all(
        executions,
        valid_quotes.selectExpr(
            "ticker",
            "quoted_at AS instant",
            "false AS is_fill",
            "quote_id AS id",
            "price",
        ),
    )
    return (
        OrderedGroups.of(
            materialize(timeline), keys=["ticker"], order=["instant", "is_fill", "id"]
        )
        .last_seen(quote=F.expr("IF(is_fill, NULL, struct(price, instant))"))
        .rows.where("is_fill")
        .withColumn(
            "quote",
            F.expr(
                f"IF(quote.instant >= instant - INTERVAL {max_age_hours} HOURS, quote, NULL)"
            ),
        )
        .selectExpr(
            "id AS fill_id",
            "price",
            "quote.price AS market_price",
            "quote.instant AS quoted_at",
            f"""CASE WHEN quote IS NULL THEN 'no_quote'
                     WHEN abs(price - quote.price) * 100 > quote.price * {tolerance_pct} THEN 'off_market'
                     ELSE 'ok' END AS status""",
        )
    )
