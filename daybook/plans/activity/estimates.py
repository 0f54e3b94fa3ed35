"""Approximate dashboard metrics, computed from mergeable sketches instead of exact counts and sorts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.reuse import materialize
from daybook.periods import Period
from daybook.plans.lines import POSITION_KEY
from daybook.plans.runs import Run
from daybook.sinks.warehouse import TableSpec

ACCOUNT_SKETCHES = TableSpec(
    "account_sketches",
    "exchange_number string, trade_date date, sketch binary",
    partition="trade_date",
)
# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14


def build_account_sketches(fills: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the accounts that traded, per exchange and trade date."""
    # Hash first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("account_number"), _HLL_PRECISION)
    valid_fills = fills.where(
        "account_number IS NOT NULL AND exchange_number IS NOT NULL"
    )
    return valid_fills.groupBy("exchange_number", "trade_date").agg(
        sketch.alias("sketch")
    )


def store_account_sketches(run: Run) -> None:
    """Overwrite the sketch partitions for the run's dates, so any period can be estimated without rereading fills."""
    fills = run.inputs["fills"].where(run.period.covers("trade_date"))
    run.warehouse[ACCOUNT_SKETCHES].replace_partitions(
        build_account_sketches(fills), run.dates_loaded(fills, "trade_date")
    )


def estimate_active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate the daily and month-to-date number of distinct accounts per exchange."""
    month_to_date = Window.partitionBy(
        "exchange_number", F.trunc("trade_date", "month")
    ).orderBy("trade_date")
    return sketches.select(
        "exchange_number",
        "trade_date",
        F.hll_sketch_estimate("sketch").alias("day_accounts"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(month_to_date)).alias(
            "month_accounts"
        ),
    )


def estimate_active_accounts_in_period(
    sketches: DataFrame, period: Period
) -> DataFrame:
    """Estimate the number of distinct accounts per exchange over `period`."""
    account_count = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("accounts")
    return (
        sketches.where(period.covers("trade_date"))
        .groupBy("exchange_number")
        .agg(account_count)
    )


def estimate_fill_delay_quantiles(fills: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 latency from execution to receipt, in seconds, per route."""
    delay_expr = "(unix_micros(received_at) - unix_micros(executed_at)) / 1e6 AS delay"
    return (
        fills.where("route_name IS NOT NULL")
        .selectExpr("fill_id", "route_name", delay_expr)
        .distinct()
        .groupBy("route_name")
        .agg(
            F.count("*").alias("fill_count"),
            F.percentile_approx("delay", [0.5, 0.95, 0.99], 2000).alias("at"),
        )
        .selectExpr(
            "route_name",
            "fill_count",
            "at[0] AS p50_seconds",
            "at[1] AS p95_seconds",
            "at[2] AS p99_seconds",
        )
    )


def estimate_busiest_positions(
    fills: DataFrame, min_fraction: float = 0.0015
) -> DataFrame:
    """Find heavy hitters: (account, security) pairs with approximately `min_fraction` or more of all fills.

    Deduplicating resent fills would shuffle every fill. Instead, the total is estimated with HyperLogLog, and
    raw row counts, an upper bound on the distinct counts, prune all but a few pairs before that shuffle.
    """
    valid_fills = fills.where(
        "account_number IS NOT NULL AND security_code IS NOT NULL"
    )
    threshold = (
        min_fraction
        * valid_fills.agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("fill_id", _HLL_PRECISION))
        ).first()[0]
    )
    candidates = (
        valid_fills.groupBy(*POSITION_KEY)
        .count()
        .where(F.col("count") >= threshold)
        .drop("count")
    )
    return (
        valid_fills.join(materialize(candidates), list(POSITION_KEY), "left_semi")
        .groupBy(*POSITION_KEY)
        .agg(F.count_distinct("fill_id").alias("estimated_fills"))
        .where(F.col("estimated_fills") >= threshold)
    )
