"""Mark-to-market valuation of broker positions, top holder rankings and linked account detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.numbers import MONEY_TOTAL_TYPE
from daybook.operators.graphs import connected_components
from daybook.operators.joins import reshuffle_for_skew_join
from daybook.plans.lines import (
    POSITION_KEY,
    SIGNED_LOTS,
    select_signed_lots,
    deduplicate_valid_lines,
)


def mark_to_market(positions: DataFrame, security_master: DataFrame) -> DataFrame:
    """Compute unrealised P&L at settlement prices by date, account and currency, with a count of unvalued lines."""
    return (
        deduplicate_valid_lines(
            positions,
            "position_id",
            "business_date",
            "settlement_price - trade_price AS price_move",
        )
        .join(
            security_master.select("security_code", "currency", "point_value"),
            "security_code",
            "left",
        )
        .withColumn("value", F.expr(f"price_move * {SIGNED_LOTS} * point_value"))
        .groupBy("business_date", "account_number", "currency")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.isnull("value")).alias("unvalued_count"),
            F.sum("value").cast(MONEY_TOTAL_TYPE).alias("unrealised_pl"),
        )
    )


def rank_top_holders(positions: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` largest net positions per date and security, with their share of total absolute net lots.

    Totals use a separate aggregation rather than the ranking window. This lets Spark apply the top-N
    limit in each task before the shuffle, which matters for widely held securities.
    """
    partition_columns = ["business_date", "security_code"]
    holders = (
        select_signed_lots(positions, "position_id", "business_date", "lots")
        .groupBy("business_date", *POSITION_KEY)
        .agg(F.sum("lots").alias("net_lots"))
        .where("net_lots != 0")
    )
    totals = holders.groupBy(*partition_columns).agg(
        F.sum(F.abs("net_lots")).alias("total_lots")
    )
    rank_window = Window.partitionBy(*partition_columns).orderBy(
        F.abs("net_lots").desc(), "account_number"
    )
    return (
        holders.withColumn("holder_rank", F.row_number().over(rank_window))
        .where(F.col("holder_rank") <= top_n)
        .join(totals, partition_columns)
        .selectExpr(
            *partition_columns,
            "holder_rank",
            "account_number",
            "net_lots",
            "abs(net_lots) / total_lots AS share",
        )
    )


def find_linked_account_groups(fills: DataFrame) -> DataFrame:
    """Group accounts linked by shared block orders, returning each with its group's minimum account number and size."""
    order_accounts = fills.select("order_id", "account_number").where(
        "order_id IS NOT NULL AND account_number IS NOT NULL"
    )
    block_orders = (
        order_accounts.groupBy("order_id")
        .agg(
            F.min("account_number").alias("lead_account"),
            F.max("account_number").alias("last_account"),
        )
        .where("lead_account != last_account")
    )
    # Linking each account to its order's lead account gives the same connected components as linking all pairs.
    edges = (
        order_accounts.join(reshuffle_for_skew_join(block_orders), "order_id")
        .select("account_number", "lead_account")
        .distinct()
    )
    members = connected_components(edges).toDF("account_number", "component")
    groups = members.groupBy("component").agg(
        F.min("account_number").alias("least"), F.count("*").alias("size")
    )
    accounts = (
        fills.select("account_number").where("account_number IS NOT NULL").distinct()
    )
    return accounts.join(
        members.join(reshuffle_for_skew_join(groups), "component"),
        "account_number",
        "left",
    ).selectExpr(
        "account_number",
        "coalesce(least, account_number) AS group_account",
        "coalesce(size, 1) AS group_size",
    )
