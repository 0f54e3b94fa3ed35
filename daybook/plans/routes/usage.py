"""Route usage derived from the fills in the book."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.ordered import OrderedGroups
from daybook.plans.routes.discovery import ROUTE_KEY, with_broker_codes


def build_route_history(fills: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the omnibus and route that each account used on each exchange."""
    routed_fills = fills.dropna(
        subset=["account_number", "exchange_number", "route_name"]
    )
    next_route_differs = "next IS NOT NULL AND NOT (next.omnibus_name <=> omnibus_name AND next.route_name = route_name)"
    flagged_fills = (
        OrderedGroups.of(
            routed_fills.select(*ROUTE_KEY, "executed_at", "fill_id"),
            keys=["account_number", "exchange_number"],
            order=["executed_at", "fill_id"],
        )
        .distinct()
        .following(next=F.struct("omnibus_name", "route_name", "executed_at"))
        .apply(
            lambda df: df.withColumn(
                "ends_version", F.expr(next_route_differs).cast("bigint")
            )
        )
        .stored()
        .running_sum(versions_ended=F.col("ends_version"))
        .rows
    )
    return (
        flagged_fills.withColumn(
            "version_no", F.expr("versions_ended - ends_version + 1")
        )
        .groupBy(
            "account_number",
            "exchange_number",
            "version_no",
            "omnibus_name",
            "route_name",
        )
        .agg(
            F.min("executed_at").alias("valid_from"),
            F.expr("max(IF(ends_version = 1, next.executed_at, NULL)) AS valid_to"),
            F.count("*").alias("fill_count"),
        )
    )


def find_mapping_gaps(fills: DataFrame, broker_map: DataFrame) -> DataFrame:
    """Return the omnibus and route pairs in use that map to zero or multiple broker codes, with usage statistics."""
    group_key = ("omnibus_name", "route_name")
    usage_stats = (
        fills.select("fill_id", *group_key, "account_number", "trade_date")
        .distinct()
        .groupBy(*group_key)
        .agg(
            F.count("*").alias("fill_count"),
            F.count_distinct("account_number").alias("account_count"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )
    return (
        with_broker_codes(usage_stats, broker_map)
        .withColumn(
            "code_count", F.size(F.array_compact("broker_codes")).cast("bigint")
        )
        .where("code_count != 1")
        .select(
            *group_key,
            "code_count",
            "fill_count",
            "account_count",
            "first_date",
            "last_date"
        )
    )
