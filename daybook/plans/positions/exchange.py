"""Large position reporting to exchanges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import reshuffle_for_skew_join
from daybook.operators.reuse import materialize
from daybook.plans.lines import POSITION_KEY, deduplicate_valid_lines
from daybook.plans.runs import Run
from daybook.sinks.exports import export_csv

_FILE_PREFIX = "large_positions_"


def compute_gross_positions(positions: DataFrame) -> DataFrame:
    """Sum long and short lots by date, account and security across all brokers, without netting."""
    return (
        deduplicate_valid_lines(positions, "position_id", "business_date")
        .groupBy("business_date", *POSITION_KEY)
        .agg(
            F.expr("sum(IF(side = 'B', lots, 0)) AS long_lots"),
            F.expr("sum(IF(side = 'S', lots, 0)) AS short_lots"),
        )
    )


def find_reportable_positions(
    positions: DataFrame, security_master: DataFrame
) -> DataFrame:
    """Return gross positions whose long or short lots meet the security's reporting threshold."""
    return (
        compute_gross_positions(positions)
        .join(
            security_master.select("security_code", "description", "report_lots"),
            "security_code",
        )
        .where("greatest(long_lots, short_lots) >= report_lots")
        .select(
            "business_date",
            *POSITION_KEY,
            "description",
            "long_lots",
            "short_lots",
            "report_lots",
        )
    )


def find_reportable_group_positions(
    positions: DataFrame, account_groups: DataFrame, security_master: DataFrame
) -> DataFrame:
    """Return positions that meet the reporting threshold after aggregating accounts under common control.

    `only_as_group` flags positions that an account-level report misses because no single member meets the threshold.
    """
    return (
        compute_gross_positions(positions)
        .join(
            reshuffle_for_skew_join(account_groups.where("group_size > 1")),
            "account_number",
            "left",
        )
        .groupBy(
            "business_date",
            F.coalesce("group_account", "account_number").alias("group_account"),
            "security_code",
        )
        .agg(
            F.count("*").alias("account_count"),
            F.sum("long_lots").alias("long_lots"),
            F.sum("short_lots").alias("short_lots"),
            F.max(F.greatest("long_lots", "short_lots")).alias("largest_member_lots"),
        )
        .join(security_master.select("security_code", "report_lots"), "security_code")
        .where("greatest(long_lots, short_lots) >= report_lots")
        .selectExpr(
            "business_date",
            "group_account",
            "security_code",
            "account_count",
            "long_lots",
            "short_lots",
            "report_lots",
            "largest_member_lots < report_lots AS only_as_group",
        )
    )


def exchange_position_report(run: Run) -> DataFrame:
    """Export one text file per run date and return the reported positions.

    Dates with no reportable positions get a nil report.
    """
    positions = run.inputs["broker_positions"].where(run.period.covers("business_date"))
    reportable_positions = materialize(
        find_reportable_positions(positions, run.inputs["security_master"])
    )
    file_name = F.concat(
        F.lit(_FILE_PREFIX), F.date_format("business_date", "yyyyMMdd"), F.lit(".txt")
    )
    export_csv(
        reportable_positions.withColumn("file_name", file_name),
        run.warehouse.outbox("exchange"),
        order=POSITION_KEY,
        expected=[
            f"{_FILE_PREFIX}{day:%Y%m%d}.txt" for day in run.dates_reported(positions)
        ],
    )
    return reportable_positions
