"""Data quality checks for delivered files: readability, header drift and inferred column types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.reshape import union_all
from daybook.plans.deliveries.manifest import FEEDS_WITH_HEADERS
from daybook.plans.deliveries.unpacking import not_yet_unpacked
from daybook.plans.runs import Run
from daybook.sinks.warehouse import TableSpec
from daybook.sources.containers import validate_containers
from daybook.sources.csv_files import is_empty_payload, inspect_csv
from daybook.sources.deliveries import (
    get_all_deliveries,
    lookup_by_feed,
    get_latest_deliveries,
    is_feed,
    route_files,
)
from daybook.sources.feeds import FEEDS, MULTIFILE_FEEDS, Format
from daybook.sources.inference import infer_column_types
from daybook.sources.layouts import filter_accepted, first_failed_check

QUARANTINE = TableSpec(
    "quarantined_files",
    """file_id bigint, source_name string, folder string, file_name string, arrived_at timestamp,
    feed string, reason string, payload binary""",
    partition=None,
)


def find_unreadable_files(landed_files: DataFrame, password: str | None) -> DataFrame:
    """Return the landed files that no loader can read, with their original payload, `feed` and failure `reason`."""
    csv_feeds = [feed for feed in FEEDS if feed.format is Format.CSV]
    container_feeds = [
        feed for feed in FEEDS if feed.format in (Format.ZIP, Format.XLSX)
    ]
    is_csv = is_feed(*csv_feeds)

    plain_files = route_files(landed_files).where(
        F.isnull("feed") | ~is_feed(*container_feeds)
    )
    # Only CSV payloads are inspected; logs and mail just need to be non-empty.
    masked_files = plain_files.withColumns(
        {"as_sent": F.col("payload"), "payload": F.when(is_csv, F.col("payload"))}
    )
    inspected_files = inspect_csv(masked_files, csv_feeds).withColumnRenamed(
        "as_sent", "payload"
    )
    reason = F.coalesce(
        first_failed_check(unrouted=F.isnull("feed"), no_bytes=is_empty_payload()),
        F.when(is_csv, F.col("reason")),
    )
    validated_files = union_all(
        inspected_files.withColumn("reason", reason),
        validate_containers(
            get_all_deliveries(landed_files, container_feeds), password
        ),
    )
    return validated_files.where("reason IS NOT NULL").select(
        *landed_files.columns, "feed", "reason"
    )


def quarantine_unreadable_files(run: Run) -> None:
    """Idempotently copy unreadable files that arrived in the run period (default: yesterday) to the quarantine table."""
    arrived_files = run.inputs["landed_files"].where(
        run.period_or(run.yesterday).covers(F.to_date("arrived_at"))
    )
    unreadable_files = find_unreadable_files(
        run.unlocked(not_yet_unpacked(run, arrived_files)), run.archive_password
    )
    quarantine_table = run.warehouse[QUARANTINE]
    quarantine_table.append_new(
        quarantine_table.clustered(unreadable_files), unreadable_files.select("file_id")
    )


def detect_header_drift(landed_files: DataFrame) -> DataFrame:
    """Report each distinct header per feed, its date range, and how it differs from the expected header."""
    files = filter_accepted(
        inspect_csv(
            get_all_deliveries(landed_files, FEEDS_WITH_HEADERS), FEEDS_WITH_HEADERS
        )
    )
    expected_header = lookup_by_feed(
        {feed: F.split(F.lit(feed.header), ",") for feed in FEEDS_WITH_HEADERS}
    )
    return (
        files.withColumnRenamed("header", "names")
        .groupBy("feed", F.array_join("names", "|").alias("header"))
        .agg(
            F.count("*").alias("delivery_count"),
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
            F.min("names").alias("names"),
        )
        .withColumn("agreed", expected_header)
        .selectExpr(
            "* EXCEPT (names, agreed)",
            "size(array_except(agreed, names)) AS missing_count",
            "size(array_except(names, agreed)) AS unknown_count",
            """CASE WHEN names = agreed THEN 'expected'
                    WHEN sort_array(names) = sort_array(agreed) THEN 'reordered'
                    ELSE 'changed' END AS verdict""",
        )
    )


def build_column_type_report(landed_files: DataFrame) -> DataFrame:
    """Count files and values per column and inferred type for the feeds delivered without a schema."""
    files = inspect_csv(
        get_latest_deliveries(landed_files, MULTIFILE_FEEDS), MULTIFILE_FEEDS
    )
    return (
        infer_column_types(files)
        .groupBy("feed", "column_name", "inferred_type")
        .agg(
            F.count("*").alias("file_count"), F.sum("value_count").alias("value_count")
        )
    )
