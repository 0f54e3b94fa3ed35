"""Queries that run the delivery checks over all landed files in a data directory."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.reshape import union_all
from daybook.plans.deliveries import manifest, quality, timeliness
from daybook.plans.runs import SAMPLE_PASSWORD, Run
from daybook.sources.csv_files import inspect_csv
from daybook.sources.deliveries import get_latest_deliveries
from daybook.sources.feeds import MULTIFILE_FEEDS
from daybook.sources.inference import read_with_inferred_schema
from daybook.sources.tables import TableFolder

# The morning after the last business date in the sample tables.
SAMPLE_CLOCK = datetime(2024, 4, 6, 4, tzinfo=UTC)


def delivery_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed file with its feed, business date and whether it is the current version."""
    return manifest.build_delivery_manifest(
        TableFolder(spark, data_dir)["landed_files"]
    )


def loaded_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and records per multi-file feed, folder and date, for the run notification."""
    return manifest.summarize_loaded_files(TableFolder(spark, data_dir)["landed_files"])


def stale_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file's content under a new business date."""
    return manifest.find_stale_deliveries(TableFolder(spark, data_dir)["landed_files"])


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records kept, added and removed by each resent or corrected file."""
    return manifest.count_redelivery_changes(
        TableFolder(spark, data_dir)["landed_files"]
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed's distinct headers as expected, reordered or changed."""
    return quality.detect_header_drift(TableFolder(spark, data_dir)["landed_files"])


def infer_feed_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the types inferred across files for each column of the multi-file feeds."""
    return quality.build_column_type_report(
        TableFolder(spark, data_dir)["landed_files"]
    )


def read_with_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the multi-file feeds with inferred schemas, prefixing each feed's data columns with the feed name."""
    landed_files = TableFolder(spark, data_dir)["landed_files"]
    lineage_cols = ("feed", "business_date", "file_id", "record_no")
    feed_dfs = []
    for feed in MULTIFILE_FEEDS:
        records = read_with_inferred_schema(
            inspect_csv(get_latest_deliveries(landed_files, [feed])),
            feed.header.split(","),
            *lineage_cols,
        )
        prefixed_cols = (
            F.col(name).alias(f"{feed.name}_{name}")
            for name in records.drop(*lineage_cols, "other_fields").columns
        )
        feed_dfs.append(
            records.select(
                *lineage_cols,
                F.to_json("other_fields").alias("other_fields"),
                *prefixed_cols,
            )
        )
    return union_all(*feed_dfs)


def quarantine_unreadable_files(
    spark: SparkSession, data_dir: str, password: str = SAMPLE_PASSWORD
) -> DataFrame:
    """Quarantine unreadable files and return them with their failure reasons."""
    run = Run.trial(spark, data_dir, password)
    quality.quarantine_unreadable_files(run)
    return (
        run.warehouse[quality.QUARANTINE]
        .read()
        .select("file_id", "feed", "file_name", "reason")
    )


def missing_deliveries(
    spark: SparkSession, data_dir: str, now: datetime = SAMPLE_CLOCK
) -> DataFrame:
    """Check every expected daily file against its deadline, including the six-hour grace period, as of `now`."""
    return timeliness.missing_deliveries(
        TableFolder(spark, data_dir)["landed_files"], now
    )


def forecast_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual arrival hours of the daily files for the holdout dates."""
    run = Run.trial(spark, data_dir)
    timeliness.forecast_delivery_times(run)
    return run.warehouse[timeliness.FORECASTS].read()
