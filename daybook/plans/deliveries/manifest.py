"""Manifest of delivered files and comparisons between file versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import broadcast_if_small, reshuffle_for_skew_join
from daybook.operators.ordered import OrderedGroups
from daybook.operators.reuse import materialize
from daybook.sources.csv_files import inspect_csv, read_fields, record_count
from daybook.sources.deliveries import (
    ARRIVAL_ORDER,
    FILE_KEY,
    get_all_deliveries,
    get_latest_deliveries,
    route_files,
)
from daybook.sources.feeds import DAILY_CSV_FEEDS, FEEDS, MULTIFILE_FEEDS
from daybook.sources.layouts import filter_accepted

FEEDS_WITH_HEADERS = (*DAILY_CSV_FEEDS, *MULTIFILE_FEEDS)


def build_delivery_manifest(landed_files: DataFrame) -> DataFrame:
    """List every landed file with its feed, business date, size, version number and current-version flag."""
    file_metadata = landed_files.withColumn(
        "byte_count", F.length("payload").cast("bigint")
    ).drop("payload")
    versions = OrderedGroups.of(file_metadata, FILE_KEY, ARRIVAL_ORDER)
    return route_files(
        versions.numbered("delivery_no").following(next_file_id=F.col("file_id")).rows
    ).selectExpr(
        "file_id",
        "feed",
        "business_date",
        "CAST(delivery_no AS int) AS delivery_no",
        "next_file_id IS NULL AS is_current",
        "byte_count",
    )


def summarize_loaded_files(
    landed_files: DataFrame, separator: str = "<br>"
) -> DataFrame:
    """Count files and records per multi-file feed, drop folder and date, for the run notification."""
    files = inspect_csv(
        get_latest_deliveries(landed_files, MULTIFILE_FEEDS), MULTIFILE_FEEDS
    )
    readable_file_name = F.expr("IF(reason IS NULL, file_name, NULL)")
    return (
        files.withColumn("records", record_count())
        .groupBy("feed", "folder", "business_date")
        .agg(
            F.count(readable_file_name).alias("file_count"),
            F.count("reason").alias("unreadable_count"),
            F.sum("records").alias("record_count"),
            F.array_join(
                F.sort_array(F.collect_list(readable_file_name)), separator
            ).alias("file_names"),
        )
    )


def find_stale_deliveries(landed_files: DataFrame) -> DataFrame:
    """Find current files that are byte-identical to an earlier date's file, comparing and shuffling only digests."""
    latest_files = get_latest_deliveries(
        landed_files, [feed for feed in FEEDS if feed.is_dated]
    )
    digests = materialize(
        latest_files.where("length(payload) > 0").selectExpr(
            "file_id",
            "feed",
            "folder",
            "business_date",
            "unhex(sha2(payload, 256)) AS digest",
        )
    )
    content_key = ["feed", "folder", "digest"]
    originals = (
        digests.groupBy(*content_key)
        .agg(
            F.expr("min(struct(business_date, file_id)) AS original"),
            F.max("business_date").alias("last_date"),
        )
        .where("last_date > original.business_date")
    )
    return (
        digests.join(reshuffle_for_skew_join(originals), content_key)
        .where("business_date > original.business_date")
        .selectExpr(
            "file_id",
            "feed",
            "folder",
            "business_date",
            "original.file_id AS original_file_id",
            "original.business_date AS original_date",
        )
    )


def count_redelivery_changes(landed_files: DataFrame) -> DataFrame:
    """Count the records kept, added and removed by each readable redelivery relative to the previous version.

    Only files delivered more than once are parsed. Version n is counted as the new side of comparison
    n and as the old side of comparison n + 1, so each version is parsed once and no record-level join is needed.
    """
    deliveries = get_all_deliveries(landed_files, FEEDS_WITH_HEADERS)
    redelivered_keys = (
        deliveries.groupBy(*FILE_KEY).count().where("count > 1").select(*FILE_KEY)
    )
    candidates = deliveries.join(
        broadcast_if_small(redelivered_keys), list(FILE_KEY), "left_semi"
    )
    readable_files = materialize(
        filter_accepted(inspect_csv(candidates, FEEDS_WITH_HEADERS))
    )

    file_metadata = readable_files.select(
        *FILE_KEY, *ARRIVAL_ORDER, "feed", "business_date"
    )
    versions = (
        OrderedGroups.of(file_metadata, FILE_KEY, ARRIVAL_ORDER)
        .following(next_file_id=F.col("file_id"))
        .rows
    )
    version_pairs = versions.dropna(subset="next_file_id").selectExpr(
        "next_file_id AS file_id",
        "file_id AS previous_file_id",
        "feed",
        "business_date",
    )

    files_with_next_id = readable_files.join(
        versions.select("file_id", "next_file_id"), "file_id"
    )
    change_counts = (
        read_fields(files_with_next_id)
        .selectExpr(
            "fields",
            "stack(2, file_id, true, next_file_id, false) AS (file_id, is_new)",
        )
        .dropna(subset="file_id")
        .groupBy("file_id", "fields")
        .agg(F.expr("count_if(is_new) AS new"), F.expr("count_if(NOT is_new) AS old"))
        .groupBy("file_id")
        .agg(
            F.expr("sum(least(new, old)) AS kept_count"),
            F.expr("sum(greatest(new - old, 0)) AS added_count"),
            F.expr("sum(greatest(old - new, 0)) AS removed_count"),
        )
    )
    return version_pairs.join(change_counts, "file_id", "left").fillna(
        0, ["kept_count", "added_count", "removed_count"]
    )
