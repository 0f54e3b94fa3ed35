"""Route landed files to feeds by name, without reading their contents."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import deduplicate_by_key
from daybook.operators.reuse import evaluate_once
from daybook.periods import ALL_DATES, Period
from daybook.sources.feeds import FEEDS, Feed

# Deliveries with the same FILE_KEY are versions of one file. The latest by ARRIVAL_ORDER is the current version.
FILE_KEY = ("source_name", "folder", "file_name")
ARRIVAL_ORDER = ("arrived_at", "file_id")
_MAX_DATES_TO_SEARCH = 31


def route_files(landed_df: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Add `feed` and `business_date`. Both are null if no feed matches or a dated feed's file has no valid date."""
    routes = (
        F.when(
            feed.fits(),
            F.struct(F.lit(feed.name).alias("feed"), feed.business_date().alias("day")),
        )
        for feed in feeds
    )
    undated_feeds = [feed.name for feed in feeds if not feed.is_dated]
    matched_feed = F.col("_route.feed")
    return evaluate_once(landed_df, _route=F.coalesce(*routes)).select(
        *landed_df.columns,
        F.when(
            F.isnotnull("_route.day") | matched_feed.isin(undated_feeds), matched_feed
        ).alias("feed"),
        F.col("_route.day").alias("business_date"),
    )


def get_all_deliveries(
    landed_df: DataFrame, feeds: Sequence[Feed], period: Period = ALL_DATES
) -> DataFrame:
    """Return the routed deliveries for `feeds` in `period`, including superseded versions."""
    sources = sorted({feed.source for feed in feeds})
    same_source_feeds = [feed for feed in FEEDS if feed.source in sources]
    candidates_df = landed_df.where(
        F.col("source_name").isin(sources) & _file_name_date_filter(period, feeds)
    )
    return route_files(candidates_df, same_source_feeds).where(
        is_feed(*feeds) & period.covers("business_date")
    )


def get_latest_deliveries(
    landed_df: DataFrame,
    feeds: Sequence[Feed],
    period: Period = ALL_DATES,
    choose_once: bool = False,
) -> DataFrame:
    """Return the latest delivery of each file for `feeds` in `period`, whether or not it is readable."""
    return deduplicate_by_key(
        get_all_deliveries(landed_df, feeds, period),
        FILE_KEY,
        ARRIVAL_ORDER,
        choose_once=choose_once,
    )


def is_feed(*feeds: Feed) -> Column:
    return F.col("feed").isin([feed.name for feed in feeds])


def lookup_by_feed(values_by_feed: Mapping[Feed, Column]) -> Column:
    """Return the value mapped to the row's feed, or null if the feed is not in the mapping."""
    return F.coalesce(
        *(F.when(is_feed(feed), value) for feed, value in values_by_feed.items()),
        F.lit(None),
    )


def _file_name_date_filter(period: Period, feeds: Sequence[Feed]) -> Column:
    """Build a coarse file name filter for predicate pushdown, so short periods skip other days' payloads."""
    days = period.days()
    if not 0 < len(days) <= _MAX_DATES_TO_SEARCH:
        return F.lit(True)
    formats = sorted({fmt for feed in feeds for fmt in feed.date_formats})
    return reduce(
        or_,
        (
            F.contains("file_name", F.date_format(F.lit(day), fmt))
            for day in days
            for fmt in formats
        ),
    )
