"""Deadline checks and arrival time forecasts for files that are due every weekday."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import map_lookup
from daybook.functions.dates import is_weekday, shift_business_days
from daybook.operators.reuse import materialize
from daybook.plans.evaluation import get_holdout_start_date, record_model_metrics
from daybook.plans.runs import Run
from daybook.sinks.warehouse import TableSpec
from daybook.sources.deliveries import get_all_deliveries, is_feed
from daybook.sources.feeds import DAILY_CSV_FEEDS, LARCH_BALANCES

DAILY_FEEDS = (*DAILY_CSV_FEEDS, LARCH_BALANCES)
GRACE_HOURS = 6

OVERDUE = TableSpec(
    "overdue_deliveries",
    """feed string, folder string, business_date date, deadline timestamp, first_arrival timestamp,
    status string, loaded_at timestamp""",
)
FORECASTS = TableSpec(
    "delivery_forecasts",
    "feed string, folder string, business_date date, actual_hours double, predicted_hours double",
    partition=None,
)
# With fewer samples than this, a single outlier can dominate the median.
_MIN_SAMPLES = 3
# Sample count at which a folder's median lag gets a shrinkage weight of 0.5.
_HALF_WEIGHT_SAMPLES = 4
_DEFAULT_ARRIVAL_HOURS = 27.0


def get_first_arrivals(landed_files: DataFrame) -> DataFrame:
    """Return the earliest arrival time of each daily file, whether or not it is readable."""
    deliveries = get_all_deliveries(landed_files, DAILY_FEEDS)
    return deliveries.groupBy("feed", "folder", "business_date").agg(
        F.min("arrived_at").alias("first_arrival")
    )


def delivery_deadline() -> Column:
    """Return the deadline: `GRACE_HOURS` after 03:00 the next day, or 05:00 the next weekday for larch's workbook."""
    next_morning = F.timestamp_add("hour", F.lit(3), F.date_add("business_date", 1))
    next_weekday = F.timestamp_add(
        "hour", F.lit(5), shift_business_days("business_date", 1)
    )
    grace_start = F.when(is_feed(LARCH_BALANCES), next_weekday).otherwise(next_morning)
    return F.timestamp_add("hour", F.lit(GRACE_HOURS), grace_start)


def missing_deliveries(
    landed_files: DataFrame, now: datetime, expected_until: date | None = None
) -> DataFrame:
    """Classify each weekday between a folder's first and last file as `on_time`, `late`, `pending` or `missing`.

    If `expected_until` is set, each folder's range extends to that date, however long ago its deliveries stopped.
    """
    last_expected_date = F.greatest(
        "delivered_date", F.lit(expected_until).cast("date")
    )
    next_date = F.lead("delivered_date").over(
        Window.partitionBy("feed", "folder").orderBy("delivered_date")
    )
    has_arrived = F.expr("business_date = delivered_date") & (
        F.col("first_arrival") <= now
    )
    status = (
        F.when(F.expr("first_arrival < deadline"), "on_time")
        .when(F.isnotnull("first_arrival"), "late")
        .when(F.col("deadline") > now, "pending")
        .otherwise("missing")
    )
    return (
        get_first_arrivals(landed_files)
        .withColumnRenamed("business_date", "delivered_date")
        .withColumn("gap_end", F.coalesce(F.date_sub(next_date, 1), last_expected_date))
        .withColumn("business_date", F.explode(F.sequence("delivered_date", "gap_end")))
        .where(is_weekday("business_date"))
        .withColumns(
            {
                "deadline": delivery_deadline(),
                "first_arrival": F.when(has_arrived, F.col("first_arrival")),
            }
        )
        .select(
            "feed",
            "folder",
            "business_date",
            "deadline",
            "first_arrival",
            status.alias("status"),
        )
    )


def check_deliveries(run: Run) -> DataFrame:
    """Log and return the daily files in the run period that are not on time as of `run.now`.

    Any folder that has delivered a file is expected to keep delivering until its date in `run.settings.closed_folders`.
    """
    expected_files = missing_deliveries(
        run.inputs["landed_files"], run.now, expected_until=run.period.last
    )
    last_active_date = F.coalesce(
        map_lookup("folder", run.settings.closed_folders, "date"), "business_date"
    )
    is_due = run.period.covers("business_date") & (
        F.col("business_date") <= last_active_date
    )
    return run.log(
        OVERDUE, expected_files.where(is_due & (F.col("status") != "on_time"))
    )


def predict_arrival_hours(history_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Add `predicted_hours` to (feed, folder, business_date) rows, based on `actual_hours` in `history_df`.

    The prediction is the feed's median plus the folder's weighted median lag from that baseline. Fridays have a
    separate baseline because some files do not arrive until Monday. Medians are robust to occasional very late files.
    """
    feed_day_type = F.concat_ws(
        " ", "feed", F.expr("IF(weekday(business_date) = 4, 'friday', 'midweek')")
    )
    # Safe to collect: at most three rows per feed in the catalogue, plus one for the global median.
    medians = dict(
        history_df.select(
            F.explode(F.array(feed_day_type, "feed", F.lit("all"))).alias("level"),
            "actual_hours",
        )
        .groupBy("level")
        .agg(
            F.percentile_approx("actual_hours", 0.5).alias("hours"),
            F.count("*").alias("cases"),
        )
        .where(f"cases >= {_MIN_SAMPLES} OR NOT contains(level, ' ')")
        .select("level", "hours")
        .collect()
    )
    medians.setdefault("all", _DEFAULT_ARRIVAL_HOURS)
    median_by_level = F.map_from_arrays(
        F.lit(list(medians)), F.lit(list(medians.values()))
    )
    baseline = F.coalesce(
        *(
            F.try_element_at(median_by_level, level)
            for level in (feed_day_type, "feed", F.lit("all"))
        )
    )
    weight = F.count("*") / (F.count("*") + _HALF_WEIGHT_SAMPLES)
    median_lag = F.percentile_approx(F.col("actual_hours") - baseline, 0.5)
    folder_lags = history_df.groupBy("folder").agg(
        F.when(F.count("*") >= _MIN_SAMPLES, median_lag * weight).alias("lag")
    )
    prediction = baseline + F.coalesce("lag", F.lit(0.0))
    return target_df.join(folder_lags, "folder", "left").select(
        *target_df.columns, prediction.alias("predicted_hours")
    )


def forecast_delivery_times(run: Run) -> DataFrame:
    """Train on the earliest 75% of dates, write forecasts for the rest, and report their mean absolute error."""
    hours_expr = "(unix_micros(first_arrival) - unix_micros(timestamp(business_date))) / 3.6e9 AS actual_hours"
    arrivals = materialize(
        get_first_arrivals(run.inputs["landed_files"]).selectExpr("*", hours_expr)
    )
    is_holdout = F.col("business_date") >= get_holdout_start_date(
        arrivals, "business_date"
    )
    forecast_table = run.warehouse[FORECASTS]
    forecast_table.overwrite(
        predict_arrival_hours(arrivals.where(~is_holdout), arrivals.where(is_holdout))
    )
    metric_exprs = (
        "count(*) AS cases",
        "avg(abs(predicted_hours - actual_hours)) AS mean_absolute_error_hours",
    )
    return record_model_metrics(
        run, "delivery_times", forecast_table.read().selectExpr(*metric_exprs)
    )
