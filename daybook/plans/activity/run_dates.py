"""Date parameters that the daily jobs derive from their run date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions import dates


def derive_run_dates(runs: DataFrame) -> DataFrame:
    """Derive the business date, mail window, month fields, FX date and name tokens for each (run_date, override)."""
    name_tokens = (
        F.date_format("business_date", fmt) for fmt in dates.FEED_DATE_FORMATS
    )
    return runs.withColumn(
        "business_date", dates.resolve_business_date("override", "run_date")
    ).select(
        "run_date",
        "business_date",
        dates.shift_business_days("business_date", 1).alias("mail_from"),
        dates.shift_business_days("business_date", 2).alias("mail_before"),
        dates.month_start("business_date").alias("month_start"),
        dates.is_last_business_day("business_date").alias("is_month_end"),
        F.to_date(dates.previous_midnight("run_date")).alias("fx_date"),
        F.concat_ws(" ", *name_tokens).alias("name_tokens"),
    )
