"""Time-based holdout splits and metric logging for model evaluation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.calendars import Calendar
from daybook.plans.runs import Run
from daybook.sinks.warehouse import TableSpec


def get_holdout_start_date(df: DataFrame, date_col: str) -> date:
    """Return the first date of the holdout set: the latest 25% of distinct dates, rounded up."""
    dates = Calendar.of(df, date_col).days
    return dates[len(dates) * 3 // 4] if dates else date.max


def get_model_quality_spec(model_name: str) -> TableSpec:
    return TableSpec(
        f"model_quality/{model_name}",
        "loaded_at timestamp, measure string, value double",
        partition=None,
    )


def record_model_metrics(run: Run, model_name: str, metrics: DataFrame) -> DataFrame:
    """Append a single-row DataFrame of holdout metrics to the model's history and return this run's entries."""
    numeric_metrics = metrics.select(
        *(F.col(name).cast("double") for name in metrics.columns)
    )
    return run.log(
        get_model_quality_spec(model_name),
        numeric_metrics.unpivot([], None, "measure", "value"),
    )
