"""Exact row deduplication with per-task memory that does not grow with the table."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TASK_ROWS_CONF = "spark.daybook.taskRows"
_DEFAULT_TASK_ROWS = 400_000


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of narrow rows for one task to hold in memory."""
    return int(spark.conf.get(TASK_ROWS_CONF, str(_DEFAULT_TASK_ROWS)))


def drop_duplicate_rows(
    df: DataFrame, expected_rows: int | None = None, ranges_of: Sequence[str] = ()
) -> DataFrame:
    """Like `distinct`, for data with few duplicates. Counts the rows first unless `expected_rows` is given.

    A task keeps all its distinct rows in memory, where they take many times the compressed size that Spark uses to
    size tasks, so the partition count is derived from the row count. An inaccurate `expected_rows` affects only
    parallelism, not the result. With `ranges_of`, rows are range-partitioned and sorted by those columns to
    preserve data locality.
    """
    spark = df.sparkSession
    num_tasks = ceil(
        (df.count() if expected_rows is None else expected_rows)
        / get_rows_per_task(spark)
    )
    num_partitions = max(num_tasks, spark.sparkContext.defaultParallelism)
    if ranges_of:
        sort_cols = [
            *ranges_of,
            *(name for name in df.columns if name not in ranges_of),
        ]
        row_number = F.row_number().over(
            Window.partitionBy(*sort_cols).orderBy(F.lit(0))
        )
        numbered_df = df.repartitionByRange(num_partitions, *ranges_of).withColumn(
            "_copy_no", row_number
        )
        return numbered_df.where("_copy_no = 1").drop("_copy_no")
    if num_tasks > 1:
        df = df.repartition(num_partitions, *df.columns)
    return df.distinct()
