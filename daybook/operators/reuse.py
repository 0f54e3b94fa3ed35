"""Avoid recomputation through single evaluation of expressions, caching, and materialization."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from daybook.folders import FileSystemClient, scratch_folder

# By default Parquet checks row group size at most every 100 rows, which is too rarely when each row is an entire file.
WHOLE_FILE_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like `withColumns`, but prevents expensive expressions from being evaluated repeatedly.

    Predicate pushdown inlines a projected expression into the filter once per reference. Wrapping the
    expressions in a generator prevents this, as Spark never pushes a filter on its output below it.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_cols, F.inline(F.array(values)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the `with` block. Lineage is kept, so lost partitions can be recomputed.

    The cache is populated eagerly so that concurrent actions are all planned with its final size.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def written_out(files: DataFrame) -> Iterator[DataFrame]:
    """Like `cached`, but backed by temporary Parquet files that are deleted on exit.

    Use for rows that contain entire files and would exhaust memory.
    """
    spark = files.sparkSession
    path = scratch_folder(spark, "files")
    try:
        files.write.options(**WHOLE_FILE_PARQUET_OPTIONS).parquet(path)
        yield spark.read.schema(files.schema).parquet(path)
    finally:
        FileSystemClient(spark, path).remove(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing `rows` to the shared checkpoint directory and reading them back.

    Unlike a plain checkpoint, the Parquet copy has a known size and supports column pruning.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize `rows` and count those matching the SQL `condition` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.count_if(F.expr(condition)).alias("rows"))
    )
    return materialized_df, observation.get["rows"]
