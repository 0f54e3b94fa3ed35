"""Spark helpers for the text operators: memory-bounded batch functions, checkpointing and joins to documents."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.folders import FileSystemClient, scratch_folder
from daybook.operators.joins import broadcast_if_small
from daybook.session import configure

# Takes a record batch and returns one array or list per output column.
BatchFunction = Callable[[pa.RecordBatch], Sequence]

# A batch function needs about 30 times the size of its input text in memory.
_SLICE_BYTES = 1 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BROADCAST_BYTES = 64 << 20
_ANNOTATION_COLUMN = "_daybook_added"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Apply the library's session settings and read `<table_name>.parquet` from `data_dir`."""
    return configure(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def flat_map(df: DataFrame, batch_fn: BatchFunction, schema: str) -> DataFrame:
    """Apply `batch_fn` to each batch of `df`, producing any number of output rows."""
    mapper = _make_sliced_mapper(batch_fn, schema)
    return df.mapInArrow(
        lambda batches: (result for batch in batches for result in mapper(batch)),
        schema,
    )


def annotate(
    df: DataFrame, batch_fn: BatchFunction, schema: str, **inputs: Column
) -> DataFrame:
    """Add the columns in `schema`, computed by `batch_fn` for each row from `inputs` (the `text` column by default)."""
    inputs = inputs or {"text": F.col("text").cast("string")}
    input_names = list(inputs)
    mapper = _make_sliced_mapper(batch_fn, schema)
    result_type = StructType.fromDDL(schema)

    @F.arrow_udf(result_type)
    def compute(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                result.to_struct_array()
                for result in mapper(pa.record_batch(list(columns), input_names))
            ]
        )

    # Wrapping the UDF in explode stops predicate pushdown from duplicating the call in downstream filters.
    annotated_df = df.withColumn(
        _ANNOTATION_COLUMN, F.explode(F.array(compute(*inputs.values())))
    )
    replaced_columns = (name for name in result_type.names if name != "text")
    return (
        annotated_df.drop(*replaced_columns)
        .withColumns(
            {name: F.col(_ANNOTATION_COLUMN)[name] for name in result_type.names}
        )
        .drop(_ANNOTATION_COLUMN)
    )


def _make_sliced_mapper(
    batch_fn: BatchFunction, schema: str
) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        text_columns = (
            column
            for column in batch.columns
            if column.type in (pa.string(), pa.large_string())
        )
        row_bytes = sum(
            (
                pc.binary_length(column).fill_null(0).to_numpy()
                for column in text_columns
            ),
            np.zeros(len(batch), int),
        )
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(row_bytes) // _SLICE_BYTES)) + 1
        ).tolist()
        for start, end in pairwise([0, *split_points, len(batch)]):
            columns = zip(
                batch_fn(batch.slice(start, end - start)),
                arrow_schema.types,
                strict=True,
            )
            yield pa.record_batch(
                [pa.array(values, data_type) for values, data_type in columns],
                schema=arrow_schema,
            )

    return map_slices


def select_versioned_texts(docs_df: DataFrame) -> DataFrame:
    """Select (doc_id, version, text) for rows with a non-null id. `version` distinguishes texts that share an id."""
    text = F.col("text").cast("string")
    return docs_df.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), _text_version_hash().alias("version"), text
    )


def join_to_documents(
    docs_df: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a checkpointed `results_df`, with one row per `doc_id` (and `version`, if present), to the documents.

    If its measured size is small enough, `results_df` is broadcast so the texts are not shuffled. Otherwise both
    sides are shuffled.
    """
    result_struct = F.col(_ANNOTATION_COLUMN)
    join_condition = F.col("doc_id") == result_struct["doc_id"]
    if "version" in results_df.columns:
        join_condition &= _text_version_hash() == result_struct["version"]
    right_df = broadcast_if_under_limit(
        results_df.select(F.struct("*").alias(_ANNOTATION_COLUMN))
    )
    joined_df = docs_df.drop(_ANNOTATION_COLUMN).join(right_df, join_condition, how)
    if _ANNOTATION_COLUMN not in joined_df.columns:
        return joined_df
    added_columns = [
        name for name in results_df.columns if name not in ("doc_id", "version")
    ]
    return joined_df.withColumns(
        {name: result_struct[name] for name in added_columns}
    ).drop(_ANNOTATION_COLUMN)


def broadcast_if_under_limit(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `df` only if its measured size is under 64 MB."""
    return broadcast_if_small(df, _MAX_BROADCAST_BYTES)


def _text_version_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint directory, where it survives executor loss, and read it back."""
    return _checkpoint_to_path(df, scratch_folder(df.sparkSession, "corpus"))


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `checkpoint_to_storage` whose checkpoints are deleted when the context exits."""
    checkpoint_dir = scratch_folder(spark, "corpus")
    paths = []

    def checkpoint(df: DataFrame) -> DataFrame:
        paths.append(f"{checkpoint_dir}/{len(paths)}")
        return _checkpoint_to_path(df, paths[-1])

    try:
        yield checkpoint
    finally:
        FileSystemClient(spark, checkpoint_dir).remove(checkpoint_dir)


def _checkpoint_to_path(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path` and read it back. Its shuffle files are never reused, so they are cleaned up eagerly."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
