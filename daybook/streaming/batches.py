"""Helpers for starting streaming queries and writing micro-batches with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.operators.joins import broadcast_if_small
from daybook.operators.reshape import union_all
from daybook.operators.reuse import cached
from daybook.sinks.warehouse import KeyedTable, Table, Warehouse


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch, with `every` as the trigger interval, or `availableNow` if unset."""
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", warehouse.checkpoint(name)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch).start()


def upsert(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Upsert `df` into `table`, replacing existing rows with the same keys."""
    with cached(df):
        table.replace_rows(table.clustered(df), df.select(table.partition, *keys))


def merge(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    batch_id: int,
    **aggregates: Column
) -> None:
    """Merge a batch into a table of running aggregates. Each aggregate must be able to re-aggregate its own output.

    Each stored row records the id of the last batch merged into it, so replaying a batch is idempotent.
    """
    is_keyed = isinstance(table, KeyedTable)
    group_keys = list(keys if is_keyed else dict.fromkeys([table.partition, *keys]))

    def aggregate(partials_df: DataFrame) -> DataFrame:
        agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
        return partials_df.groupBy(*group_keys).agg(
            *agg_exprs, F.max("batch_id").alias("batch_id")
        )

    batch_aggregates = aggregate(
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    )

    def merge_into(existing_df: DataFrame) -> DataFrame:
        already_merged_df = existing_df.where(F.col("batch_id") == batch_id)
        return aggregate(
            union_all(
                existing_df,
                batch_aggregates.join(already_merged_df, group_keys, "left_anti"),
            )
        )

    if is_keyed:
        table.upsert(
            (
                merge_into(table.lookup(batch_aggregates))
                if table.exists()
                else batch_aggregates
            ),
            batch_id,
        )
    else:
        table.rewrite(df, table.clustered(batch_aggregates), merge_into)


def apply_to_unseen_rows(
    seen_table: Table,
    df: DataFrame,
    id_column: str,
    batch_id: int,
    process_rows: Callable[[DataFrame], None],
) -> None:
    """Deduplicate `df` within and across batches, run `process_rows` on it, and record the ids in `seen_table`.

    Duplicates share the same date, so only the partitions of `seen_table` for the batch's dates are read.
    They are not shuffled unless the batch is very large.
    """
    unseen_df = df.distinct()
    if seen_table.exists():
        seen_df = seen_table.read(seen_table.partitions_of(df)).where(
            F.col("batch_id") < batch_id
        )
        duplicates_df = seen_df.join(
            broadcast_if_small(df.select(id_column).distinct()), id_column, "left_semi"
        )
        unseen_df = unseen_df.join(duplicates_df, id_column, "left_anti")
    with cached(unseen_df):
        process_rows(unseen_df)
        seen_table.append(
            seen_table.clustered(unseen_df.withColumn("batch_id", F.lit(batch_id)))
        )
