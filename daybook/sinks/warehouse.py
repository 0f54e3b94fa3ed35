"""Plain Parquet tables that support idempotent loads: reruns neither lose nor duplicate rows.

Each table supports one writer at a time. Methods that modify part of a table take a *scope*: a DataFrame
whose rows identify the affected data by the partition column and any additional columns.
"""

from __future__ import annotations

import secrets
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from daybook.folders import FileSystemClient
from daybook.operators.joins import broadcast_if_small, join_null_safe
from daybook.operators.reuse import WHOLE_FILE_PARQUET_OPTIONS
from daybook.periods import Period


@dataclass(frozen=True)
class TableSpec:
    """A table's name, DDL schema and partition column, which must hold non-null dates or numbers.

    A spec with a `key` defines a `KeyedTable`.
    """

    name: str
    schema: str
    partition: str | None = "business_date"
    key: tuple[str, ...] = ()

    @classmethod
    def keyed(cls, name: str, schema: str, key: Sequence[str]) -> TableSpec:
        return cls(name, f"{schema}, batch_id bigint, layer int", "layer", tuple(key))


class Warehouse:
    """The root directory on shared storage for tables, published reports, models and streaming checkpoints."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.folders = FileSystemClient(spark, self.root)

    def __getitem__(self, spec: TableSpec) -> Table:
        return KeyedTable(self, spec) if spec.key else Table(self, spec)

    def outbox(self, name: str) -> str:
        return self.folders.uri(f"{self.root}/outbox/{name}")

    def model(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.root}/checkpoints/{stream_name}"


class Table:
    """A warehouse table. On write, columns are resolved by name and cast to the table's schema."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec) -> None:
        self.spark = warehouse.spark
        self.partition = spec.partition
        self.schema = StructType.fromDDL(spec.schema)
        self.path = f"{warehouse.root}/tables/{spec.name}"
        self._staging = f"{warehouse.root}/staging/{spec.name}"
        self._folders = warehouse.folders

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def exists(self) -> bool:
        return self._folders.exists(self.path)

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read the whole table, or the given partitions without listing the others. Missing paths read as empty."""
        requested_paths = (
            [self.path] if partitions is None else map(self._partition_path, partitions)
        )
        paths = [path for path in requested_paths if self._folders.exists(path)]
        if not paths:
            return self.conform(
                self.spark.range(0).withColumns(
                    dict.fromkeys(self.columns, F.lit(None))
                )
            )
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*self.columns)
        )

    def stored_dates(self) -> list[date]:
        """List the partition dates of a date-partitioned table, using only its directory names."""
        prefix = self._partition_path("")
        partition_paths = (
            path
            for path in self._folders.children(self.path)
            if path.startswith(prefix)
        )
        return [
            date.fromisoformat(path.removeprefix(prefix)) for path in partition_paths
        ]

    def read_period(self, period: Period) -> DataFrame:
        return self.read(period.days() or None).where(period.covers(self.partition))

    def partitions_of(self, scope_df: DataFrame) -> list:
        """Collect the distinct partition values. These are dates or small numbers, so cardinality is low."""
        return [
            value for (value,) in scope_df.select(self.partition).distinct().collect()
        ]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from `df` in schema order and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by the partition column to produce well-sized files. Large partitions are split."""
        return (
            df.hint("rebalance", self.partition)
            if self.partition
            else df.hint("rebalance")
        )

    def append(self, df: DataFrame) -> None:
        """Append rows by column name, creating the table if it does not exist."""
        self.finish_interrupted_rewrite()
        # With the shared default attempt ID, this job would also commit task output left by a killed job.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(df).options(**attempt_options).mode("append").save(self.path)

    def append_new(self, df: DataFrame, scope_df: DataFrame) -> None:
        """Append only the rows whose key is not already in the table, using the scope's columns as the key.

        Rows that share a key must come from a single task, as the rows of one source file do. They are then
        written to the same Parquet file, so an interrupted append stores either all of them or none.
        """
        if self.exists():
            existing_df = self.read(
                self.partitions_of(scope_df) if self.partition else None
            )
            df = _exclude_scope(df, existing_df.select(*scope_df.columns))
        self.append(df)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite all rows, keeping the declared schema."""
        self.finish_interrupted_rewrite()
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).save(self.path)

    def seed(self, df: DataFrame) -> None:
        """Load the initial rows if the table does not exist or a previous seed was interrupted."""
        marker_path = f"{self._staging}/_SEEDING"
        if not self.exists() or self._folders.exists(marker_path):
            self._folders.touch(marker_path)
            self.overwrite(self.clustered(df))
            self._folders.remove(marker_path)

    def replace_partitions(self, df: DataFrame, scope_df: DataFrame) -> None:
        """Overwrite the scope's partitions with `df`. Those with no rows in `df` are truncated."""
        self.finish_interrupted_rewrite()
        self._publish(df, self._stored_partitions(scope_df))

    def replace_period(self, df: DataFrame, period: Period) -> None:
        """Replace all rows in `period`, which may be open-ended, with `df`."""
        self.finish_interrupted_rewrite()
        self._publish(
            self.clustered(df), [day for day in self.stored_dates() if day in period]
        )

    def replace_rows(self, df: DataFrame, scope_df: DataFrame) -> None:
        """Replace the existing rows that match the scope with `df`, preserving all other rows."""
        self.rewrite(
            scope_df,
            df,
            lambda existing_df: _exclude_scope(existing_df, scope_df).union(
                self.conform(df)
            ),
        )

    def rewrite(
        self,
        scope_df: DataFrame,
        initial_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite the scope's partitions with `transform(existing rows)`, or with `initial_df` if none exist yet.

        The overwrite is not atomic and the existing rows are an input, so the result is staged first. If
        the run fails while publishing, the next writer recovers from the staged copy.
        """
        self.finish_interrupted_rewrite()
        partitions = self._stored_partitions(scope_df)
        if not partitions:
            self._publish(initial_df, [])
            return
        staged_path = f"{self._staging}/{uuid.uuid4().hex}"
        self.clustered(self.conform(transform(self.read(partitions)))).write.parquet(
            staged_path
        )
        self._folders.touch(f"{staged_path}/_READY")
        self._publish(
            self.spark.read.schema(self.schema).parquet(staged_path), partitions
        )
        # Remove the marker first, so that a partially deleted copy is never treated as complete.
        self._folders.remove(f"{staged_path}/_READY")
        self._folders.remove(staged_path)

    def finish_interrupted_rewrite(self) -> None:
        """Publish any staged data left by an interrupted rewrite.

        Every write calls this first. A writer that reads the table before writing must call it explicitly.
        """
        for path in self._folders.children(self._staging):
            if self._folders.exists(f"{path}/_READY") and not self._folders.exists(
                f"{path}/_PUBLISHED"
            ):
                self._publish(self.spark.read.schema(self.schema).parquet(path), [])
                self._folders.touch(f"{path}/_PUBLISHED")

    def _publish(self, df: DataFrame, partitions: Sequence) -> None:
        """Overwrite the partitions present in `df`, and truncate any of `partitions` that received no rows."""
        observation = Observation()
        observed_df = (
            df.observe(observation, F.collect_set(self.partition).alias("written"))
            if partitions
            else df
        )
        self._writer(observed_df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.path)
        written_partitions = observation.get["written"] if partitions else []
        for value in set(partitions) - set(written_partitions):
            self.read([]).drop(self.partition).write.mode("overwrite").parquet(
                self._partition_path(value)
            )

    def _stored_partitions(self, scope_df: DataFrame) -> list:
        scope_partitions = self.partitions_of(scope_df) if self.exists() else []
        return [
            value
            for value in scope_partitions
            if self._folders.exists(self._partition_path(value))
        ]

    def _partition_path(self, value: object) -> str:
        return f"{self.path}/{self.partition}={value}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = self.conform(df).write.format("parquet")
        if any(isinstance(field.dataType, BinaryType) for field in self.schema):
            writer = writer.options(**WHOLE_FILE_PARQUET_OPTIONS)
        return writer.partitionBy(self.partition) if self.partition else writer


class KeyedTable(Table):
    """A merge-on-read table with one current row per key. Each batch writes only the rows it changes.

    Changes are appended to a delta layer (`_CHANGED`), where the latest batch takes precedence. They are compacted into
    the base layer (`_SETTLED`) once they outgrow it or span too many files, amortizing the rewrite over many batches.
    """

    _SETTLED, _CHANGED = 0, 1
    _LEAST_BYTES_TO_FOLD = 32 << 20
    _MOST_CHANGE_FILES = 500

    def __init__(self, warehouse: Warehouse, spec: TableSpec) -> None:
        super().__init__(warehouse, spec)
        self.key = list(spec.key)

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read the current row per key or, given `partitions`, all rows in those layers, including superseded ones."""
        if partitions is not None:
            return super().read(partitions)
        base_df = super().read([self._SETTLED])
        if not self._folders.exists(self._partition_path(self._CHANGED)):
            return base_df
        delta_df = super().read([self._CHANGED])
        latest = delta_df.groupBy(*self.key).agg(
            F.max_by(F.struct(*self.columns), "batch_id").alias("row")
        )
        return join_null_safe(
            base_df, delta_df.select(*self.key), self.key, "left_anti"
        ).union(latest.select("row.*"))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys. Avoids shuffling the table if the keys can be broadcast."""
        self.finish_interrupted_rewrite()
        if not self.exists():
            return self.read()
        return join_null_safe(
            self.read(),
            broadcast_if_small(keys_df.select(*self.key)),
            self.key,
            "left_semi",
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert `df`, superseding rows from earlier batches. Requires one row per key and is idempotent."""
        layer = self._CHANGED if self.exists() else self._SETTLED
        self.append(
            df.hint("rebalance").withColumns(
                {"batch_id": F.lit(batch_id), "layer": F.lit(layer)}
            )
        )
        base_bytes, _ = self._folders.usage(self._partition_path(self._SETTLED))
        delta_bytes, delta_file_count = self._folders.usage(
            self._partition_path(self._CHANGED)
        )
        if (
            delta_bytes > max(base_bytes, self._LEAST_BYTES_TO_FOLD)
            or delta_file_count > self._MOST_CHANGE_FILES
        ):
            self.compact()

    def compact(self) -> None:
        """Merge the delta layer into the base layer. If interrupted, leftover deltas still yield the same rows."""
        self.finish_interrupted_rewrite()
        current_df = self.read().withColumn("layer", F.lit(self._SETTLED))
        self.rewrite(
            self.spark.range(2).toDF("layer"), current_df, lambda _: current_df
        )


def _exclude_scope(df: DataFrame, scope_df: DataFrame) -> DataFrame:
    return join_null_safe(
        df, broadcast_if_small(scope_df.distinct()), scope_df.columns, "left_anti"
    )
