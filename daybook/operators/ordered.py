"""Skew-tolerant window operations: running totals, row numbers, and lead/lag within groups of any size.

A window function sends each group to one task, and a single account or ticker can make up a third of a table.
This module splits an oversized group into consecutive blocks, runs the window per block, and joins each block
to a one-row summary of the preceding blocks. Block boundaries are sampled and affect only load balancing:
results are exact wherever they fall. Normal-sized groups use a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daybook.operators.joins import join_null_safe
from daybook.operators.reuse import evaluate_once, materialize, materialize_and_count

BLOCK_ROWS_CONF = "spark.daybook.blockRows"
_DEFAULT_BLOCK_ROWS = 20_000
# Block size grows with the table to keep the boundary count within this limit, which bounds the broadcast size.
MAX_BOUNDARIES = 50_000
_SAMPLES_PER_BLOCK = 16

# Block ID: ascending within a group and unique across groups; null in groups that were not split.
BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and ordered by `order`. Each window method returns a new instance with added columns."""

    blocked_rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_cuts: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        block_rows: int = _DEFAULT_BLOCK_ROWS,
    ) -> OrderedGroups:
        """Split oversized groups into blocks. `df` is counted and sampled, so it should be cheap to read.

        Use a smaller `block_rows` for wide rows. The session config, if set, takes precedence.
        """
        boundaries_df = _choose_block_boundaries(
            df,
            keys,
            order,
            int(df.sparkSession.conf.get(BLOCK_ROWS_CONF, str(block_rows))),
        )
        blocked_df = (
            df.withColumn(BLOCK_COLUMN, F.lit(None))
            if boundaries_df is None
            else _assign_blocks(df, keys, order, boundaries_df)
        )
        return cls(blocked_df, tuple(keys), tuple(order), boundaries_df is not None)

    @property
    def rows(self) -> DataFrame:
        return self.blocked_rows.drop(BLOCK_COLUMN)

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply a transformation that filters rows or adds columns, preserving block assignments."""
        return replace(self, blocked_rows=transform(self.blocked_rows))

    def distinct(self) -> OrderedGroups:
        return self.apply(lambda df: df.distinct())

    def stored(self) -> OrderedGroups:
        """Materialize the rows if any group was split. Use between steps, as each step then reads its input twice."""
        return self.apply(materialize) if self.has_cuts else self

    def reorder(self, *order: str) -> OrderedGroups:
        """Return the same groups with a new sort order, which may use previously added columns."""
        if self.has_cuts:
            return OrderedGroups.of(materialize(self.rows), self.keys, order)
        return replace(self, order=order)

    def running_sum(self, **values: Column) -> OrderedGroups:
        """Add the cumulative sum of each value, including the current row. Values must not be null."""
        return self._scan(
            local={
                name: F.sum(value).over(self._so_far())
                for name, value in values.items()
            },
            summary={name: F.sum(value) for name, value in values.items()},
            carry=lambda totals: F.sum(totals).over(self._earlier_blocks()),
            merge=lambda local, carried: local + F.coalesce(carried, F.lit(0)),
        )

    def numbered(self, name: str) -> OrderedGroups:
        """Add the 1-based row number within each group."""
        return self.running_sum(**{name: F.lit(1)})

    def last_seen(self, **values: Column) -> OrderedGroups:
        """Forward-fill each value with its latest non-null, up to and including the current row."""
        sort_key = F.struct(*self.order)
        return self._scan(
            local={
                name: F.last(value, True).over(self._so_far())
                for name, value in values.items()
            },
            summary={
                name: F.max_by(value, F.when(value.isNotNull(), sort_key))
                for name, value in values.items()
            },
            carry=lambda last_value: F.last(last_value, True).over(
                self._earlier_blocks()
            ),
            merge=F.coalesce,
        )

    def following(self, **values: Column) -> OrderedGroups:
        """Add each value from the next row (`lead`), or null for the last row. Wrap nullable values in a struct."""
        return self._scan(
            local={
                name: F.lead(value).over(self._in_block())
                for name, value in values.items()
            },
            summary={
                name: F.min_by(value, F.struct(*self.order))
                for name, value in values.items()
            },
            carry=lambda first_value: F.lead(first_value).over(self._across_blocks()),
            merge=F.coalesce,
        )

    def preceding(self, name: str, value: Column, count: int) -> OrderedGroups:
        """Add an array of `value` from up to `count` preceding rows, nearest first. `value` must not be null."""
        lags = F.array(
            *(F.lag(value, n).over(self._in_block()) for n in range(1, count + 1))
        )
        reverse_rank = F.row_number().over(
            Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(
                *map(F.desc, self.order)
            )
        )
        tail = F.sort_array(
            F.collect_list(F.struct("_from_end", value.alias("value")))
        ).getField("value")
        recent_blocks = self._across_blocks().rowsBetween(-count, -1)
        return self._scan(
            local={name: F.slice(lags, 1, F.row_number().over(self._in_block()) - 1)},
            summary={name: tail},
            carry=lambda tails: F.flatten(
                F.reverse(F.collect_list(tails).over(recent_blocks))
            ),
            merge=lambda local, carried: F.coalesce(
                F.slice(F.concat(local, carried), 1, count), local
            ),
            summarised=lambda df: df.withColumn("_from_end", reverse_rank).where(
                f"_from_end <= {count}"
            ),
        )

    def _scan(
        self,
        local: dict[str, Column],
        summary: dict[str, Column],
        carry: Callable[[Column], Column],
        merge: Callable[[Column, Column], Column],
        summarised: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> OrderedGroups:
        """Compute `local` within each block and `merge` it with the result of `carry` over the block summaries."""
        if not self.has_cuts:
            return self.apply(lambda df: df.withColumns(local))
        carry_aliases = {name: f"_carried_{name}" for name in local}
        carry_df = (
            summarised(self.blocked_rows.where(F.isnotnull(BLOCK_COLUMN)))
            .groupBy(*self.keys, BLOCK_COLUMN)
            .agg(*(value.alias(name) for name, value in summary.items()))
            .select(
                BLOCK_COLUMN,
                *(
                    carry(F.col(name)).alias(alias)
                    for name, alias in carry_aliases.items()
                ),
            )
        )
        merged_cols = {
            name: merge(value, F.col(carry_aliases[name]))
            for name, value in local.items()
        }
        # Safe to broadcast: one row per block, and n boundaries give n + 1 blocks, so at most 2 * MAX_BOUNDARIES rows.
        joined_df = self.blocked_rows.join(F.broadcast(carry_df), BLOCK_COLUMN, "left")
        return replace(
            self,
            blocked_rows=joined_df.withColumns(merged_cols).drop(
                *carry_aliases.values()
            ),
        )

    def _in_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(*self.order)

    def _so_far(self) -> WindowSpec:
        return self._in_block().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)

    def _earlier_blocks(self) -> WindowSpec:
        return self._across_blocks().rowsBetween(Window.unboundedPreceding, -1)


def assign_chunk_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk_size: int,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: 1 for the first `chunk_size` rows of a group, 2 for the next, and so on.

    `order` must have no ties. The full rows are not shuffled: counts per value of the leading order column identify
    the values at which a chunk starts, and only rows with those values are numbered. The broadcast data has one
    entry per chunk.
    """
    leading_cols = [*keys, order[0]]
    counts_df = materialize(df.groupBy(*leading_cols).agg(F.count("*").alias("_rows")))
    chunk_starts_df, start_count = materialize_and_count(
        OrderedGroups.of(counts_df, keys, order[:1])
        .running_sum(_so_far=F.col("_rows"))
        .rows.withColumn("_before", F.expr("_so_far - _rows"))
        .where(
            f"(_so_far - 1) DIV {chunk_size} > greatest(_before - 1, 0) DIV {chunk_size}"
        )
        .select(*leading_cols, "_before")
    )
    if not start_count:
        return df.withColumn(output_col, F.lit(1))
    candidates_df = materialize(
        join_null_safe(
            df.select(*keys, *order),
            F.broadcast(chunk_starts_df),
            leading_cols,
            "inner",
        )
    )
    boundaries_df = materialize(
        OrderedGroups.of(candidates_df, leading_cols, order)
        .numbered("_nth")
        .rows.where(f"_before + _nth > 1 AND (_before + _nth - 1) % {chunk_size} = 0")
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct(*order))).alias("_cuts"),
            F.lit(1).alias("_first"),
        )
    )
    return (
        _assign_blocks(df, keys, order, boundaries_df)
        .withColumn(output_col, F.coalesce(BLOCK_COLUMN, F.lit(1)))
        .drop(BLOCK_COLUMN)
    )


def _choose_block_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], min_block_rows: int
) -> DataFrame | None:
    """Return each oversized group's keys, sorted block boundaries and first block ID, or None if no group is split."""
    total_rows = df.count()
    block_rows = max(min_block_rows, 2 * total_rows // MAX_BOUNDARIES)
    if total_rows <= block_rows:
        return None
    stride = min(_SAMPLES_PER_BLOCK, block_rows)
    boundaries_df, split_group_count = materialize_and_count(
        df.select(*keys, F.struct(*order).alias("_cut"))
        .sample(stride / block_rows, seed=1)
        .withColumn(
            "_nth", F.row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
        )
        .where(F.col("_nth") % stride == 0)
        .limit(MAX_BOUNDARIES)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set("_cut")).alias("_cuts"))
        .withColumn("_first", F.monotonically_increasing_id() * (MAX_BOUNDARIES + 1))
    )
    return boundaries_df if split_group_count else None


def _assign_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], boundaries_df: DataFrame
) -> DataFrame:
    """Assign each row a block by binary search. The boundaries are materialized, so task retries are deterministic."""
    max_boundary_count = boundaries_df.agg(F.max(F.size("_cuts"))).first()[0]
    search_df = join_null_safe(df, F.broadcast(boundaries_df), keys, "left").withColumn(
        "_passed", F.lit(0)
    )
    for bit in reversed(range(max_boundary_count.bit_length())):
        next_index = F.col("_passed") + (1 << bit)
        should_advance = F.get("_cuts", next_index - 1) <= F.struct(*order)
        search_df = search_df.withColumn(
            "_passed", F.when(should_advance, next_index).otherwise(F.col("_passed"))
        )
    return evaluate_once(
        search_df, **{BLOCK_COLUMN: F.col("_first") + F.col("_passed")}
    ).select(*df.columns, BLOCK_COLUMN)
