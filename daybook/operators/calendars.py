"""Forward-fill sparse observations over dates without a cross join."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import ColumnOrName, as_column

# Calendars spanning up to this many days use a dense per-day lookup table for slots. Longer ones use binary search.
_MAX_DAYS_IN_LOOKUP = 10_000


class Calendar:
    """A sorted set of dates, such as snapshot dates. A date's *slot* is its zero-based index.

    Its size depends on the date range rather than the row count, so it is embedded in the query plan as a literal.
    """

    def __init__(self, days: Iterable[date]) -> None:
        self.days = sorted(set(days))

    @classmethod
    def of(cls, df: DataFrame, date_col: ColumnOrName) -> Calendar:
        """Build a calendar from the distinct non-null values of a date column."""
        return cls(
            value
            for (value,) in df.select(date_col).distinct().collect()
            if value is not None
        )

    def __len__(self) -> int:
        return len(self.days)

    def as_array(self) -> Column:
        return _array_literal([day.isoformat() for day in self.days], "date")

    def as_rows(self, spark: SparkSession, column: str) -> DataFrame:
        return spark.range(1, numPartitions=1).select(
            F.explode(self.as_array()).alias(column)
        )

    def day(self, slot: ColumnOrName) -> Column:
        return F.get(self.as_array(), slot)

    def slot(self, date_col: ColumnOrName) -> Column:
        """Return the slot of the first date on or after `date_col`, or null if there is none."""
        if not self.days:
            return F.lit(None).cast("int")
        offsets = [(day - self.days[0]).days for day in self.days]
        if offsets[-1] > _MAX_DAYS_IN_LOOKUP:
            return self._searched_slot(as_column(date_col))
        slots = _array_literal(
            [bisect_left(offsets, offset) for offset in range(offsets[-1] + 1)], "int"
        )
        return F.get(
            slots, F.greatest(F.datediff(date_col, F.lit(self.days[0])), F.lit(0))
        )

    def _searched_slot(self, date_col: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                self.day(index + step - 1) < date_col, index + step
            ).otherwise(index)

        steps = F.lit([1 << bit for bit in reversed(range(len(self).bit_length()))])
        return F.aggregate(
            steps, F.lit(0), advance, lambda index: F.when(index < len(self), index)
        )

    def contains(self, date_col: ColumnOrName) -> Column:
        return self.day(self.slot(date_col)) == as_column(date_col)

    def hold(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Forward-fill each row over every slot until the key's next row. Expects one row per key and `slot`.

        In the output, `slot` is the filled slot and `source_slot` is the slot of the original row.
        """
        next_slot = F.lead("slot", 1, len(self)).over(
            Window.partitionBy(*keys).orderBy("slot")
        )
        return (
            df.withColumns({"source_slot": F.col("slot"), "_until": next_slot - 1})
            .withColumn("slot", F.explode(F.sequence("source_slot", "_until")))
            .drop("_until")
        )


def forward_fill_daily(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    date_col: str,
    end_date: date | None,
) -> DataFrame:
    """Forward-fill each row daily from `start_col` until the key's next row, writing each date to `date_col`.

    Each key's last row is filled through `end_date`. Expects at most one row per key and start date, which bounds
    the size of each window partition.
    """
    end = F.lit(end_date).cast("date")
    next_start = F.lead(start_col).over(Window.partitionBy(*keys).orderBy(start_col))
    return (
        df.where(as_column(start_col) <= end)
        .withColumn("_until", F.coalesce(F.date_sub(next_start, 1), end))
        .withColumn(date_col, F.explode(F.sequence(start_col, "_until")))
        .drop("_until")
    )


def get_latest_date(df: DataFrame, date_col: ColumnOrName) -> date | None:
    return df.agg(F.max(date_col)).first()[0]


def _array_literal(values: list, element_type: str) -> Column:
    """Build a constant array from a single JSON string instead of one literal per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
