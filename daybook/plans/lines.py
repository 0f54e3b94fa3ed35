"""Shared validation and deduplication for fills, broker trade lines and broker positions."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.copies import drop_duplicate_rows
from daybook.operators.reuse import materialize

POSITION_KEY = ("account_number", "security_code")
SIGNED_LOTS = "IF(side = 'B', lots, -lots)"
# Columns that only some reconciliations compare.
_DETAIL_COLUMNS = ("broker_code", "price")


def filter_valid_lines(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with a valid account, security, side and lots, and select those four columns plus `columns`.

    Resent rows are exact duplicates, so `distinct` deduplicates the result if `columns` includes the row ID.
    """
    is_valid = "account_number IS NOT NULL AND security_code IS NOT NULL AND side IN ('B', 'S') AND lots > 0"
    return df.where(is_valid).selectExpr(*POSITION_KEY, "side", "lots", *columns)


def deduplicate_valid_lines(df: DataFrame, id_col: str, *columns: str) -> DataFrame:
    """Return deduplicated valid rows with their ID. Needs no shuffle on `materialize_deduplicated_lines` output."""
    if (flag_col := _dedup_flag_name(columns)) in df.columns:
        return filter_valid_lines(df.where(flag_col), id_col, *columns)
    return drop_duplicate_rows(filter_valid_lines(df, id_col, *columns))


def materialize_deduplicated_lines(
    df: DataFrame, id_col: str, date_col: str
) -> DataFrame:
    """Deduplicate and materialize lines once so several reconciliations can read them via `deduplicate_valid_lines`.

    Lines are range-partitioned by position and date, so partial aggregation reduces them before a shuffle. The ID is
    part of the range key, which spreads a skewed position across tasks. Lines that differ only in broker or price are
    all kept, and flagged so that they count once in reconciliations that ignore those columns.
    """
    key_cols = [*POSITION_KEY, date_col, "side", id_col, "lots"]
    detail_cols = [name for name in _DETAIL_COLUMNS if name in df.columns]
    lines = drop_duplicate_rows(df.select(*key_cols, *detail_cols), ranges_of=key_cols)
    for subset_size in range(len(detail_cols)):
        for subset in combinations(detail_cols, subset_size):
            window = Window.partitionBy(*key_cols, *subset).orderBy(
                *(name for name in detail_cols if name not in subset)
            )
            lines = lines.withColumn(
                _dedup_flag_name(subset), F.row_number().over(window) == 1
            )
    return materialize(lines.withColumn(_dedup_flag_name(detail_cols), F.lit(True)))


def select_signed_lots(
    df: DataFrame, id_col: str, date_col: str, output_col: str
) -> DataFrame:
    """Select `business_date`, account, security and signed lots (as `output_col`) from the deduplicated valid rows."""
    deduplicated_df = deduplicate_valid_lines(df, id_col, date_col)
    return deduplicated_df.selectExpr(
        f"{date_col} AS business_date", *POSITION_KEY, f"{SIGNED_LOTS} AS {output_col}"
    )


def _dedup_flag_name(columns: Sequence[str]) -> str:
    """Return the name of the flag column marking the materialized lines to keep when comparing on `columns`."""
    return "_".join(["_counts", *(name for name in _DETAIL_COLUMNS if name in columns)])
