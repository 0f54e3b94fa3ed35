"""Joins against lookup tables and key lists. Broadcasts happen only after a size check, here or by Spark."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.reuse import materialize

MAX_BROADCAST_BYTES_CONF = "spark.daybook.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 32
_ANCHOR_LENGTH = 3


def broadcast_if_small(
    df: DataFrame, max_bytes: int = _DEFAULT_MAX_BROADCAST_BYTES
) -> DataFrame:
    """Measure one side of a join and add a broadcast hint if it fits; otherwise fall back to a shuffle join.

    Spark cannot estimate the size of a small subset of a large table. Adaptive query execution (AQE) picks
    a broadcast only after shuffling the other side, which may contain entire files. The session config,
    if set, overrides `max_bytes`.
    """
    if _is_auto_broadcastable(df):
        return df
    threshold = int(df.sparkSession.conf.get(MAX_BROADCAST_BYTES_CONF, str(max_bytes)))
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    total_bytes = df.agg(F.sum(row_bytes)).first()[0]
    if total_bytes is None:
        return df.where(F.lit(False))
    return F.broadcast(df) if total_bytes <= threshold else reshuffle_for_skew_join(df)


def reshuffle_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame before joining it on its grouping key to data that may be skewed.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle. An aggregated
    DataFrame is already partitioned by the join key, so the hint discards that partitioning to force one.
    """
    return aggregated_df.hint("rebalance")


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join with null-safe equality (`<=>`). The output takes its key columns from `left_df`."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def anti_join_known_keys(
    df: DataFrame, known_df: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the rows whose key is not in `known_df`. Keys containing a null never match unless `null_safe` is set."""
    known_df = known_df.select(*keys).distinct()
    if null_safe:
        return join_null_safe(df, known_df, keys, "left_anti")
    return df.join(known_df, list(keys), "left_anti")


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep_first: bool = False,
    choose_once: bool = False,
) -> DataFrame:
    """Keep the last row per key, or the first with `keep_first`. `order` must have no ties or nulls.

    Designed for wide rows that contain entire files. Rows are selected using only the key and order columns,
    and only duplicated keys are joined back, so the file contents are normally not shuffled. With `choose_once`
    the selection is materialized; otherwise the broadcast size check and every action recompute it from `df`.
    """
    sort_key = F.struct(*order)
    duplicate_keys_df = (
        df.groupBy(*keys)
        .agg(
            (F.min(sort_key) if keep_first else F.max(sort_key)).alias("_winner"),
            F.count("*").alias("_rivals"),
        )
        .where("_rivals > 1")
        .drop("_rivals")
    )
    if choose_once:
        duplicate_keys_df = materialize(duplicate_keys_df)
    joined_df = df.join(broadcast_if_small(duplicate_keys_df), list(keys), "left")
    return joined_df.where(F.coalesce("_winner", sort_key) == sort_key).select(
        *df.columns
    )


def lookup_with_fallback(
    df: DataFrame,
    lookup_df: DataFrame,
    primary_col: str,
    fallback_col: str,
    result: str,
) -> DataFrame:
    """Add a `result` column with the array of distinct values matched in a (name, value) lookup table.

    `primary_col` is looked up first. A missing match or a null value is replaced by the values matched
    for `fallback_col`. A null element means that neither lookup supplied a value.
    """
    # Wrap values in a struct because collect_set drops nulls.
    values = F.collect_set(F.struct("value")).getField("value")
    values_by_name = broadcast_if_small(
        lookup_df.toDF("name", "value").groupBy("name").agg(values)
    )
    null_array = F.array(F.lit(None))
    primary = F.coalesce("_own", null_array)
    fallback = F.coalesce("_fallback", null_array)
    combined = F.when(
        F.exists(primary, F.isnull), F.array_union(F.array_compact(primary), fallback)
    ).otherwise(primary)
    return (
        df.join(values_by_name.toDF(primary_col, "_own"), primary_col, "left")
        .join(values_by_name.toDF(fallback_col, "_fallback"), fallback_col, "left")
        .select(*df.columns, combined.alias(result))
    )


def substring_join(
    df: DataFrame, lookup_df: DataFrame, text_col: str, substring_col: str
) -> DataFrame:
    """Join each row to every lookup row whose `substring_col` is a literal substring of its `text_col`.

    Uses an equi-join to avoid a cross join. A text can contain a substring only if it contains that
    substring's prefix, so candidates are found by joining each text's n-grams to the prefixes and are
    then filtered on the full substring.
    """
    prefixed_df = lookup_df.dropna(subset=substring_col).withColumn(
        "_anchor", F.substring(substring_col, 1, _ANCHOR_LENGTH)
    )
    prefix_lengths = prefixed_df.agg(F.collect_set(F.length("_anchor"))).first()[0] or [
        _ANCHOR_LENGTH
    ]
    ngrams = F.array_distinct(
        F.concat(*(_extract_ngrams(text_col, length) for length in prefix_lengths))
    )
    candidates_df = df.withColumn("_anchor", F.explode(ngrams)).join(
        broadcast_if_small(prefixed_df), "_anchor"
    )
    return candidates_df.where(F.contains(text_col, substring_col)).drop("_anchor")


def _extract_ngrams(text_col: str, length: int) -> Column:
    return F.regexp_extract_all(text_col, F.lit(f"(?s)(?=(.{{{length}}}))"))


def _is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether the plan's size estimate is within Spark's auto-broadcast threshold. Does not run a job."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
