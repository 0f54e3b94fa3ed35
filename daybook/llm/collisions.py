"""Find hash keys shared by multiple documents, in a single shuffle and without hot keys."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.arrays import RaggedArray

POSTINGS_SCHEMA = "key long, doc_id long, in_batch byte"
_ALONE, _FIRST, _LATER = 0, 1, 2


def build_postings(keys: RaggedArray, doc_ids: np.ndarray) -> list[np.ndarray]:
    """Build the `POSTINGS_SCHEMA` columns from the distinct keys of each document in a batch."""
    order = np.argsort(keys.values)
    duplicate_positions = np.flatnonzero(np.diff(keys.values[order]) == 0)
    in_batch = np.full(len(order), _ALONE, dtype=np.int8)
    in_batch[order[duplicate_positions]] = _FIRST
    in_batch[order[duplicate_positions + 1]] = _LATER
    return [keys.values, doc_ids[keys.owners], in_batch]


def filter_shared_postings(postings_df: DataFrame) -> DataFrame:
    """Keep the `POSTINGS_SCHEMA` rows whose key occurs more than once, preserving any extra columns.

    A key that repeats within a batch is already known to be shared. Only its first row in that batch needs to be
    co-located with rows from other batches, so the rest are salted to avoid skew. Each window partition therefore
    receives at most one row per key from each batch.
    """
    salt = F.when(F.col("in_batch") == _LATER, F.col("doc_id"))
    counted_df = postings_df.withColumn(
        "met", F.count("*").over(Window.partitionBy("key", salt))
    )
    return counted_df.where((F.col("met") > 1) | (F.col("in_batch") != _ALONE)).drop(
        "met", "in_batch"
    )
