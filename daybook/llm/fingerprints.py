"""Bottom-k sketches: the `k` smallest shingle hashes of a text, in ascending order.

A sketch is a uniform sample of a text's distinct shingles, and the sampling is consistent across texts. Sketches can
therefore be merged to get the sketch of a union, or compared to estimate the overlap of two texts. All estimates are
exact for fewer than `k` shingles; beyond that, the error scales as 1 / sqrt(k).

See `daybook.llm` for how null ids, duplicate rows, extra columns and empty tables are handled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.frames import annotate
from daybook.llm.words import SHINGLE_WORDS, compute_shingle_sets


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds, merges and compares bottom-`k` sketches of `width`-word shingles."""

    k: int = 128
    width: int = SHINGLE_WORDS

    def sketch(self, docs_df: DataFrame, **text_columns: str) -> DataFrame:
        """Add a `sketch` column computed from `text`, or one sketch column per `name="text column"` argument.

        ASCII case and whitespace differences are ignored. A text shorter than `width` words is a single shingle,
        and a null or blank text has an empty sketch. Rows are processed independently, with no shuffle.
        """

        def compute_sketches(batch: pa.RecordBatch) -> list[pa.Array]:
            return [
                compute_shingle_sets(column, self.width).heads(self.k).to_arrow()
                for column in batch.columns
            ]

        inputs = {
            name: F.col(column).cast("string")
            for name, column in (text_columns or {"sketch": "text"}).items()
        }
        return annotate(
            docs_df,
            compute_sketches,
            ", ".join(f"{name} array<long>" for name in inputs),
            **inputs,
        )

    def merge(self, one: Column, other: Column) -> Column:
        """Return the sketch of the union. Chunks that overlap by `width - 1` words merge to the full text's sketch."""
        return F.slice(F.sort_array(F.array_union(one, other)), 1, self.k)

    def merge_groups(self, sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one merged `sketch` per group of `keys`, including null keys.

        Spark also applies the rank limit before the shuffle, so each task sends at most `k` hashes per group.
        """
        hashes_df = sketches_df.select(
            F.struct(*keys).alias("group"), F.explode_outer("sketch").alias("hash")
        ).distinct()
        rank = F.row_number().over(
            Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
        )
        bottom_k_df = hashes_df.withColumn("rank", rank).where(F.col("rank") <= self.k)
        merged_df = bottom_k_df.groupBy("group").agg(
            F.sort_array(F.collect_list("hash")).alias("sketch")
        )
        return merged_df.select("group.*", "sketch")

    def resemblance(self, one: Column, other: Column) -> Column:
        """Estimate Jaccard similarity as the fraction of the merged sketch found in both. Two empty texts give 1."""
        merged = self.merge(one, other)
        common = F.array_intersect(F.array_intersect(one, other), merged)
        return F.coalesce(F.try_divide(F.size(common), F.size(merged)), F.lit(1.0))

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of the shingles in `query` that also occur in `reference`.

        When `reference` has all `k` hashes, only hashes up to its maximum are comparable. The result is null if
        `query` has none in that range, which can happen when its text is `k` times smaller. An empty `query` gives 1.
        """
        comparable = F.filter(
            query,
            lambda value: (F.size(reference) < self.k)
            | (value <= F.get(reference, self.k - 1)),
        )
        fraction = F.try_divide(
            F.size(F.array_intersect(query, reference)), F.size(comparable)
        )
        return F.when(F.size(query) == 0, 1.0).otherwise(fraction)

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the distinct shingle count as `k - 1` over the fraction of the hash space below the `k`th hash."""
        fraction = F.get(sketch, self.k - 1) / 2.0**64 + 0.5
        return F.when(F.size(sketch) < self.k, F.size(sketch)).otherwise(
            F.try_divide(F.lit(self.k - 1), fraction)
        )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )
