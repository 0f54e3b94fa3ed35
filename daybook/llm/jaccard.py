"""Exact n-gram Jaccard self-join using count-vector R-trees.

A single tree over the whole corpus would have to be probed by every document, so a prefix filter first assigns
documents to cells (candidate groups) with no false negatives. Within a cell, an R-tree over count vectors bounds
the overlaps, and the remaining candidate pairs are verified against their full sets of 64-bit shingle hashes.

The prefix filter relies on this property: if all sets use the same sort order and two of them share at least `o`
shingles, then their first `k` shared shingles are within the first `size - o + k` elements of each.

See `daybook.llm` for how null ids, duplicate rows, extra columns and empty tables are handled.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.arrays import RaggedArray
from daybook.llm.collisions import (
    POSTINGS_SCHEMA,
    build_postings,
    filter_shared_postings,
)
from daybook.llm.count_tree import CountRTree, build_count_vectors
from daybook.llm.frames import (
    join_to_documents,
    flat_map,
    select_versioned_texts,
    checkpoint_to_storage,
    stored_steps,
)
from daybook.llm.linking import Similarity, link_cells, pair_cells, add_set_ids
from daybook.llm.words import (
    NEAR_DUPLICATE_THRESHOLD,
    SHINGLE_WORDS,
    compute_shingle_sets,
)
from daybook.operators.graphs import connected_components_by_min_node
from daybook.operators.joins import reshuffle_for_skew_join

# Number of frequent shingles to sort last. Any order gives the same result; this one keeps boilerplate out of cells.
_MAX_COMMON_SHINGLES = 250_000
# Extend each prefix by one shingle per this many, so that a few chance matches do not produce a candidate.
_SHINGLES_PER_SPARE = 25


class JaccardJoin(NamedTuple):
    """Result of a Jaccard self-join.

    `documents` has one (doc_id, n_shingles, representative) row per id; identical sets share a representative.

    `links` has verified (source, target, jaccard) edges between representatives. It holds enough edges to connect
    every similar pair, but not all such pairs, whose count is quadratic in the size of a group.
    """

    documents: DataFrame
    links: DataFrame

    def components(self) -> DataFrame:
        """Return (doc_id, n_shingles, component_id), labeling each connected component with its minimum doc_id."""
        component_ids = connected_components_by_min_node(
            self.links.select("source", "target")
        ).toDF("representative", "component_id")
        return self.documents.join(component_ids, "representative", "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "representative").alias("component_id"),
        )


class SimilarPairs(JaccardJoin):
    """A join result whose `links` contain every similar pair of representatives exactly once."""

    def link_counts(self) -> DataFrame:
        """Return (doc_id, n_links): the number of other documents similar to each one, including exact duplicates."""
        group_sizes = self.documents.groupBy("representative").agg(
            F.count("*").alias("copies")
        )
        symmetric_edges = self.links.select("source", "target").union(
            self.links.select("target", "source")
        )
        neighbor_counts = symmetric_edges.join(
            reshuffle_for_skew_join(group_sizes.toDF("target", "copies")), "target"
        ).select("source", "copies")
        match_counts = group_sizes.selectExpr(
            "representative", "copies - 1 AS copies"
        ).union(neighbor_counts)
        totals = match_counts.groupBy("representative").agg(
            F.sum("copies").alias("n_links")
        )
        return self.documents.join(
            reshuffle_for_skew_join(totals), "representative"
        ).select("doc_id", "n_links")


def compute_jaccard_join(
    docs: DataFrame,
    threshold: float = NEAR_DUPLICATE_THRESHOLD,
    width: int = SHINGLE_WORDS,
) -> JaccardJoin:
    """Link documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    A text with fewer than `width` words is a single shingle, and null or blank texts match nothing. Rows with a
    null id are dropped and duplicate rows count once. If an id has several texts, the one with the lowest hash is used.
    """
    return JaccardJoin(*_self_join(docs, Similarity.of(threshold), width, link_cells))


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = NEAR_DUPLICATE_THRESHOLD,
    width: int = SHINGLE_WORDS,
) -> SimilarPairs:
    """Like `compute_jaccard_join`, but return all similar pairs of distinct sets, for audits and near-duplicate counts.

    Exact duplicates are not expanded. A group of `n` distinct near-duplicates still has up to `n * (n - 1) / 2`
    links, so use `compute_jaccard_join` for deduplication.
    """
    return SimilarPairs(*_self_join(docs, Similarity.of(threshold), width, pair_cells))


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = NEAR_DUPLICATE_THRESHOLD,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop rows of `docs` that are connected to a document with a lower id, leaving the other rows unchanged."""
    components = compute_jaccard_join(docs, threshold, width).components()
    return join_to_documents(
        docs,
        checkpoint_to_storage(
            components.where("doc_id != component_id").select("doc_id")
        ),
        "left_anti",
    )


def _self_join(
    docs: DataFrame, similarity: Similarity, width: int, link_fn: Callable
) -> tuple[DataFrame, DataFrame]:
    texts = select_versioned_texts(docs)
    with stored_steps(docs.sparkSession) as materialize:
        members = materialize(_assign_cells(texts, similarity, width, materialize))
        flagged_texts = join_to_documents(
            texts,
            materialize(
                members.select("doc_id", F.lit(True).alias("is_wanted")).distinct()
            ),
        )
        schema = "doc_id long, version long, n_shingles long, digest binary, shingles array<long>"
        sets = materialize(
            add_set_ids(
                flat_map(
                    flagged_texts, partial(_compute_shingle_set_columns, width), schema
                )
            )
        )
        documents = checkpoint_to_storage(_add_representatives(sets))
        members = members.join(
            documents.where("doc_id = representative"), "doc_id"
        ).withColumnRenamed("doc_id", "node")
        links = link_fn(
            members,
            sets.select("set_id", "shingles"),
            partial(_build_tree_search, similarity),
            similarity,
        )
    return documents.select("doc_id", "n_shingles", "representative"), links


def _assign_cells(
    texts: DataFrame, similarity: Similarity, width: int, materialize: Callable
) -> DataFrame:
    """Return distinct (cell, doc_id) rows such that any two similar documents share a cell.

    A shingle's cell is the minimum doc_id among the documents that have it in their prefix, so the many
    shingles shared by a group of near-duplicates map to only a few cells.
    """
    postings_fn = partial(
        _build_prefix_postings, similarity, width, _find_common_shingles(texts, width)
    )
    shared_postings = materialize(
        filter_shared_postings(
            flat_map(
                texts.drop("version"), postings_fn, f"{POSTINGS_SCHEMA}, needed int"
            )
        )
    )
    key_stats = shared_postings.groupBy("key").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("cell")
    )
    # A similar pair shares `needed` prefix shingles, so it still shares a cell without the `needed - 1` most frequent.
    frequency_rank = F.dense_rank().over(
        Window.partitionBy("doc_id").orderBy(F.desc("holders"), "key")
    )
    ranked = shared_postings.join(reshuffle_for_skew_join(key_stats), "key").withColumn(
        "commonness", frequency_rank
    )
    return ranked.where("commonness >= needed").select("cell", "doc_id").distinct()


def _find_common_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Return the shingles that repeat most often within batches of the corpus, in ascending order of frequency."""

    def count_repeated_shingles(batch: pa.RecordBatch) -> list[np.ndarray]:
        keys, counts = np.unique(
            compute_shingle_sets(batch["text"], width).values, return_counts=True
        )
        return [keys[counts > 1], counts[counts > 1]]

    shingle_counts = (
        flat_map(texts.select("text"), count_repeated_shingles, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
    return (
        shingle_counts.orderBy(F.desc("n"), "key")
        .limit(_MAX_COMMON_SHINGLES)
        .toArrow()["key"]
        .to_numpy()[::-1]
    )


def _build_prefix_postings(
    similarity: Similarity, width: int, common: np.ndarray, batch: pa.RecordBatch
) -> list[np.ndarray]:
    sets = compute_shingle_sets(batch["text"], width)
    ranks = pd.Index(common).get_indexer(sets.values) + 1
    rarest_first = RaggedArray(
        sets.values[np.argsort(sets.owners * (len(common) + 1) + ranks, kind="stable")],
        sets.bounds,
    )
    min_overlap = similarity.least_overlap(sets.lengths)
    prefixes = rarest_first.heads(
        sets.lengths - min_overlap + 1 + sets.lengths // _SHINGLES_PER_SPARE
    )
    required_matches = 1 + min_overlap // _SHINGLES_PER_SPARE
    return [
        *build_postings(prefixes, batch["doc_id"].to_numpy()),
        required_matches[prefixes.owners],
    ]


def _compute_shingle_set_columns(width: int, batch: pa.RecordBatch) -> list:
    """Return the size of every shingle set, plus the set and its digest only for documents assigned to a cell."""
    sets = compute_shingle_sets(batch["text"], width)
    candidate_sets = sets.heads(
        sets.lengths * batch["is_wanted"].is_valid().to_numpy(zero_copy_only=False)
    )
    digests = [
        digest if size else None
        for digest, size in zip(
            candidate_sets.digests(), candidate_sets.lengths, strict=True
        )
    ]
    return [
        batch["doc_id"],
        batch["version"],
        sets.lengths,
        digests,
        candidate_sets.to_arrow(),
    ]


def _add_representatives(sets: DataFrame) -> DataFrame:
    min_version = F.min(F.struct("version", "set_id", "n_shingles", "digest")).alias(
        "chosen"
    )
    documents = sets.groupBy("doc_id").agg(min_version).select("doc_id", "chosen.*")
    candidates = documents.where("digest IS NOT NULL")
    representatives = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("representative")
    )
    singletons = documents.where("digest IS NULL").withColumn(
        "representative", F.col("doc_id")
    )
    return singletons.unionByName(
        candidates.join(reshuffle_for_skew_join(representatives), "digest")
    ).drop("digest")


def _build_tree_search(
    similarity: Similarity, tile: pa.Table, sets: RaggedArray
) -> Callable[[int], np.ndarray]:
    count_vectors = build_count_vectors(sets)
    tree = CountRTree(count_vectors)
    return lambda row: tree.search(count_vectors[row], similarity, before=row)
