"""Clustering of similar sets into connected components by verifying candidates within cells of any size.

A cell is a group of sets to search for similar pairs. Finding components does not require listing every pair. Each
task processes a tile (a bounded-size subset of a cell), verifies only pairs that are not yet connected, and returns
a spanning forest. An oversized cell is first hash-partitioned into disjoint tiles, which connects most of a group of
near-duplicates at linear cost. Only the sets outside the cell's largest component are then compared with all
others, so no connection is missed.

Use `pair_cells` to get every similar pair rather than just the components; its cost grows with the number of pairs.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import RaggedArray, is_in_sorted
from daybook.llm.frames import (
    broadcast_if_under_limit,
    checkpoint_to_storage,
    stored_steps,
)
from daybook.operators.graphs import connected_components
from daybook.operators.joins import reshuffle_for_skew_join

TILE_SETS_CONF = "spark.daybook.tileSets"
_DEFAULT_TILE_SETS = 500
# Larger sets occupy multiple slots, which bounds a tile's size in bytes as well as rows.
_SHINGLES_PER_SLOT = 2000
_INITIAL_CANDIDATES = 4

# Given a tile and its sets, returns a function mapping a row index to the earlier rows that may be similar to it.
CandidateSearch = Callable[[pa.Table, RaggedArray], Callable[[int], np.ndarray]]


@dataclass(frozen=True)
class Similarity:
    """A Jaccard threshold, evaluated with integer arithmetic so that pairs exactly at the threshold match."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, threshold: float) -> "Similarity":
        if not 0 < threshold <= 1:
            raise ValueError(
                f"A similarity threshold lies above 0 and at most at 1, not at {threshold}."
            )
        return cls(*Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio())

    def is_reached(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        return overlap * self.denominator >= union * self.numerator

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap of a set of this size with any similar set, which is also that set's minimum size."""
        return -(-size * self.numerator // self.denominator)


def add_set_ids(sets: DataFrame) -> DataFrame:
    """Add a unique `set_id` so identical sets can be deduplicated without shuffling them. Materialize before use."""
    return sets.withColumn("set_id", F.monotonically_increasing_id())


def link_cells(
    members: DataFrame, sets: DataFrame, search: CandidateSearch, similarity: Similarity
) -> DataFrame:
    """Return verified (source, target, jaccard) edges connecting every similar pair that `search` finds within a cell.

    `members` has distinct (cell, node, set_id, n_shingles) rows. `sets` must be materialized and have one row per
    `set_id`, with its `shingles` in ascending order and any other columns that `search` reads.
    """
    spark = members.sparkSession
    tile_capacity = int(spark.conf.get(TILE_SETS_CONF, str(_DEFAULT_TILE_SETS)))

    def find_links(assignments: DataFrame) -> DataFrame:
        return _link_tiles(
            assignments,
            sets,
            lambda tile: _find_spanning_links(tile, search, similarity),
        )

    with stored_steps(spark) as materialize:
        members = materialize(_add_slot_counts(members, tile_capacity))
        assignments = materialize(
            _drop_singleton_cells(members).withColumn(
                "tile", _assign_block(F.col("load"), tile_capacity)
            )
        )
        links = checkpoint_to_storage(
            find_links(assignments.withColumn("known", F.col("node")))
        )
        oversized = assignments.where(F.col("load") > tile_capacity)
        if oversized.isEmpty():
            return links
        clustered = oversized.join(
            connected_components(links.select("source", "target")), "node", "left"
        )
        clustered = materialize(
            clustered.select(
                *members.columns, F.coalesce("component", "node").alias("known")
            )
        )
        return links.union(
            checkpoint_to_storage(
                find_links(
                    materialize(_assign_cross_class_tiles(clustered, tile_capacity))
                )
            )
        )


def pair_cells(
    members: DataFrame, sets: DataFrame, search: CandidateSearch, similarity: Similarity
) -> DataFrame:
    """Like `link_cells`, but return every similar pair exactly once, with the lower node as the source.

    Each pair of blocks in a cell is compared in its own tile. This bounds memory per task, but the work, and
    potentially the output, is quadratic in the cell size.
    """
    spark = members.sparkSession
    tile_capacity = int(spark.conf.get(TILE_SETS_CONF, str(_DEFAULT_TILE_SETS)))
    own_block = _assign_block(F.col("load"), tile_capacity).alias("own")
    paired_block = F.explode(
        F.sequence(F.lit(0), F.ceil(F.col("load") / tile_capacity) - 1)
    ).alias("met")
    with stored_steps(spark) as materialize:
        assignments = _drop_singleton_cells(
            materialize(_add_slot_counts(members, tile_capacity))
        ).select("*", own_block, paired_block)
        assignments = materialize(
            assignments.withColumns(
                {
                    "tile": _block_pair_tile_id("own", "met"),
                    "known": F.nullif("own", "met"),
                }
            )
        )
        links = _link_tiles(
            assignments, sets, lambda tile: _find_all_links(tile, search, similarity)
        )
        endpoint_exprs = (
            "least(source, target) AS source",
            "greatest(source, target) AS target",
        )
        return checkpoint_to_storage(
            links.selectExpr(*endpoint_exprs, "jaccard").distinct()
        )


def _add_slot_counts(members: DataFrame, tile_capacity: int) -> DataFrame:
    slot_count = F.least(
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT), F.lit(tile_capacity)
    )
    return members.select("cell", "node", "set_id", slot_count.alias("room"))


def _drop_singleton_cells(members: DataFrame) -> DataFrame:
    """Keep cells with more than one member, adding the cell's total slot count to each row as `load`."""
    cell_stats = (
        members.groupBy("cell")
        .agg(F.count("*").alias("size"), F.sum("room").alias("load"))
        .where("size > 1")
    )
    return members.join(reshuffle_for_skew_join(cell_stats), "cell")


def _link_tiles(
    assignments: DataFrame, sets: DataFrame, link_tile: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    node_type = assignments.schema["node"].dataType.simpleString()
    tiled_sets = sets.join(
        broadcast_if_under_limit(
            assignments.select("cell", "tile", "node", "set_id", "known")
        ),
        "set_id",
    ).drop("set_id")
    schema = f"source {node_type}, target {node_type}, jaccard double"
    return tiled_sets.groupBy("cell", "tile").applyInArrow(link_tile, schema)


def _block_pair_tile_id(left_col: str, right_col: str) -> Column:
    """Return the tile id for an unordered pair of blocks."""
    return F.shiftleft(F.least(left_col, right_col), 32) + F.greatest(
        left_col, right_col
    )


def _assign_block(load: Column, tile_capacity: int) -> Column:
    """Hash-partition the members of a cell into blocks, salting by cell so that each cell is split differently."""
    return F.pmod(F.xxhash64("cell", "node"), F.ceil(load / tile_capacity))


def _assign_cross_class_tiles(members: DataFrame, tile_capacity: int) -> DataFrame:
    """Assign tiles that pair each block outside a cell's core (its largest component) with every block of the cell."""
    cell_stats = (
        members.groupBy("cell", "known")
        .agg(F.sum("room").alias("load"))
        .groupBy("cell")
        .agg(
            F.max(F.struct("load", "known")).alias("core"),
            (F.sum("load") - F.max("load")).alias("stray_load"),
        )
        .where("stray_load > 0")
    )
    is_non_core = F.col("known") != F.col("core.known")
    non_core_load = F.col("stray_load")
    core_load = F.col("core.load")
    n_non_core_blocks = F.ceil(non_core_load / tile_capacity)
    own_block = F.when(
        is_non_core, _assign_block(non_core_load, tile_capacity)
    ).otherwise(n_non_core_blocks + _assign_block(core_load, tile_capacity))
    n_paired_blocks = n_non_core_blocks + F.when(
        is_non_core, F.ceil(core_load / tile_capacity)
    ).otherwise(0)
    return (
        members.join(reshuffle_for_skew_join(cell_stats), "cell")
        .select(
            *members.columns,
            own_block.alias("own"),
            F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)).alias("met"),
        )
        .withColumn("tile", _block_pair_tile_id("own", "met"))
    )


def _find_spanning_links(
    tile: pa.Table, search: CandidateSearch, similarity: Similarity
) -> pa.Table:
    labels = tile["known"].combine_chunks().dictionary_encode().indices.to_numpy()
    # Sort the largest known component first: its members do not need to be compared with each other.
    is_non_core = labels != np.bincount(labels).argmax()
    order = np.argsort(is_non_core, kind="stable")
    tile, labels = tile.take(order), labels[order]
    sets = RaggedArray.from_arrow(tile["shingles"])
    find_candidates = search(tile, sets)

    links = []
    for row in range(len(tile) - is_non_core.sum(), len(tile)):
        pending = find_candidates(row)
        batch_size = _INITIAL_CANDIDATES
        while len(pending := pending[labels[pending] != labels[row]]):
            candidates = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            for matched_row, jaccard in _verify_candidates(
                sets, row, candidates, similarity
            ):
                if labels[matched_row] != labels[row]:
                    labels[labels == labels[row]] = labels[matched_row]
                    links.append((row, matched_row, jaccard))
    return _build_edge_table(tile, links)


def _find_all_links(
    tile: pa.Table, search: CandidateSearch, similarity: Similarity
) -> pa.Table:
    """Return the similar pairs in a tile.

    In a two-block tile, `known` identifies each row's block, and pairs within a block are left to that block's own tile.
    """
    block_ids = (
        tile["known"].to_numpy() if tile["known"][0].is_valid else np.arange(len(tile))
    )
    sets = RaggedArray.from_arrow(tile["shingles"])
    find_candidates = search(tile, sets)
    links = []
    for row in range(len(tile)):
        candidates = find_candidates(row)
        if len(candidates := candidates[block_ids[candidates] != block_ids[row]]):
            links += [
                (row, *match)
                for match in _verify_candidates(sets, row, candidates, similarity)
            ]
    return _build_edge_table(tile, links)


def _verify_candidates(
    sets: RaggedArray, row: int, candidates: np.ndarray, similarity: Similarity
) -> list[tuple[int, float]]:
    """Return (row index, Jaccard similarity) for each candidate whose set is similar to the set at `row`."""
    candidate_sets = sets.take(candidates)
    overlaps = candidate_sets.totals(is_in_sorted(candidate_sets.values, sets[row]))
    unions = len(sets[row]) + candidate_sets.lengths - overlaps
    is_match = similarity.is_reached(overlaps, unions)
    return list(
        zip(
            candidates[is_match].tolist(),
            (overlaps[is_match] / unions[is_match]).tolist(),
            strict=True,
        )
    )


def _build_edge_table(tile: pa.Table, links: list[tuple[int, int, float]]) -> pa.Table:
    *endpoints, jaccards = zip(*links, strict=True) if links else [()] * 3
    source, target = (
        tile["node"].take(pa.array(rows, pa.int64())) for rows in endpoints
    )
    return pa.table(
        {
            "source": source,
            "target": target,
            "jaccard": pa.array(jaccards, pa.float64()),
        }
    )
