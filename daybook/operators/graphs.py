"""Graph algorithms whose iteration count is logarithmic in the path length."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import reshuffle_for_skew_join
from daybook.operators.reuse import materialize, materialize_and_count

# Number of edges a task processes at a time, which bounds its memory use.
EDGES_PER_CHUNK_CONF = "spark.daybook.shareEdges"
_DEFAULT_EDGES_PER_CHUNK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for undirected (source, target) edges. A component's ID is one of its nodes.

    Each iteration contracts every node into the lowest-ranked node it is connected to within any single
    chunk of edges, then relabels the edges. Ranks are rehashed on each iteration so that long chains
    shrink by a constant factor. A high-degree node's edges can be spread across chunks, so it does not
    become a hot key. The final iteration is the one whose edges fit in a single chunk.
    """
    edges_per_chunk = int(
        edges.sparkSession.conf.get(EDGES_PER_CHUNK_CONF, str(_DEFAULT_EDGES_PER_CHUNK))
    )
    contract_chunks = partial(_contract_edge_chunks, edges_per_chunk)
    edges, edge_count = materialize_and_count(
        edges.toDF("source", "target").where("source != target")
    )
    schema = edges.toDF("node", "component").schema
    mappings = []
    while edge_count:
        seed = F.lit(len(mappings))
        ranked_edges = edges.select(
            "*", F.xxhash64(seed, "source"), F.xxhash64(seed, "target")
        )
        if edge_count <= edges_per_chunk:
            mappings.append(
                materialize(
                    ranked_edges.coalesce(1).mapInArrow(contract_chunks, schema)
                )
            )
            break
        local_components = ranked_edges.mapInArrow(contract_chunks, schema)
        lowest_ranked = F.min_by(
            "component", F.struct(F.xxhash64(seed, "component"), "component")
        )
        mapping = materialize(
            local_components.groupBy("node").agg(lowest_ranked.alias("component"))
        )
        mappings.append(mapping)
        edges, edge_count = materialize_and_count(
            edges.join(mapping.toDF("source", "one"), "source")
            .join(mapping.toDF("target", "other"), "target")
            .where("one != other")
            .selectExpr("least(one, other) AS source", "greatest(one, other) AS target")
            .distinct()
        )
    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined_df = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = materialize(
            joined_df.selectExpr("node", "coalesce(final, component) AS component")
        )
    return components


def connected_components_by_min_node(edges: DataFrame) -> DataFrame:
    """Like `connected_components`, using each component's minimum node as its ID."""
    components = connected_components(edges)
    min_nodes = components.groupBy("component").agg(F.min("node").alias("least"))
    return components.join(reshuffle_for_skew_join(min_nodes), "component").selectExpr(
        "node", "least AS component"
    )


def _contract_edge_chunks(
    share_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk, edge_count = [], 0
    for batch in batches:
        chunk.append(batch)
        edge_count += len(batch)
        if edge_count >= share_edges:
            yield _find_local_components(pa.Table.from_batches(chunk))
            chunk, edge_count = [], 0
    if edge_count:
        yield _find_local_components(pa.Table.from_batches(chunk))


def _find_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in this chunk of edges to the lowest-ranked node of its connected component."""
    sources, targets, source_ranks, target_ranks = edges.columns
    endpoints = pa.concat_arrays(sources.chunks + targets.chunks).dictionary_encode()
    ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
    ranks[endpoints.indices] = np.concatenate([source_ranks, target_ranks])
    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    src, dst = np.split(np.argsort(rank_order)[endpoints.indices], 2)

    root = np.arange(len(nodes))
    while (src != dst).any():
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        src, dst = root[src], root[dst]
    return pa.record_batch([nodes, nodes.take(root)], names=["node", "component"])


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Return (node, end, hops) for directed (node, next) edges with at most one outgoing edge per node.

    `end` is the first reachable node with no outgoing edge. Both `end` and `hops` are null for a path
    that enters a cycle. Pointer jumping doubles the distance covered on each iteration, so if no path
    terminates in an iteration, all remaining paths lead into cycles.
    """
    edges = edges.toDF("node", "end")
    non_terminals = edges.selectExpr("node AS end", "true AS is_open")
    paths, open_count = materialize_and_count(
        edges.join(non_terminals, "end", "left").selectExpr(
            "node", "end", "1L AS hops", "is_open IS TRUE AS is_open"
        ),
        "is_open",
    )
    prev_open_count = None
    while open_count not in (0, prev_open_count):
        next_paths = paths.toDF("end", "next_end", "next_hops", "next_is_open")
        extended_paths = (
            paths.where("is_open")
            .join(next_paths, "end")
            .selectExpr(
                "node",
                "next_end AS end",
                "hops + next_hops AS hops",
                "next_is_open AS is_open",
            )
        )
        prev_open_count = open_count
        paths, open_count = materialize_and_count(
            paths.where("NOT is_open").union(extended_paths), "is_open"
        )
    return paths.selectExpr(
        "node", "IF(is_open, NULL, end) AS end", "IF(is_open, NULL, hops) AS hops"
    )
