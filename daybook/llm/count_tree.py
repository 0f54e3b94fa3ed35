"""An R-tree over the count vectors of sets, used to compute upper bounds on Jaccard similarity."""

import numpy as np

from daybook.llm.arrays import RaggedArray
from daybook.llm.linking import Similarity

_FANOUT = 16
_LEAST_GROUPS, _MOST_GROUPS = 64, 1024


def build_count_vectors(sets: RaggedArray) -> np.ndarray:
    """Return each set's hash counts per bucket. Using about one hash per bucket keeps the bounds tight."""
    n_buckets = int(np.clip(len(sets.values) // len(sets), _LEAST_GROUPS, _MOST_GROUPS))
    counts = np.bincount(
        sets.owners * n_buckets + sets.values % n_buckets,
        minlength=len(sets) * n_buckets,
    )
    return counts.astype(np.int32).reshape(len(sets), n_buckets)


class CountRTree:
    """A packed R-tree. Level 0 holds the points; each higher node is the bounding box of consecutive child nodes.

    Within a bucket, two sets share at most the smaller of their two counts. A query's overlap with any set in a box
    is therefore at most sum(min(query, upper corner)), and their union is at least sum(max(query, lower corner)).
    """

    def __init__(self, points: np.ndarray) -> None:
        self._rows = _compute_packing_order(points, np.arange(len(points)))
        low = high = points[self._rows]
        min_row = self._rows
        self._levels = [(low, high, min_row)]
        while len(low) > _FANOUT:
            starts = np.arange(0, len(low), _FANOUT)
            low = np.minimum.reduceat(low, starts)
            high = np.maximum.reduceat(high, starts)
            min_row = np.minimum.reduceat(min_row, starts)
            self._levels.append((low, high, min_row))

    def search(
        self, query: np.ndarray, similarity: Similarity, before: int
    ) -> np.ndarray:
        """Return row indices below `before` whose upper bound meets the similarity threshold, highest bound first."""
        nodes = np.zeros(1, dtype=np.int64)
        for low, high, min_row in reversed(self._levels):
            nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            nodes = nodes[nodes < len(low)]
            nodes = nodes[min_row[nodes] < before]
            overlaps = np.minimum(high[nodes], query).sum(axis=1)
            unions = np.maximum(low[nodes], query).sum(axis=1)
            is_candidate = similarity.is_reached(overlaps, unions)
            nodes = nodes[is_candidate]
        return self._rows[
            nodes[
                np.argsort(unions[is_candidate] / overlaps[is_candidate], kind="stable")
            ]
        ]


def _compute_packing_order(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Order rows by recursively splitting on the highest-variance dimension, which keeps bounding boxes small."""
    if len(rows) <= _FANOUT:
        return rows
    subset = points[rows]
    rows = rows[np.argsort(subset[:, subset.var(axis=0).argmax()], kind="stable")]
    split = 1 << (len(rows) - 1).bit_length() - 1
    return np.concatenate(
        [
            _compute_packing_order(points, rows[:split]),
            _compute_packing_order(points, rows[split:]),
        ]
    )
