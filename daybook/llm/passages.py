"""Detect exact duplicate passages that start or end inside a paragraph.

Each sliding window of a text is fingerprinted by a single-value MinHash, its anchor: the word n-gram with the smallest
hash. Adjacent windows usually share an anchor, so a text has few anchors, and identical windows have the same anchor
regardless of position. Each shared anchor is extended left and right while the words match its earliest occurrence.
That occurrence may contain only part of what later ones share, so windows it does not cover are compared to each other.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import (
    RaggedArray,
    is_in_sorted,
    rolling_hashes,
    mix64,
    sliding_window_min,
)
from daybook.llm.frames import join_to_documents, flat_map
from daybook.llm.words import TokenizedTexts
from daybook.operators.joins import reshuffle_for_skew_join
from daybook.operators.reshape import union_all

_INT64_MIN = np.iinfo(np.int64).min
# Context words around an anchor are shuffled as 16-bit hashes. This value marks a position outside the text.
_OUT_OF_BOUNDS_SENTINEL = 0


class Anchors(NamedTuple):
    """Parallel arrays of each anchor's row index, starting word offset within the batch, and hash."""

    rows: np.ndarray
    positions: np.ndarray
    keys: np.ndarray


@dataclass(frozen=True)
class AnchorSelector:
    """Selects anchors of `anchor_words` words such that every window of `window_words` words contains one."""

    anchor_words: int
    window_words: int

    def __post_init__(self) -> None:
        if not 0 < self.anchor_words < self.window_words:
            raise ValueError(
                "A passage that is sure to be found must be longer than the shortest one removed."
            )

    @property
    def margin(self) -> int:
        """Maximum number of words a window can extend beyond its anchor."""
        return self.window_words - self.anchor_words

    def anchors(self, words: TokenizedTexts) -> Anchors:
        keys = rolling_hashes(words.hashes.values, self.anchor_words)
        window_mins = sliding_window_min(keys, self.margin + 1)
        rows = words.hashes.owners
        is_in_one_text = rows[: len(window_mins)] == rows[self.window_words - 1 :]
        # An n-gram is the minimum of some window iff its hash equals the largest minimum of the windows containing it.
        padded = np.pad(
            np.where(is_in_one_text, window_mins, _INT64_MIN),
            self.margin,
            constant_values=_INT64_MIN,
        )
        positions = np.flatnonzero(
            keys == ~sliding_window_min(~padded, self.margin + 1)[: len(keys)]
        )
        return Anchors(rows[positions], positions, keys[positions])


def find_repeated_passages(
    candidate_docs: DataFrame, anchoring: AnchorSelector, materialize: Callable
) -> DataFrame:
    """Return (doc_id, version, start, end) word spans that also occur in a document with a lower id. Spans may overlap.

    `candidate_docs` has doc_id, version, text and `shared_keys`, the anchor hashes that also occur in other documents.
    """
    schema = "key long, check long, doc_id long, version long, start int, beside binary"
    anchors = flat_map(
        candidate_docs, partial(_extract_shared_anchors, anchoring), schema
    )
    earliest = anchors.groupBy("key", "check").agg(
        F.min(F.struct("doc_id", "start", "beside")).alias("earliest")
    )
    paired = anchors.join(
        reshuffle_for_skew_join(earliest), ["key", "check"]
    ).selectExpr("*", "doc_id > earliest.doc_id AS later")
    paired = paired.selectExpr(
        "doc_id",
        "version",
        "later",
        "start",
        "beside",
        "earliest.beside AS beside_earliest",
    )
    schema = "doc_id long, version long, later boolean, anchor int, start int, end int, is_partial boolean"
    matches = materialize(
        flat_map(
            paired.where("later OR beside != beside_earliest"),
            partial(_extend_matches, anchoring),
            schema,
        )
    )
    extended_spans = matches.where("later").select("doc_id", "version", "start", "end")
    return union_all(
        extended_spans,
        _find_repeated_windows(
            candidate_docs, matches.where("is_partial"), anchoring, materialize
        ),
    )


def _find_repeated_windows(
    candidate_docs: DataFrame,
    matches: DataFrame,
    anchoring: AnchorSelector,
    materialize: Callable,
) -> DataFrame:
    """Return windows that extend beyond their anchor's match and also occur in a document with a lower id.

    Identical windows share an anchor and thus an earliest occurrence, so if one extends beyond its match, all do.
    """
    matches_agg = F.collect_list(F.struct("anchor", "start", "end")).alias("matches")
    texts = join_to_documents(
        candidate_docs.drop("shared_keys"),
        materialize(matches.groupBy("doc_id", "version").agg(matches_agg)),
        "inner",
    )
    schema = "key long, doc_id long, version long, start int"
    windows = materialize(
        flat_map(texts, partial(_extract_unmatched_windows, anchoring), schema)
    )
    doc_id_ranges = windows.groupBy("key").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicates = windows.join(
        reshuffle_for_skew_join(doc_id_ranges.where("first < last")), "key"
    ).where("doc_id > first")
    return duplicates.select(
        "doc_id",
        "version",
        "start",
        (F.col("start") + anchoring.window_words).alias("end"),
    )


def _extract_shared_anchors(anchoring: AnchorSelector, batch: pa.RecordBatch) -> list:
    words = TokenizedTexts.of(batch["text"])
    hashes = words.hashes.values
    bounds = words.hashes.bounds
    anchors = anchoring.anchors(words)
    is_shared = is_in_sorted(
        anchors.keys, np.sort(RaggedArray.from_arrow(batch["shared_keys"]).values)
    )
    rows, positions, keys = (column[is_shared] for column in anchors)
    checksums = rolling_hashes(mix64(~hashes), anchoring.anchor_words)[positions]

    offsets = np.arange(anchoring.margin)
    context_positions = positions[:, None] + np.concatenate(
        [-1 - offsets, anchoring.anchor_words + offsets]
    )
    context_hashes = np.maximum(
        hashes.astype(np.uint16), _OUT_OF_BOUNDS_SENTINEL + 1
    ).take(context_positions, mode="clip")
    context_hashes[
        (context_positions < bounds[rows, None])
        | (context_positions >= bounds[rows + 1, None])
    ] = _OUT_OF_BOUNDS_SENTINEL
    location_columns = [
        batch["doc_id"].take(rows),
        batch["version"].take(rows),
        positions - bounds[rows],
    ]
    return [
        keys,
        checksums,
        *location_columns,
        [row.tobytes() for row in context_hashes],
    ]


def _extend_matches(anchoring: AnchorSelector, batch: pa.RecordBatch) -> list:
    context, earliest_context = (
        np.frombuffer(b"".join(batch[name].to_pylist()), dtype=np.uint16).reshape(
            -1, 2, anchoring.margin
        )
        for name in ("beside", "beside_earliest")
    )
    n_before, n_after = (
        np.logical_and.accumulate(
            (context == earliest_context) & (context != _OUT_OF_BOUNDS_SENTINEL), axis=2
        )
        .sum(axis=2)
        .T
    )
    starts = batch["start"].to_numpy()
    is_partial = n_before + n_after < (context != _OUT_OF_BOUNDS_SENTINEL).sum(
        axis=(1, 2)
    )
    spans = [starts - n_before, starts + anchoring.anchor_words + n_after]
    return [
        batch["doc_id"],
        batch["version"],
        batch["later"],
        starts,
        *spans,
        is_partial,
    ]


def _extract_unmatched_windows(
    anchoring: AnchorSelector, batch: pa.RecordBatch
) -> list:
    word_hashes = TokenizedTexts.of(batch["text"]).hashes
    matches = batch["matches"]
    width = anchoring.window_words
    rows = np.repeat(np.arange(len(batch)), matches.value_lengths().to_numpy())[:, None]
    anchors, match_starts, match_ends = (
        field.to_numpy()[:, None] for field in matches.flatten().flatten()
    )
    starts = anchors - np.arange(anchoring.margin + 1)
    is_in_text = (starts >= 0) & (starts + width <= word_hashes.lengths[rows])
    is_unmatched = (starts < match_starts) | (starts + width > match_ends)
    positions = np.unique(
        (word_hashes.bounds[rows] + starts)[is_in_text & is_unmatched]
    )
    keys = rolling_hashes(word_hashes.values, width)[positions]
    rows = word_hashes.owners[positions]
    return [
        keys,
        batch["doc_id"].take(rows),
        batch["version"].take(rows),
        positions - word_hashes.bounds[rows],
    ]
