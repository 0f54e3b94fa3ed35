"""Substring deduplication: remove paragraphs and passages that also appear in an earlier document.

Candidate paragraphs are found by MinHash LSH banding. Pairs that collide in a band are verified by exact Jaccard
similarity and grouped into connected components, and each component is kept only in its earliest document.
A passage pasted into a longer paragraph leaves the two paragraphs dissimilar; the `passages` module handles that case.

See `daybook.llm` for how null ids, duplicate rows, extra columns and empty tables are handled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import RaggedArray, is_in_sorted, mix64
from daybook.llm.collisions import (
    POSTINGS_SCHEMA,
    build_postings,
    filter_shared_postings,
)
from daybook.llm.frames import (
    annotate,
    join_to_documents,
    flat_map,
    select_versioned_texts,
    broadcast_if_under_limit,
    checkpoint_to_storage,
    stored_steps,
)
from daybook.llm.linking import Similarity, link_cells, add_set_ids
from daybook.llm.passages import AnchorSelector, find_repeated_passages
from daybook.llm.spans import SPANS_TYPE, remove_spans, merge_spans, to_span_lists
from daybook.llm.words import (
    NEAR_DUPLICATE_THRESHOLD,
    SHINGLE_WORDS,
    TokenizedTexts,
    shingles,
)
from daybook.operators.graphs import connected_components
from daybook.operators.joins import reshuffle_for_skew_join
from daybook.operators.reshape import union_all


@dataclass(frozen=True)
class MinHashBanding:
    """LSH banding of a MinHash signature with `bands * rows` values. Two sets collide if any band matches in full."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int) -> MinHashBanding:
        """Return the banding with the fewest false positives among those that achieve `recall` at `threshold`."""
        similarity_grid = np.linspace(0, threshold, 200)
        configs = (
            cls(bands, rows)
            for rows in range(1, max_hashes + 1)
            for bands in range(1, max_hashes // rows + 1)
        )
        feasible_configs = [
            config for config in configs if config.collision_chance(threshold) >= recall
        ]
        if not feasible_configs:
            raise ValueError(
                f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}."
            )
        return min(
            feasible_configs,
            key=lambda config: math.fsum(config.collision_chance(similarity_grid)),
        )

    def collision_chance(self, similarity: float | np.ndarray) -> float | np.ndarray:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, hashes: RaggedArray) -> np.ndarray:
        """Return one row of band keys per list in `hashes`. Every list must be non-empty."""
        multipliers = (
            mix64(np.arange(1, self.bands * self.rows + 1)).reshape(
                self.bands, self.rows
            )
            | 1
        )
        keys = np.zeros((self.bands, len(hashes)), dtype=np.int64)
        for band, band_multipliers in enumerate(multipliers):
            for multiplier in band_multipliers:
                keys[band] = mix64(
                    keys[band]
                    + np.minimum.reduceat(
                        hashes.values * multiplier, hashes.bounds[:-1]
                    )
                )
        return keys.T


@dataclass(frozen=True)
class _ParagraphBatch:
    """Row index, word offset, word count, shingles and band keys of each line in a batch with at least `min_words` words."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    shingles: RaggedArray
    keys: np.ndarray

    @classmethod
    def of(
        cls, words: TokenizedTexts, banding: MinHashBanding, min_words: int, width: int
    ) -> _ParagraphBatch:
        ends = np.searchsorted(
            words.starts, np.flatnonzero(words.utf8.values == ord("\n"))
        )
        lengths = np.diff(ends, prepend=0)
        starts = (ends - lengths)[lengths >= min_words]
        lengths = lengths[lengths >= min_words]
        rows = np.searchsorted(words.hashes.bounds, starts, side="right") - 1
        shingle_hashes = shingles(words.hashes.slices(starts, lengths), width)
        return cls(
            rows,
            starts - words.hashes.bounds[rows],
            lengths,
            shingle_hashes,
            banding.keys(shingle_hashes),
        )


def remove_repeated_paragraphs(
    docs: DataFrame,
    threshold: float = NEAR_DUPLICATE_THRESHOLD,
    width: int = SHINGLE_WORDS,
    min_words: int = 32,
    passage_words: int = 50,
    recall: float = 0.995,
    max_hashes: int = 48,
) -> DataFrame:
    """Remove duplicate text from `docs`, adding `n_removed_words` and `removed_spans` (original code point offsets).

    A paragraph is a line of at least `min_words` words. It is removed if a chain of pairs with similarity of at least
    `threshold` connects it to a paragraph in a document with a lower id. Pairs exactly at the threshold are found with
    probability `recall`, more similar pairs with higher probability, and identical pairs always. A passage that
    appears verbatim in a document with a lower id is removed regardless of paragraph boundaries: always if it has
    at least `passage_words` words, and never if it has fewer than `min_words`.

    Duplicates within a single document are kept. A text with nothing to remove, such as a null or empty text, is
    unchanged, and a text with everything removed becomes empty.
    """
    anchoring = AnchorSelector(min_words, passage_words)
    banding = MinHashBanding.tuned(threshold, recall, max_hashes)
    find_paragraphs = partial(
        _ParagraphBatch.of, banding=banding, min_words=min_words, width=width
    )
    texts = select_versioned_texts(docs)
    with stored_steps(docs.sparkSession) as materialize:
        postings = flat_map(
            texts.drop("version"),
            partial(_build_candidate_postings, find_paragraphs, anchoring),
            POSTINGS_SCHEMA,
        )
        shared_keys = materialize(
            filter_shared_postings(postings)
            .groupBy("doc_id")
            .agg(F.collect_set("key").alias("shared_keys"))
        )
        candidate_docs = materialize(
            join_to_documents(texts, shared_keys.select("doc_id"), "left_semi").join(
                shared_keys, "doc_id"
            )
        )
        duplicate_span_dfs = [
            materialize(find_repeated_passages(candidate_docs, anchoring, materialize)),
            materialize(
                _find_duplicate_paragraphs(
                    candidate_docs,
                    find_paragraphs,
                    Similarity.of(threshold),
                    materialize,
                )
            ),
        ]
        spans = F.collect_set(F.struct("start", "end")).alias("removed_spans")
        removals = (
            union_all(*duplicate_span_dfs).groupBy("doc_id", "version").agg(spans)
        )
        removals = checkpoint_to_storage(
            annotate(
                removals,
                _merge_batch_spans,
                f"removed_spans {SPANS_TYPE}",
                spans=F.col("removed_spans"),
            )
        )
    schema = f"text string, n_removed_words long, removed_spans {SPANS_TYPE}"
    inputs = {"text": F.col("text").cast("string"), "spans": F.col("removed_spans")}
    return annotate(
        join_to_documents(docs, removals), _remove_batch_spans, schema, **inputs
    )


def _build_candidate_postings(
    find_paragraphs: Callable, anchoring: AnchorSelector, batch: pa.RecordBatch
) -> list[np.ndarray]:
    words = TokenizedTexts.of(batch["text"])
    paragraphs = find_paragraphs(words)
    anchors = anchoring.anchors(words)
    rows = np.concatenate(
        [np.repeat(paragraphs.rows, paragraphs.keys.shape[1]), anchors.rows]
    )
    keys = np.concatenate([paragraphs.keys.ravel(), anchors.keys])[
        np.argsort(rows, kind="stable")
    ]
    keys_by_doc = RaggedArray.of_lengths(keys, np.bincount(rows, minlength=len(batch)))
    return build_postings(keys_by_doc.as_sets(), batch["doc_id"].to_numpy())


def _find_duplicate_paragraphs(
    candidate_docs: DataFrame,
    find_paragraphs: Callable,
    similarity: Similarity,
    materialize: Callable,
) -> DataFrame:
    """Return (doc_id, version, start, end) word spans of paragraphs whose component first occurs in an earlier document."""
    schema = "doc_id long, version long, start int, end int, node binary, shingles array<long>, keys array<long>"
    colliding = flat_map(
        candidate_docs, partial(_extract_colliding_paragraphs, find_paragraphs), schema
    )
    paragraphs = materialize(
        add_set_ids(colliding).withColumn("n_shingles", F.size("shingles"))
    )
    # Deduplicate identical paragraphs into one node, and merge buckets with the same minimum set_id into one cell.
    representative_ids = materialize(
        paragraphs.groupBy("node").agg(F.min("set_id").alias("set_id")).select("set_id")
    )
    nodes = paragraphs.join(broadcast_if_under_limit(representative_ids), "set_id")
    buckets = nodes.select("set_id", F.explode("keys").alias("key"))
    cells = (
        buckets.groupBy("key")
        .agg(F.min("set_id").alias("cell"), F.count("*").alias("size"))
        .where("size > 1")
    )
    members = (
        buckets.join(reshuffle_for_skew_join(cells), "key")
        .select("cell", "set_id")
        .distinct()
        .join(paragraphs, "set_id")
    )
    links = link_cells(
        members,
        paragraphs.select("set_id", "shingles", "keys"),
        _build_band_search,
        similarity,
    )

    clustered = paragraphs.join(
        connected_components(links.select("source", "target")), "node", "left"
    ).select(
        "doc_id",
        "version",
        "start",
        "end",
        F.coalesce("component", "node").alias("component"),
    )
    earliest_docs = clustered.groupBy("component").agg(F.min("doc_id").alias("keeper"))
    return (
        clustered.join(reshuffle_for_skew_join(earliest_docs), "component")
        .where("doc_id > keeper")
        .drop("component", "keeper")
    )


def _extract_colliding_paragraphs(
    find_paragraphs: Callable, batch: pa.RecordBatch
) -> list:
    paragraphs = find_paragraphs(TokenizedTexts.of(batch["text"]))
    keys = RaggedArray.of_lengths(
        paragraphs.keys.ravel(), np.full(len(paragraphs.keys), paragraphs.keys.shape[1])
    )
    shared_keys = np.sort(RaggedArray.from_arrow(batch["shared_keys"]).values)
    colliding = np.flatnonzero(keys.totals(is_in_sorted(keys.values, shared_keys)))
    rows = paragraphs.rows[colliding]
    starts = paragraphs.starts[colliding]
    sets = paragraphs.shingles.take(colliding).as_sets()
    location_cols = [
        batch["doc_id"].take(rows),
        batch["version"].take(rows),
        starts,
        starts + paragraphs.lengths[colliding],
    ]
    return [
        *location_cols,
        sets.digests(),
        sets.to_arrow(),
        keys.take(colliding).to_arrow(),
    ]


def _build_band_search(
    tile: pa.Table, sets: RaggedArray
) -> Callable[[int], np.ndarray]:
    keys = RaggedArray.from_arrow(tile["keys"]).values.reshape(len(tile), -1)

    def find_colliding_rows(row: int) -> np.ndarray:
        n_matching_bands = (keys[:row] == keys[row]).sum(axis=1)
        return np.argsort(-n_matching_bands, kind="stable")[
            : np.count_nonzero(n_matching_bands)
        ]

    return find_colliding_rows


def _merge_batch_spans(batch: pa.RecordBatch) -> list[list]:
    return [[merge_spans(spans) for spans in to_span_lists(batch["spans"])]]


def _remove_batch_spans(batch: pa.RecordBatch) -> list[list]:
    texts = batch["text"].to_pylist()
    counts = [0] * len(batch)
    removed_spans = [[]] * len(batch)
    rows = np.flatnonzero(batch["spans"].is_valid())
    words = TokenizedTexts.of(batch["text"].take(rows))
    for index, (row, word_spans) in enumerate(
        zip(rows, to_span_lists(batch["spans"].take(rows)), strict=True)
    ):
        counts[row] = sum(end - start for start, end in word_spans)
        removed_spans[row] = words.character_spans(index, word_spans)
        texts[row] = remove_spans(texts[row], removed_spans[row])
    return [texts, counts, removed_spans]
