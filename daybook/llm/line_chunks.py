"""Line deduplication using content-defined chunking.

Removing every duplicate line would also remove headings, closing braces and short replies. Instead, lines are
grouped into chunks of two or more, and a chunk is removed only if it repeats in full. Each boundary depends only
on the few lines around it, so the same lines are split at the same points regardless of their offset in the text.

These boundaries rarely align with the edges of a short block, such as a header or footer, so every pair of
consecutive non-blank lines is also a chunk. The pairs overlap and together cover a repeated run in any context.

See `daybook.llm` for how null ids, duplicate rows, extra columns and empty tables are handled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import (
    RaggedArray,
    hash_spans,
    rolling_hashes,
    sliding_window_min,
)
from daybook.llm.frames import (
    annotate,
    join_to_documents,
    flat_map,
    select_versioned_texts,
    checkpoint_to_storage,
    stored_steps,
)
from daybook.llm.spans import SPANS_TYPE, Span, merge_spans, to_span_lists
from daybook.llm.words import WHITESPACE_TOKEN_PATTERN, match_bytes, encode_utf8_lines
from daybook.operators.joins import reshuffle_for_skew_join
from daybook.operators.reuse import evaluate_once

_CHUNK_LOCATION_COLUMNS = ["doc_id", "version", "start", "end"]


def line_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1, with_pairs: bool = False
) -> DataFrame:
    """Return (doc_id, version, start, end, key) for each non-blank multi-line chunk. Line numbers are zero-based.

    A rolling hash is computed over the hashes of `window` lines. A new chunk starts at the last line of a window
    whose hash is lower than those of the `radius` windows on each side, giving an average chunk size of
    `2 * radius + 1` lines. Lines end at line feeds; all other bytes, including carriage returns, are part of the line.

    `with_pairs` adds a chunk from each non-blank line to the next, including any blank lines between them.
    """
    if window < 1 or radius < 1:
        raise ValueError("The window and the radius are at least one line each.")
    schema = "doc_id long, version long, start int, end int, key long"
    return flat_map(
        select_versioned_texts(docs),
        partial(_split_into_chunks, window, radius, with_pairs),
        schema,
    )


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1
) -> DataFrame:
    """Remove duplicate chunks from `docs`, adding `n_removed_lines` and `removed_lines` (original line spans).

    Among byte-identical chunks, the first by document id and line number is kept. Hashes only select which chunks
    to compare. A text with nothing to remove, such as a null or single-line text, is unchanged, and a text with
    every line removed becomes empty.

    A repeated run with at least two non-blank lines is always removed, from its first non-blank line to its last.
    The earlier occurrence must end before the later one begins, so the first two of four or more consecutive
    identical lines are kept, unless they also occurred earlier.
    """
    with stored_steps(docs.sparkSession) as materialize:
        chunks = materialize(line_chunks(docs, window, radius, True))
        repeated_keys = chunks.groupBy("key").count().where("count > 1")
        candidates = materialize(
            _collect_spans_by_document(
                chunks.join(reshuffle_for_skew_join(repeated_keys), "key", "left_semi"),
                "chunks",
            )
        )
        bodies = _explode_chunk_bodies(
            join_to_documents(select_versioned_texts(docs), candidates, "inner")
        )
        first_occurrences = (
            bodies.groupBy("body")
            .agg(F.min(F.struct(*_CHUNK_LOCATION_COLUMNS)).alias("first"))
            .select("first.*")
        )
        duplicates = candidates.select("doc_id", "version", F.inline("chunks")).join(
            first_occurrences, _CHUNK_LOCATION_COLUMNS, "left_anti"
        )
        removals = checkpoint_to_storage(
            _collect_spans_by_document(duplicates, "removed_lines")
        )
    schema = f"text string, n_removed_lines long, removed_lines {SPANS_TYPE}"
    inputs = {"text": F.col("text").cast("string"), "spans": F.col("removed_lines")}
    return annotate(join_to_documents(docs, removals), _cut, schema, **inputs)


def _split_into_chunks(
    window: int, radius: int, with_pairs: bool, batch: pa.RecordBatch
) -> list:
    utf8 = encode_utf8_lines(batch["text"])
    line_ends = np.flatnonzero(utf8.values == ord("\n"))
    line_starts = np.concatenate([[0], line_ends[:-1] + 1])
    line_hashes = RaggedArray(
        hash_spans(utf8.values, line_starts, line_ends),
        np.searchsorted(line_starts, utf8.bounds),
    )
    rows = line_hashes.owners

    window_hashes = rolling_hashes(line_hashes.values, window)
    neighbor_mins = sliding_window_min(window_hashes, radius)
    centers = np.arange(radius, len(window_hashes) - radius)
    is_local_min = (window_hashes[centers] < neighbor_mins[centers - radius]) & (
        window_hashes[centers] < neighbor_mins[centers + 1]
    )
    is_same_doc = rows[centers - radius] == rows[centers + radius + window - 1]
    boundaries = np.union1d(
        centers[is_local_min & is_same_doc] + window - 1, line_hashes.bounds
    )

    has_words = np.logical_or.reduceat(
        match_bytes(utf8.values, WHITESPACE_TOKEN_PATTERN), line_starts
    )
    valid_chunks = np.flatnonzero(
        np.logical_or.reduceat(has_words, boundaries[:-1]) & (np.diff(boundaries) > 1)
    )
    starts = boundaries[valid_chunks]
    ends = boundaries[valid_chunks + 1]
    if with_pairs:
        non_blank_lines = np.flatnonzero(has_words)
        pair_first = non_blank_lines[:-1]
        pair_last = non_blank_lines[1:]
        chunk_ends = np.zeros(len(rows), dtype=np.int64)
        chunk_ends[starts] = ends
        is_new = (rows[pair_first] == rows[pair_last]) & (
            chunk_ends[pair_first] != pair_last + 1
        )
        starts = np.concatenate([starts, pair_first[is_new]])
        ends = np.concatenate([ends, pair_last[is_new] + 1])
    keys = hash_spans(line_hashes.values.view(np.uint8), 8 * starts, 8 * ends)
    rows = rows[starts]
    doc_offsets = line_hashes.bounds[rows]
    return [
        batch["doc_id"].take(rows),
        batch["version"].take(rows),
        starts - doc_offsets,
        ends - doc_offsets,
        keys,
    ]


def _collect_spans_by_document(chunks: DataFrame, name: str) -> DataFrame:
    return chunks.groupBy("doc_id", "version").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias(name)
    )


def _explode_chunk_bodies(texts: DataFrame) -> DataFrame:
    body_expr = (
        "array_join(slice(lines, chunk.start + 1, chunk.end - chunk.start), '\\n')"
    )
    return evaluate_once(texts, lines=F.split("text", "\n")).selectExpr(
        "doc_id",
        "version",
        f"inline(transform(chunks, chunk -> struct(chunk.start, chunk.end, {body_expr} AS body)))",
    )


def _cut(batch: pa.RecordBatch) -> list[list]:
    texts = batch["text"].to_pylist()
    counts = [0] * len(batch)
    removed_spans = to_span_lists(batch["spans"])
    for row, spans in enumerate(removed_spans):
        if duplicate_spans := set(spans):
            lines = texts[row].split("\n")
            removed_spans[row] = merge_spans(
                span
                for span in duplicate_spans
                if not _overlaps_first_occurrence(span, duplicate_spans, lines)
            )
            removed_line_nums = {
                line_num
                for start, end in removed_spans[row]
                for line_num in range(start, end)
            }
            texts[row] = "\n".join(
                line
                for line_num, line in enumerate(lines)
                if line_num not in removed_line_nums
            )
            counts[row] = len(removed_line_nums)
    return [texts, counts, removed_spans]


def _overlaps_first_occurrence(
    span: Span, duplicate_spans: set[Span], lines: list[str]
) -> bool:
    """Return whether a duplicate starts on the last line of the retained occurrence, which removal would truncate."""
    start, end = span
    prev_start = start + 1 - (end - start)
    return (
        prev_start >= 0
        and (prev_start, start + 1) not in duplicate_spans
        and lines[prev_start : start + 1] == lines[start:end]
    )
