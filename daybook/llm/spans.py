"""Utilities for text spans, represented as half-open (start, end) intervals."""

from collections.abc import Iterable, Sequence
from itertools import islice

import pyarrow as pa

Span = tuple[int, int]
SPANS_TYPE = "array<struct<start: int, end: int>>"


def to_span_lists(column: pa.ListArray) -> list[list[Span]]:
    """Convert a `SPANS_TYPE` column to one list of spans per row. Null rows become empty lists."""
    spans = zip(
        *(field.to_numpy().tolist() for field in column.flatten().flatten()),
        strict=True
    )
    return [
        list(islice(spans, count))
        for count in column.value_lengths().fill_null(0).to_numpy()
    ]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort the spans and merge those that overlap or are adjacent."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def remove_spans(text: str, spans: Sequence[Span]) -> str:
    """Remove the given sorted, disjoint spans from the text.

    Of the whitespace on either side of a removed span, the side with more line breaks is kept. Neither side is kept
    if the span is at the start or end of the text.
    """
    whitespace = " \t\n\v\f\r"
    starts = [0, *(end for _, end in spans)]
    ends = [*(start for start, _ in spans), len(text)]
    parts, separators = [], []
    for start, end in zip(starts, ends, strict=True):
        segment = text[start:end]
        left_stripped = segment.lstrip(whitespace) if start else segment
        stripped = (
            left_stripped.rstrip(whitespace) if end < len(text) else left_stripped
        )
        separators.append(segment[: len(segment) - len(left_stripped)])
        if stripped:
            parts += [
                (
                    max(separators, key=lambda sep: (sep.count("\n"), len(sep)))
                    if parts
                    else ""
                ),
                stripped,
            ]
            separators = [left_stripped[len(stripped) :]]
    return "".join(parts)
