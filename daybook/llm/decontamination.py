"""Remove benchmark items from training text by streaming the text through a suffix automaton of the items.

See `daybook.llm` for how null ids, duplicate rows, extra columns and empty tables are handled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import cache, partial
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.automaton import ROOT_STATE, SuffixAutomaton
from daybook.llm.frames import (
    annotate,
    flat_map,
    broadcast_if_under_limit,
    checkpoint_to_storage,
)
from daybook.llm.spans import SPANS_TYPE, Span, remove_spans, merge_spans, to_span_lists
from daybook.llm.words import ALPHANUMERIC_TOKEN_PATTERN, TokenizedTexts
from daybook.operators.reshape import union_all

_MATCH_COLUMN_TYPES = {
    "longest_match": "long",
    "item_ids": "array<string>",
    "removed_spans": SPANS_TYPE,
}
_MATCH_SCHEMA = ", ".join(map(" ".join, _MATCH_COLUMN_TYPES.items()))
_DIGEST_COLUMN = "_daybook_digest"


class BenchmarkIndex:
    """Index of benchmark n-grams: every `window` consecutive words of an item, or the whole item if it is shorter."""

    def __init__(self, items: pa.Table, window: int) -> None:
        hashes = TokenizedTexts.of(
            items["text"].combine_chunks(), ALPHANUMERIC_TOKEN_PATTERN
        ).hashes
        self._vocabulary = pd.Index(np.unique(hashes.values))
        sequences = [
            self._vocabulary.get_indexer(hashes[index]).tolist()
            for index in range(len(hashes))
        ]
        self._automaton = automaton = SuffixAutomaton(sequences)
        self._shortest = min(
            [window, *(len(sequence) for sequence in sequences if sequence)]
        )
        states_by_length = sorted(
            range(1, len(automaton.length)), key=automaton.length.__getitem__
        )

        # Map each state to the state of its last `window` words. A state represents at most one indexed n-gram.
        ngram_state = list(range(len(automaton.length)))
        for state in states_by_length:
            if automaton.length[automaton.link[state]] >= window:
                ngram_state[state] = ngram_state[automaton.link[state]]
        self._window_words = {}
        self._items = defaultdict(set)
        for item_id, sequence in zip(
            items["item_id"].to_pylist(), sequences, strict=True
        ):
            ngram_length = min(window, len(sequence))
            for state, match_length in automaton.longest_matches(sequence):
                if match_length >= ngram_length:
                    self._window_words[ngram_state[state]] = ngram_length
                    self._items[ngram_state[state]].add(item_id)

        # Map each state to the first state on its suffix link chain (itself included) that has an indexed n-gram.
        self._nearest = [ROOT_STATE] * len(automaton.length)
        for state in states_by_length:
            self._nearest[state] = (
                state if state in self._items else self._nearest[automaton.link[state]]
            )

    def find(
        self, tokens: TokenizedTexts
    ) -> Iterator[tuple[int, int, set[str], list[Span]]]:
        """Yield (row index, longest match length, item ids, word spans) for each text segment with a match."""
        token_ids = self._vocabulary.get_indexer(tokens.hashes.values)
        nearest = self._nearest
        link = self._automaton.link
        offsets = tokens.hashes.bounds
        for row, start, end in self._stretches(token_ids, offsets):
            longest_match, matched_states, spans = 0, set(), []
            matches = self._automaton.longest_matches(token_ids[start:end].tolist())
            for span_end, (state, match_length) in enumerate(
                matches, start - int(offsets[row]) + 1
            ):
                state = nearest[state]
                while state != ROOT_STATE:
                    if self._window_words[state] <= match_length:
                        longest_match = max(longest_match, match_length)
                        matched_states.add(state)
                        spans.append((span_end - self._window_words[state], span_end))
                    state = nearest[link[state]]
            if spans:
                yield row, longest_match, set().union(
                    *(self._items[state] for state in matched_states)
                ), spans

    def _stretches(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return (row, start, end) for each segment of in-vocabulary words that is long enough to match.

        An out-of-vocabulary word resets the automaton to its root, so no match can span one.
        """
        oov_positions = np.flatnonzero(token_ids < 0)
        starts = np.sort(np.concatenate([offsets[:-1], oov_positions + 1]))
        ends = np.sort(np.concatenate([oov_positions, offsets[1:]]))
        is_long_enough = ends - starts >= self._shortest
        rows = np.searchsorted(offsets, starts[is_long_enough], side="right") - 1
        return zip(
            rows.tolist(),
            starts[is_long_enough].tolist(),
            ends[is_long_enough].tolist(),
            strict=True,
        )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 13,
    max_coverage: float = 0.05,
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove passages that match the (item_id, text) rows of `benchmark_df` from `docs_df` and add match details.

    Words are runs of letters and digits, with A-Z lowercased. A word counts as a hit, and is removed, if it is part
    of a match of at least `window` words or of an entire shorter item. The added columns are `n_words`, `n_hit`,
    `longest_match` (in words; 0 if there are no hits), `item_ids` (sorted strings), `removed_spans` (code point
    ranges in the original text) and `contaminated`, which is true when hits cover at least `max_coverage` of the
    words and the whole document should be dropped.

    A text that is null or has no words has no hits and is unchanged. An item that is null or has no words matches
    nothing. A null item id is reported as an empty string, and items that share an id are reported once.

    An automaton needs about 150 times the size of its items in memory, so a benchmark larger than `shard_bytes` is
    hash-partitioned into shards of about that size. Each additional shard costs one more scan of the documents,
    and only the matches from that scan are checkpointed.
    """
    text = F.col("text").cast("string")
    items_df = benchmark_df.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), text
    ).distinct()
    n_shards = (
        1 + (items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // shard_bytes
    )

    def build_index(shard: int) -> BenchmarkIndex:
        return BenchmarkIndex(
            items_df.where(
                F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard
            ).toArrow(),
            window,
        )

    docs_df = _add_match_columns(docs_df, map(build_index, range(1, n_shards)))
    inputs = {"text": text} | {name: F.col(name) for name in _MATCH_COLUMN_TYPES}
    schema = f"text string, n_words long, n_hit long, {_MATCH_SCHEMA}"
    numerator, denominator = (
        Fraction(max_coverage).limit_denominator(1_000_000).as_integer_ratio()
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        F.col("n_hit") * denominator >= F.col("n_words") * numerator
    )
    return annotate(
        docs_df, partial(_match_and_remove, build_index(0)), schema, **inputs
    ).withColumn("contaminated", is_contaminated)


def _add_match_columns(
    docs_df: DataFrame, indexes: Iterable[BenchmarkIndex]
) -> DataFrame:
    """Add the `_MATCH_COLUMN_TYPES` columns with the matches from `indexes`, or nulls where there are none."""
    texts_df = docs_df.select(F.col("text").cast("string"))
    match_dfs = [
        checkpoint_to_storage(
            flat_map(
                texts_df,
                partial(_find_matches, index),
                f"{_DIGEST_COLUMN} string, {_MATCH_SCHEMA}",
            )
        )
        for index in indexes
    ]
    if not match_dfs:
        return docs_df.withColumns(
            {
                name: F.lit(None).cast(data_type)
                for name, data_type in _MATCH_COLUMN_TYPES.items()
            }
        )
    array_aggs = (
        F.flatten(F.collect_set(name)).alias(name)
        for name in ("item_ids", "removed_spans")
    )
    matches_by_digest_df = checkpoint_to_storage(
        union_all(*match_dfs)
        .groupBy(_DIGEST_COLUMN)
        .agg(F.max("longest_match").alias("longest_match"), *array_aggs)
    )
    join_condition = F.sha2(F.col("text").cast("string"), 256) == F.col(_DIGEST_COLUMN)
    return (
        docs_df.drop(*_MATCH_COLUMN_TYPES)
        .join(broadcast_if_under_limit(matches_by_digest_df), join_condition, "left")
        .drop(_DIGEST_COLUMN)
    )


def _find_matches(index: BenchmarkIndex, batch: pa.RecordBatch) -> list:
    """Return the text digest and `_MATCH_COLUMN_TYPES` columns per matching segment. Spans are still word offsets."""
    get_digest = cache(lambda row: sha256(batch["text"][row].as_buffer()).hexdigest())
    matches = index.find(TokenizedTexts.of(batch["text"], ALPHANUMERIC_TOKEN_PATTERN))
    records = [
        (get_digest(row), length, sorted(item_ids), merge_spans(spans))
        for row, length, item_ids, spans in matches
    ]
    return list(zip(*records, strict=True)) or [()] * (1 + len(_MATCH_COLUMN_TYPES))


def _match_and_remove(index: BenchmarkIndex, batch: pa.RecordBatch) -> list:
    tokens = TokenizedTexts.of(batch["text"], ALPHANUMERIC_TOKEN_PATTERN)
    longest_match = batch["longest_match"].fill_null(0).to_pylist()
    spans = to_span_lists(batch["removed_spans"])
    item_ids = [set(ids or ()) for ids in batch["item_ids"].to_pylist()]
    for row, match_length, ids, new_spans in index.find(tokens):
        longest_match[row] = max(longest_match[row], match_length)
        item_ids[row].update(ids)
        spans[row] += new_spans

    texts = batch["text"].to_pylist()
    n_hit = [0] * len(batch)
    for row in np.flatnonzero(longest_match):
        word_spans = merge_spans(spans[row])
        n_hit[row] = sum(end - start for start, end in word_spans)
        spans[row] = tokens.character_spans(row, word_spans)
        texts[row] = remove_spans(texts[row], spans[row])
    return [
        texts,
        tokens.hashes.lengths,
        n_hit,
        longest_match,
        list(map(sorted, item_ids)),
        spans,
    ]
