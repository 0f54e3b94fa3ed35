"""Test the vectorized batch functions against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.arrays import rolling_hashes, sliding_window_min
from daybook.llm.spans import remove_spans, merge_spans
from daybook.llm.words import (
    ALPHANUMERIC_TOKEN_PATTERN,
    WHITESPACE_TOKEN_PATTERN,
    TokenizedTexts,
    compute_shingle_sets,
)
from tests.llm.texts import shingles_of, tokenize

TEXT_FRAGMENTS = st.sampled_from(
    [
        "a",
        "A",
        "b",
        "é",
        "É",
        "\U0001f600",
        "\0",
        "abcdefgh",
        ",",
        " ",
        " ",
        "\n",
        "\x85",
        "\x1c",
    ]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=40).map("".join), max_size=6
)


@settings(deadline=None)
@given(TEXTS, st.sampled_from([WHITESPACE_TOKEN_PATTERN, ALPHANUMERIC_TOKEN_PATTERN]))
def test_token_hashes_match_iff_tokens_match(texts, pattern):
    tokenized = TokenizedTexts.of(
        pa.array(["before the slice", *texts], pa.string())[1:], pattern
    )
    expected = [tokenize(text, pattern) for text in texts]
    assert tokenized.hashes.lengths.tolist() == list(map(len, expected))
    pairs = set(
        zip(
            (token for tokens in expected for token in tokens),
            tokenized.hashes.values,
            strict=True,
        )
    )
    assert len(pairs) == len(dict(pairs)) == len(set(tokenized.hashes.values))
    for index, (text, tokens) in enumerate(zip(texts, expected, strict=True)):
        spans = tokenized.character_spans(
            index, [(n, n + 1) for n in range(len(tokens))]
        )
        assert [tokenize(text[start:end], pattern) for start, end in spans] == [
            [token] for token in tokens
        ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_and_intersections_match_reference(texts, width):
    sets = compute_shingle_sets(pa.array(texts, pa.string()), width)
    for i, left in enumerate(texts):
        assert sets[i].tolist() == sorted(set(sets[i]))
        for j, right in enumerate(texts):
            assert len(set(sets[i]) & set(sets[j])) == len(
                shingles_of(left, width) & shingles_of(right, width)
            )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 12))
def test_sliding_window_min_and_rolling_hashes_match_reference(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    array = np.array(values, dtype=np.int64)
    assert sliding_window_min(array, width).tolist() == list(map(min, windows))
    pairs = set(zip(windows, rolling_hashes(array, width), strict=True))
    assert (
        len(pairs)
        == len(set(windows))
        == len({window_hash for _, window_hash in pairs})
    )


def test_removing_spans_leaves_one_separator():
    assert merge_spans([(5, 6), (0, 2), (2, 3), (1, 2)]) == [(0, 3), (5, 6)]
    assert (
        remove_spans("a\nX\nb", [(2, 3)])
        == remove_spans("a X\nb", [(2, 3)])
        == remove_spans("a\nX b", [(2, 3)])
        == "a\nb"
    )
    assert remove_spans("a X\nX b", [(2, 3), (4, 5)]) == "a\nb"
    assert remove_spans(" a X b ", [(3, 4)]) == " a b "
    assert remove_spans("X a X", [(0, 1), (4, 5)]) == "a"
    assert remove_spans(" X\n", [(1, 2)]) == ""
