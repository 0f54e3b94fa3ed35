"""Vectorized tokenization and shingling over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm.arrays import RaggedArray, hash_spans, rolling_hashes
from daybook.llm.spans import Span

# Both token patterns treat all non-ASCII characters alike, so they also work on raw bytes.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

SHINGLE_WORDS = 5
NEAR_DUPLICATE_THRESHOLD = 0.75


def encode_utf8_lines(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text, newline-terminated so that no token or line spans two texts."""
    # Copy first, because Arrow's string kernels can misread a slice that has been cast.
    texts = pa.concat_arrays([texts]).cast(pa.large_string()).fill_null("")
    terminated = pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
    )
    _, offsets, data = terminated.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64, count=len(terminated) + 1)
    return RaggedArray(np.frombuffer(data, dtype=np.uint8, count=bounds[-1]), bounds)


def match_bytes(data: np.ndarray, pattern: str) -> np.ndarray:
    """Return a boolean mask of the bytes that match `pattern` when read as single characters."""
    matches = re.compile(pattern).fullmatch
    lookup_table = bytes(bool(matches(chr(code))) for code in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), dtype=bool)


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens of each text, with ASCII letters lowercased. `starts` and `ends` are offsets into `utf8.values`."""

    utf8: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    hashes: RaggedArray

    @classmethod
    def of(
        cls, texts: pa.Array, pattern: str = WHITESPACE_TOKEN_PATTERN
    ) -> TokenizedTexts:
        encoded = encode_utf8_lines(texts)
        utf8 = RaggedArray(
            np.frombuffer(encoded.values.tobytes().lower(), dtype=np.uint8),
            encoded.bounds,
        )
        token_bounds = np.flatnonzero(
            np.diff(match_bytes(utf8.values, pattern), prepend=False)
        )
        starts = token_bounds[::2]
        ends = token_bounds[1::2]
        hashes = RaggedArray(
            hash_spans(utf8.values, starts, ends), np.searchsorted(starts, utf8.bounds)
        )
        return cls(utf8, starts, ends, hashes)

    def character_spans(self, index: int, token_spans: Sequence[Span]) -> list[Span]:
        """Convert token spans in text `index` to code point spans."""
        start, stop = (
            np.array(token_spans, dtype=np.int64).reshape(-1, 2).T
            + self.hashes.bounds[index]
        )
        byte_spans = (
            np.stack([self.starts[start], self.ends[stop - 1]], axis=1)
            - self.utf8.bounds[index]
        )
        continuation_offsets = np.flatnonzero(self.utf8[index] & 0xC0 == 0x80)
        return list(
            map(
                tuple,
                (
                    byte_spans - np.searchsorted(continuation_offsets, byte_spans)
                ).tolist(),
            )
        )


def shingles(tokens: RaggedArray, width: int = SHINGLE_WORDS) -> RaggedArray:
    """Hash every window of `width` consecutive tokens in each list. A shorter, non-empty list yields one shingle."""
    # Zero-pad between lists so that a short list still fills one shingle.
    shifts = (width - 1) * np.arange(len(tokens))
    lengths = tokens.lengths
    padded = np.zeros(len(tokens.values) + (width - 1) * len(tokens), dtype=np.int64)
    padded[RaggedArray.ranges(tokens.bounds[:-1] + shifts, lengths).values] = (
        tokens.values
    )
    positions = RaggedArray.ranges(
        tokens.bounds[:-1] + shifts, np.maximum(lengths - width + 1, lengths > 0)
    )
    return RaggedArray(
        rolling_hashes(padded, width)[positions.values], positions.bounds
    )


def compute_shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> RaggedArray:
    """Return the distinct shingle hashes of each text, in ascending order."""
    return shingles(TokenizedTexts.of(texts).hashes, width).as_sets()
