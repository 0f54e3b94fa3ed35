"""NumPy ragged arrays and 64-bit hashing, for vectorized processing of text batches without per-word loops."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The golden ratio as a 64-bit fraction. It is odd and therefore invertible modulo 2^64.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], dtype=np.uint64
)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists stored in one flat array: list `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Build one list of consecutive integers for each (start, length) pair."""
        ends = np.cumsum(lengths, dtype=np.int64)
        values = np.repeat(starts - ends + lengths, lengths)
        values += np.arange(len(values))
        return cls(values, np.concatenate([[0], ends]))

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def places(self) -> np.ndarray:
        """The zero-based position of each value within its list."""
        return RaggedArray.ranges(0, self.lengths).values

    def slices(self, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Build a new ragged array from slices of `values`."""
        positions = RaggedArray.ranges(starts, lengths)
        return RaggedArray(self.values[positions.values], positions.bounds)

    def take(self, indices: np.ndarray) -> RaggedArray:
        return self.slices(
            self.bounds[indices], self.bounds[indices + 1] - self.bounds[indices]
        )

    def heads(self, counts: np.ndarray | int) -> RaggedArray:
        return self.slices(self.bounds[:-1], np.minimum(self.lengths, counts))

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum integer `weights`, aligned with `values`, within each list."""
        totals = np.zeros(len(self), dtype=np.int64)
        is_non_empty = self.lengths > 0
        totals[is_non_empty] = np.add.reduceat(
            weights, self.bounds[:-1][is_non_empty], dtype=np.int64
        )
        return totals

    def as_sets(self) -> RaggedArray:
        """Return a copy with each list sorted in ascending order and deduplicated."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first_occurrence = np.ones(len(values) + 1, dtype=bool)
        is_first_occurrence[1:-1] = values[1:] != values[:-1]
        is_first_occurrence[self.bounds] = True
        return RaggedArray(values, self.bounds).where(is_first_occurrence[:-1])

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each list, for use as a key when grouping identical lists."""
        return [
            hashlib.blake2b(self[index], digest_size=16).digest()
            for index in range(len(self))
        ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    mixed = values.view(np.uint64)
    mixed = mixed ^ (mixed >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span of `data`, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=1)
    blocks = RaggedArray.ranges(0, (ends - starts + 7) >> 3)
    span_indices = blocks.owners
    offsets = starts[span_indices] + 8 * blocks.values
    remaining = ends[span_indices] - offsets
    salted = (
        uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    ) + remaining.view(np.uint64) * np.uint64(_GOLDEN_GAMMA)
    prefix_sums = np.concatenate([[0], np.cumsum(mix64(salted))])
    return np.diff(prefix_sums[blocks.bounds])


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial rolling hash of each window of `width` hashes, in time independent of `width`."""
    num_windows = max(len(hashes) - width + 1, 0)
    powers = np.cumprod(np.full(len(hashes), _GOLDEN_GAMMA, dtype=np.uint64))
    inverse_powers = np.cumprod(
        np.full(num_windows, pow(_GOLDEN_GAMMA, -1, 1 << 64), dtype=np.uint64)
    )
    prefix_sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes.view(np.uint64) * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[width:] - prefix_sums[:num_windows]) * inverse_powers)


def sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def is_in_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), dtype=bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
