"""NumPy helpers for ragged arrays stored as flat values and offsets. List `i` is `values[offsets[i]:offsets[i + 1]]`."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15  # Must be odd to be invertible modulo 2^64.


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=np.float64
    )
    return totals


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_first = np.ones(len(columns[0]), bool)
    is_first[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_first)


def run_slices(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    return [
        slice(*bounds)
        for bounds in pairwise([*run_starts(values).tolist(), len(values)])
    ]


def batch_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Slice consecutive items into batches whose total size, excluding the last item, is below `limit`."""
    return run_slices(lengths_to_offsets(sizes)[:-1] // limit)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array. The array must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class RangeHasher:
    """Polynomial rolling hash that computes a 64-bit hash of any array range in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.full(len(values), _HASH_BASE, np.uint64).cumprod()
        self._inverse_powers = np.full(
            len(values) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + 1) * powers, out=self._sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )
