"""Ragged arrays stored as flat NumPy arrays, for vectorized processing of many texts within a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The SplitMix64 finalizer multipliers and increment (2**64 divided by the golden ratio).
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer. Each seed gives a different permutation."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(
        (seed + 1) * int(GOLDEN_GAMMA) % 2**64
    )
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def get_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for every i."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def reduce_lists(ufunc: np.ufunc, values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Reduce each list to a single value with `ufunc`, returning 0 for empty lists."""
    nonempty_indices = np.flatnonzero(counts)
    reduced = ufunc.reduceat(values, counts_to_offsets(counts)[nonempty_indices])
    result = np.zeros((len(counts), *values.shape[1:]), reduced.dtype)
    result[nonempty_indices] = reduced
    return result


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[mark_run_starts(sorted_values)]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized element gets its own slice."""
    offsets = counts_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


class Lists(NamedTuple):
    """A ragged array stored as flattened values and the length of each list."""

    values: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(lists: list, dtype=np.int32) -> "Lists":
        values = np.fromiter((value for values in lists for value in values), dtype)
        return Lists(values, np.fromiter(map(len, lists), np.int64, len(lists)))

    @staticmethod
    def of_bytes(strings: pa.Array) -> "Lists":
        """Return a zero-copy view of the bytes of Arrow strings, treating nulls as empty."""
        _, offsets_buffer, data_buffer = (
            binary_array := strings.cast(pa.large_binary()).fill_null(b"")
        ).buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
        )
        return Lists(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            np.diff(offsets),
        )

    @staticmethod
    def assemble(parts: list[tuple[np.ndarray, "Lists"]]) -> "Lists":
        """Merge (target indices, lists) pairs into one ragged array, placing each list at its target index."""
        target_indices = np.concatenate([indices for indices, _ in parts])
        source_indices = np.empty_like(target_indices)
        source_indices[target_indices] = np.arange(len(target_indices))
        return Lists(
            *map(np.concatenate, zip(*(lists for _, lists in parts), strict=True))
        ).take(source_indices)

    def take(self, indices: np.ndarray) -> "Lists":
        counts = self.counts[indices]
        return Lists(
            self.values[concat_ranges(counts_to_offsets(self.counts)[indices], counts)],
            counts,
        )

    def joined(self, group_sizes: np.ndarray) -> "Lists":
        """Concatenate consecutive lists in groups of the given sizes."""
        return Lists(
            self.values,
            np.diff(counts_to_offsets(self.counts)[counts_to_offsets(group_sizes)]),
        )

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(counts_to_offsets(self.counts), self.values)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array with each list's raw bytes as one value."""
        values = np.ascontiguousarray(self.values)
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(self.counts) * values.itemsize),
            pa.py_buffer(values.view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.counts), buffers).cast(
            pa.binary()
        )
