"""Array utilities for vectorized processing of text batches within a task."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def mix(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit integers, using the SplitMix64 constants."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @classmethod
    def concat(cls, arrays: list[RaggedArray]) -> RaggedArray:
        sizes = np.concatenate([array.sizes for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]), sizes_to_offsets(sizes)
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return concat_ranges(0, self.sizes)

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.bounds)

    def take(self, rows: np.ndarray) -> RaggedArray:
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        return RaggedArray(
            self.values[concat_ranges(self.bounds[rows], sizes)],
            sizes_to_offsets(sizes),
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def distinct(self) -> RaggedArray:
        """Return a copy with each row sorted and deduplicated."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first_occurrence = np.ones(len(values) + 1, bool)
        is_first_occurrence[1:-1] = values[1:] != values[:-1]
        is_first_occurrence[self.bounds] = True
        return self.with_values(values).where(is_first_occurrence[:-1])

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or zero for an empty row."""
        totals = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        is_nonempty = self.sizes > 0
        totals[is_nonempty] = np.add.reduceat(
            self.values, self.bounds[:-1][is_nonempty]
        )
        return totals

    def to_arrow(self) -> pa.ListArray:
        """Rows of 64-bit values as Spark's `array<bigint>`."""
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), self.values.view(np.int64)
        )


class HashTable:
    """A linear-probing hash table from 64-bit hashes to non-negative integers, backed by two flat arrays."""

    def __init__(self, capacity: int):
        self.capacity, self.size = capacity, 0
        self._bits = max(2 * capacity - 1, 1).bit_length()
        self._keys = np.zeros(1 << self._bits, np.uint64)
        self._values = np.full(1 << self._bits, -1, np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        slots = self._first_slots(keys)
        results = self._values[slots]
        pending = np.flatnonzero((results >= 0) & (self._keys[slots] != keys))
        slots = slots[pending]
        while len(pending):
            slots = (slots + 1) % len(self._keys)
            results[pending] = values = self._values[slots]
            is_collision = (values >= 0) & (self._keys[slots] != keys[pending])
            pending = pending[is_collision]
            slots = slots[is_collision]
        return results

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        if self.size + len(keys) > self.capacity:
            raise OverflowError(f"The table holds at most {self.capacity} keys.")
        self.size += len(keys)
        slots = self._first_slots(keys)
        while len(keys):
            is_free = self._values[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self._keys[slots] == keys)
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> (64 - self._bits)).view(np.int64)
