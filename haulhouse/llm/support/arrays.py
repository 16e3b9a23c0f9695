"""NumPy helpers for ragged arrays, rolling hashes and hash table lookups."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# Constants from the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed uint64 values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given consecutive group sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def group_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each group of consecutive values, returning 0 for empty groups."""
    is_nonempty = bounds[1:] > bounds[:-1]
    sums = np.zeros(len(is_nonempty), dtype or values.dtype)
    sums[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag rows that differ from the previous row in any column. The first is always flagged."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def distinct_per_group(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's sorted distinct values and the new bounds. Sorts `values` in place."""
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_new = changes(values)
    is_new[bounds[bounds < len(values)]] = True
    return values[is_new], sizes_to_bounds(group_sums(is_new, bounds, np.int64))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total size, excluding the last element, is below `limit`."""
    starts, lengths = find_runs(changes(sizes_to_bounds(sizes)[:-1] // limit))
    return map(slice, starts.tolist(), (starts + lengths).tolist())


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping half-open spans within each group. The result is sorted."""
    group_offsets = group_ids.astype(np.int64) << 32
    starts = np.sort(group_offsets + starts)
    ends = np.sort(group_offsets + ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    return starts >> 32, starts.astype(np.int32), ends.astype(np.int32)


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Convert sorted, non-overlapping spans to a boolean mask of length `size`."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the group id and start index of every sliding window that fits within a group."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return sizes_to_group_ids(counts), concat_ranges(bounds[:-1], counts)


def _doubling_steps(width: int) -> Iterator[int]:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        current_width += step
        yield step


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each full window `hashes[i : i + width]`."""
    for step in _doubling_steps(width):
        combined = hashes[:-step] * GOLDEN_GAMMA
        combined ^= combined >> 29
        combined += hashes[step:] * _MIX_SECOND
        hashes = combined
    return hashes


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each full window `values[i : i + width]`."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


class KeyIndex:
    """A linear-probing hash table mapping up to `capacity` 64-bit keys to insertion indices."""

    def __init__(self, capacity: int):
        self._bits = max(capacity, 1).bit_length() + 1
        self._slots = np.full(1 << self._bits, -1, np.int32)
        self._keys = np.zeros(capacity + 1, np.uint64)
        self.size = 0

    @classmethod
    def of(cls, keys: np.ndarray) -> "KeyIndex":
        """Build an index from `keys`, which must be distinct."""
        index = cls(len(keys))
        index.add(keys)
        return index

    @property
    def keys(self) -> np.ndarray:
        """The keys in insertion order."""
        return self._keys[: self.size]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_GAMMA) >> (64 - self._bits)).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._slots) - 1)

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Insert keys and return their indices. Keys must be distinct and not already present."""
        new_indices = pending = np.arange(
            self.size, self.size + len(keys), dtype=np.int32
        )
        self._keys[pending] = keys.view(np.uint64)
        self.size += len(keys)
        slots = self._home(self._keys[pending])
        while len(pending):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            is_collision = self._slots[slots] != pending
            pending = pending[is_collision]
            slots = self._next(slots[is_collision])
        return new_indices

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is missing."""
        keys = keys.view(np.uint64)
        slots = self._home(keys)
        indices = self._slots[slots]
        pending = np.flatnonzero((self._keys[indices] != keys) & (indices >= 0))
        slots = slots[pending]
        while len(pending):
            slots = self._next(slots)
            indices[pending] = candidates = self._slots[slots]
            is_collision = (self._keys[candidates] != keys[pending]) & (candidates >= 0)
            pending = pending[is_collision]
            slots = slots[is_collision]
        return indices
