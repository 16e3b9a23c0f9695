"""Represent Arrow text columns as flat byte arrays and tokenize them into words."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulhouse.llm.support.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    group_sums,
    mix64,
    slice_by_size,
    concat_ranges,
)

# Intermediate arrays are tens of times this size, so small batches limit worker memory usage and
# improve cache locality.
BATCH_BYTES = 1 << 20

_ROW_OVERHEAD = 16
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `max_bytes` of `text` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_OVERHEAD
        for row_slice in slice_by_size(sizes, max_bytes):
            yield batch[row_slice]


def is_visible(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes other than ASCII whitespace (space, or tab through carriage return)."""
    return (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, ASCII digits and all bytes of non-ASCII characters."""
    return ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)


def pack_byte_windows(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the zero-padded 8-byte window at each offset, including the end, as an integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=1)


def slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy each `data[start:end]` slice into an Arrow binary array. Slices may overlap."""
    # Only every other entry of this array is a valid slice, and only those are read.
    offsets = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    return Texts(data, offsets).to_arrow().take(np.arange(1, len(offsets) - 1, 2))


def flatten_list_column(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into row indices and elements. Null lists are treated as empty."""
    sizes = pc.list_value_length(column).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(column)), sizes), pc.list_flatten(column)


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer; text `i` is `data[bounds[i] : bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column. Nulls are treated as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, values = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(values or b"", np.uint8)[bounds[0] : bounds[-1]]
        return cls(data, bounds - bounds[0])

    @property
    def sizes(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        """Return the texts as a binary column."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full text."""
        single_word_bounds = np.arange(len(self.bounds))
        return Words(
            self.data, self.bounds[:-1], self.bounds[1:], single_word_bounds
        ).hashes()

    def lowered(self) -> "Texts":
        """Return the texts with only ASCII letters lowercased."""
        is_upper = (self.data - ord("A") < 26).view(np.uint8)
        return Texts(self.data + is_upper * 32, self.bounds)

    def words(self, is_word_byte=is_visible) -> "Words":
        """Tokenize each text into maximal runs of bytes that satisfy `is_word_byte`."""
        in_word = is_word_byte(self.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """Words as byte ranges of `data`; text `i` contains words `bounds[i] : bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def to_arrow(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the selected words, all by default, as a binary column."""
        return slice_bytes(self.data, self.starts[selection], self.ends[selection])

    def keep(self, mask: np.ndarray) -> "Words":
        """Filter the words by a boolean `mask`."""
        bounds = sizes_to_bounds(group_sums(mask, self.bounds, np.int64))
        return Words(self.data, self.starts[mask], self.ends[mask], bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        windows = pack_byte_windows(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64) * GOLDEN_GAMMA
        long_word_ids = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, block_counts)
        offsets = 8 * concat_ranges(1, block_counts)
        tail_blocks = (
            windows[self.starts[word_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - offsets, 8)]
        )
        hashes[long_word_ids] += group_sums(
            mix64(mix64(tail_blocks) + offsets.view(np.uint64)),
            sizes_to_bounds(block_counts),
        )
        return hashes

    def spaced(self) -> "Words":
        """Copy the words into a new buffer, each followed by a single space."""
        padded = np.append(self.data, np.uint8(0))
        copies = Texts.of(slice_bytes(padded, self.starts, self.ends + 1))
        data = copies.data.copy()
        ends = copies.bounds[1:] - 1
        data[ends] = ord(" ")
        return Words(data, copies.bounds[:-1], ends, self.bounds)

    def joined(self) -> pa.Array:
        """Return a binary column of each text's words joined by single spaces."""
        spaced = self.spaced()
        offsets = np.append(spaced.starts, len(spaced.data))[self.bounds]
        return slice_bytes(
            spaced.data, offsets[:-1], np.maximum(offsets[1:] - 1, offsets[:-1])
        )
