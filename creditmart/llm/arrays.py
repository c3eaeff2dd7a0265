"""Vectorized operations on text batches as flat NumPy arrays, avoiding Python loops over characters or words."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets in a flat array, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal rows in sorted columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            pc.list_flatten(lists).to_numpy(zero_copy_only=False),
            sizes_to_offsets(sizes),
        )

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        non_empty = self.sizes > 0
        totals = np.zeros(len(non_empty), self.values.dtype)
        totals[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return totals

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, along with their counts."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows.rows():
            row.sort()
        is_boundary = np.ones(len(sorted_rows.values) + 1, bool)
        is_boundary[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_boundary[self.offsets] = True
        return sorted_rows.where(is_boundary[:-1]), np.diff(np.flatnonzero(is_boundary))


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a batch at text boundaries into slices of about ``target_bytes`` to bound intermediate array sizes."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(ends // target_bytes)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def text_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes of each string or binary value. Nulls become empty rows."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(rows: Ragged) -> pa.Array:
    """Convert each row to a single Arrow binary value."""
    offsets = (rows.offsets * rows.values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(rows.values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + _HASH_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


class Words(NamedTuple):
    """Maximal runs of word bytes: word ``i`` is ``data[starts[i]:ends[i]]``, and ``offsets`` groups words by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def find(
        cls, texts: pa.Array, is_word_byte: np.ndarray = NOT_SPACE, lower: bool = False
    ) -> "Words":
        """Tokenize texts using the 256-entry lookup table ``is_word_byte``. ``lower`` lowercases ASCII letters."""
        data, offsets = text_bytes(texts)
        delimited = np.insert(data, offsets[1:], ord(" "))
        boundaries = np.flatnonzero(
            np.diff(is_word_byte.take(delimited), prepend=False)
        )
        starts, ends = boundaries[::2], boundaries[1::2]
        word_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        return cls(
            ASCII_LOWER.take(delimited) if lower else delimited,
            starts,
            ends,
            word_offsets,
        )

    def hashes(self) -> Ragged:
        """Compute a 64-bit hash of each word, processing it in 8-byte chunks."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) // 8
        offsets = sizes_to_offsets(chunk_counts)
        chunk_indices = np.arange(offsets[-1]) - np.repeat(offsets[:-1], chunk_counts)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))[
            np.repeat(self.starts, chunk_counts) + 8 * chunk_indices
        ]
        chunks[offsets[1:] - 1] &= _LOW_BYTES[lengths - 8 * (chunk_counts - 1)]
        chunk_hashes = mix64(
            chunks + chunk_indices.astype(np.uint64) * _HASH_MULTIPLIER
        )
        return Ragged(
            mix64(Ragged(chunk_hashes, offsets).sums() + lengths.astype(np.uint64)),
            self.offsets,
        )


def hash_ngrams(tokens: Ragged, width: int) -> Ragged:
    """Compute a 64-bit hash of each ``width``-token n-gram per row. Shorter rows yield one n-gram, empty rows none."""
    sizes = tokens.sizes
    padded = np.insert(
        tokens.values.astype(np.uint64), np.repeat(tokens.offsets[1:], width - 1), 0
    )
    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for shift in range(width):
        hashes = hashes * _HASH_MULTIPLIER + padded[shift : shift + len(hashes)]
    counts = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
    offsets = sizes_to_offsets(counts)
    padded_starts = tokens.offsets[:-1] + np.arange(len(sizes)) * (width - 1)
    return Ragged(
        mix64(
            hashes[
                np.arange(offsets[-1]) + np.repeat(padded_starts - offsets[:-1], counts)
            ]
        ),
        offsets,
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))
