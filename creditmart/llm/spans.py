"""Utilities for removing word spans from a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditmart.llm.arrays import Ragged, Words, sizes_to_offsets


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions in any span. Ends are exclusive; spans may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.subtract.at(deltas, ends, np.int32(1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def mask_to_spans(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values, split at the row boundaries in ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def expand_spans(starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Expand each span into the positions it covers."""
    offsets = sizes_to_offsets(ends - starts)
    return Ragged(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts),
        offsets,
    )


def positions_to_rows(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the row containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def build_span_lists(
    offsets: np.ndarray, starts: np.ndarray, **fields: np.ndarray
) -> pa.Array:
    """Group spans by row as structs of a row-relative ``start`` and ``fields``. ``starts`` must be ascending."""
    relative_starts = starts - offsets[positions_to_rows(starts, offsets)]
    columns = [
        values.astype(np.int64) for values in (relative_starts, *fields.values())
    ]
    spans = pa.StructArray.from_arrays(columns, ["start", *fields])
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), spans
    )


def word_strings(words: Words, indices: np.ndarray) -> pa.Array:
    """Return the words at the given indices as strings."""
    boundaries = np.append(
        np.column_stack([words.starts, words.ends]), len(words.data)
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(words.data)]
    return pa.Array.from_buffers(pa.string(), len(boundaries) - 1, buffers).take(
        2 * indices
    )


def join_words(words: Words, keep_mask: np.ndarray) -> pa.Array:
    """Join the words selected by ``keep_mask`` with single spaces, producing one string per text."""
    indices = np.flatnonzero(keep_mask)
    offsets = np.searchsorted(indices, words.offsets).astype(np.int32)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, word_strings(words, indices)), " "
    )
