"""Helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def row_counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each row of ``mask``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices covered by the given spans, concatenated in order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary column. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, value_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(value_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the rows into a binary column, which Spark transfers as opaque bytes."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(
    values: np.ndarray, offsets: np.ndarray, null_mask: pa.Array | None = None
) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(
        pa.array(offsets).cast(pa.int32()), values, mask=null_mask
    )


def balanced_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Split rows into contiguous ranges with similar value counts, up to about ``size`` each.

    A range may exceed its target size, but by less than the length of its last row.
    """
    target_offsets = np.linspace(0, offsets[-1], int(offsets[-1]) // size + 2)[:-1]
    boundaries = np.append(
        np.searchsorted(offsets, target_offsets.astype(np.int64)), len(offsets) - 1
    )
    return pairwise(np.unique(boundaries).tolist())
