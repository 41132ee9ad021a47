"""Utilities for ragged arrays, stored as a flat NumPy array of values plus per-list lengths."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def bounds(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flat array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = bounds(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each list. Empty lists sum to zero."""
    is_nonempty = lengths > 0
    nonempty_sums = np.add.reduceat(values, bounds(lengths)[:-1][is_nonempty])
    totals = np.zeros(len(lengths), nonempty_sums.dtype)
    totals[is_nonempty] = nonempty_sums
    return totals


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def chunk_slices(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Group consecutive rows into chunks of roughly ``target_size``. Rows are never split."""
    chunk_starts = np.flatnonzero(
        run_start_mask(bounds(sizes)[:-1] // target_size)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*chunk_starts, len(sizes)])]


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flag the positions below ``size`` that are covered by any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def from_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and lengths of an Arrow list column, treating nulls as empty lists."""
    return lists.flatten(), pc.list_value_length(lists).fill_null(0).to_numpy().astype(
        np.int64
    )


def to_lists(values: np.ndarray | pa.Array | dict, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column. A dict of columns produces lists of structs."""
    if isinstance(values, dict):
        values = pa.record_batch(values).to_struct_array()
    return pa.ListArray.from_arrays(pa.array(bounds(lengths), pa.int32()), values)


def from_binary(
    column: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column without nulls into flat values and per-row lengths."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each list into an Arrow binary column."""
    buffers = [
        None,
        pa.py_buffer(bounds(lengths) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
