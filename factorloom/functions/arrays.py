"""Conversion of numeric columns between Spark, Arrow and NumPy on executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from factorloom.functions.columns import quoted


def to_double_array(columns: Sequence[str]) -> Column:
    """Pack the columns into one double array, which is faster to explode and convert to Arrow."""
    values = ", ".join(f"double({quoted(name)})" for name in columns)
    return F.expr(f"array({values})") if columns else F.array().cast("array<double>")


def arrays_to_matrix(arrays: pa.ListArray) -> np.ndarray:
    """Convert :func:`to_double_array` values to a matrix, one row per array, with NaN for null."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def matrix_to_arrays(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to one array per row; the inverse of :func:`arrays_to_matrix`."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def matrix_to_columns(
    matrix: np.ndarray, names: Sequence[str]
) -> dict[str, np.ndarray]:
    """Return the matrix's columns as contiguous arrays, keyed by name."""
    return dict(zip(names, np.ascontiguousarray(matrix.T), strict=True))


def unpack_integers(
    packed: pa.Array | pa.ChunkedArray, copy: bool = True
) -> np.ndarray:
    """Decode a binary column's non-null values into one flat int64 array.

    With ``copy=False``, a single-chunk column returns a zero-copy view, which must not be modified.
    """
    parts = [np.empty(0, np.uint8)]
    for chunk in pa.chunked_array(packed).drop_null().cast(pa.large_binary()).chunks:
        _, offsets, data = chunk.buffers()
        start, end = np.frombuffer(offsets, np.int64)[
            [chunk.offset, chunk.offset + len(chunk)]
        ]
        parts.append(np.frombuffer(data or b"", np.uint8)[start:end])
    return (np.concatenate(parts) if copy or len(parts) > 2 else parts[-1]).view(
        np.int64
    )


def iter_group_indices(keys: pa.Array | np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over ``(key, row indices)`` pairs, one per distinct integer key."""
    values = np.asarray(keys)
    order = values.argsort(kind="stable")
    unique_keys, starts = np.unique(values[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))
