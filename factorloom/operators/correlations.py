"""Pairwise factor correlations, computed in a single scan without shuffling input rows.

Each task reduces its rows to a few factor-by-factor matrices, which are then merged in a two-level
tree aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.arrays import to_double_array, arrays_to_matrix

_MERGE_BRANCHES = 256
_SCHEMA = "factor_a string, factor_b string, n_rows long, correlation double, filled_correlation double"

# A centred sum of squares below this fraction of the raw sum has lost too much precision to
# catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def factor_correlations(panel: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each factor pair, with ``factor_a`` < ``factor_b``.

    ``correlation`` uses the ``n_rows`` rows where both factors are finite. ``filled_correlation``
    uses all rows after mean imputation, matching the model inputs. Each is null if either series
    has fewer than two distinct values.
    """
    names = sorted(factors)
    zero_moments = np.zeros((4, len(names), len(names)))

    def merge_and_serialize(moments: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "summary": [
                    reduce(_merge_pairwise_moments, moments, zero_moments).tobytes()
                ]
            }
        )

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for value in (value for batch in batches for value in batch["summary"]):
            yield np.frombuffer(value.as_py()).reshape(zero_moments.shape)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            _compute_pairwise_moments(arrays_to_matrix(batch["values"]))
            for batch in batches
        )

    def finalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _pairs(
            reduce(_merge_pairwise_moments, deserialize(batches), zero_moments), names
        )

    # An all-NaN row does not affect the statistics, and ensures an empty panel yields every pair.
    single_row_df = panel.sparkSession.range(1, numPartitions=1)
    placeholder_df = single_row_df.select(F.array_repeat(F.lit(np.nan), len(names)))
    values_df = panel.select(to_double_array(names).alias("values")).union(
        placeholder_df
    )
    num_partitions = min(
        _MERGE_BRANCHES, panel.sparkSession.sparkContext.defaultParallelism
    )
    return (
        values_df.mapInArrow(summarise_partition, "summary binary")
        .repartition(num_partitions)
        .mapInArrow(
            lambda batches: merge_and_serialize(deserialize(batches)), "summary binary"
        )
        .repartition(1)
        .mapInArrow(finalize, _SCHEMA)
    )


def _compute_pairwise_moments(matrix: np.ndarray) -> np.ndarray:
    """Compute four moment matrices over the rows where columns ``j`` and ``k`` are both finite.

    At ``[j, k]`` they hold the row count, the mean of ``j``, its sum of squared deviations, and the
    sum of cross-products of deviations. Most entries come from matrix products; pairs that lose too
    much precision that way, such as when ``j`` is constant, are recomputed directly.
    """
    finite = np.isfinite(matrix)
    mask = finite.astype(float)
    values = np.where(finite, matrix, 0)
    column_means = values.sum(axis=0) / np.maximum(mask.sum(axis=0), 1)
    nearest_indices = np.where(finite, np.abs(values - column_means), np.inf).argmin(
        axis=0
    )
    centre = values[nearest_indices, np.arange(len(nearest_indices))]
    centred = (values - centre) * mask
    counts = mask.T @ mask
    sums = centred.T @ mask
    raw_squares = (centred**2).T @ mask
    offsets = sums / np.maximum(counts, 1)
    means = centre[:, None] + offsets
    squares = raw_squares - sums * offsets
    products = centred.T @ centred - sums * offsets.T

    unstable = squares < _CANCELLATION_THRESHOLD * raw_squares
    for j in np.flatnonzero(unstable.any(axis=1)):
        other_cols = np.flatnonzero(unstable[j])
        pair_mask = finite[:, other_cols] & finite[:, [j]]
        means[j, other_cols], deviations = _center_columns(
            np.broadcast_to(values[:, [j]], pair_mask.shape), pair_mask
        )
        squares[j, other_cols] = (deviations**2).sum(axis=0)
        cross_products = (
            deviations * _center_columns(values[:, other_cols], pair_mask)[1]
        )
        products[j, other_cols] = products[other_cols, j] = cross_products.sum(axis=0)
    return np.stack([counts, means * (counts > 0), squares, products])


def _center_columns(
    values: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return column means and deviations where ``mask`` is true.

    The deviations of a constant column are exactly 0.
    """
    first = values[mask.argmax(axis=0), np.arange(values.shape[1])]
    shifted = (values - first) * mask
    offset = shifted.sum(axis=0) / mask.sum(axis=0)
    return first + offset, (shifted - offset) * mask


def _merge_pairwise_moments(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    counts = one[0] + other[0]
    delta = other[1] - one[1]
    weight = other[0] / np.maximum(counts, 1)
    correction = one[0] * weight * delta * np.stack([delta, delta.T])
    return np.stack(
        [counts, one[1] + weight * delta, *(one[2:] + other[2:] + correction)]
    )


def _pairs(moments: np.ndarray, names: list[str]) -> pa.RecordBatch:
    counts, means, squares, products = moments
    a, b = np.triu_indices(len(names), 1)
    norms = np.sqrt(squares)
    mean_offsets = means - means.diagonal()[:, None]

    def to_correlation(comoments: np.ndarray, scale: np.ndarray) -> pa.Array:
        ratio = comoments[a, b] / np.where(scale > 0, scale, 1)
        return pa.array(ratio.clip(-1, 1), mask=scale == 0)

    return pa.record_batch(
        {
            "factor_a": pa.array(names, pa.string()).take(a),
            "factor_b": pa.array(names, pa.string()).take(b),
            "n_rows": counts[a, b].astype(np.int64),
            "correlation": to_correlation(products, norms[a, b] * norms[b, a]),
            "filled_correlation": to_correlation(
                products + counts * mean_offsets * mean_offsets.T,
                norms[a, a] * norms[b, b],
            ),
        }
    )
