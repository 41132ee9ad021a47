"""Compute the second moments of a feature table in one scan, without shuffling its rows.

The moments are sufficient statistics for a least-squares fit and for its error on held-out rows.
Because they track which values were present, they can later be re-centred on any imputation values.
One scan therefore covers every fold, penalty and refit, each using its own training means.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.arrays import (
    to_double_array,
    arrays_to_matrix,
    iter_group_indices,
)

_MERGE_BRANCHES = 256
_MAX_COLLECTED_BYTES = 512 * 2**20
_SCHEMA = "segment int, width int, packed binary"


@dataclass(frozen=True)
class Moments:
    """Mergeable statistics of columns with missing values.

    Over the rows where columns ``j`` and ``k`` are both finite, ``pairs[j, k]`` is the row count,
    ``sums[j, k]`` is the sum of ``x_j - mean_j``, and ``products[j, k]`` is the sum of
    ``(x_j - mean_j) * (x_k - mean_k)``. A column with no finite values has mean 0.
    """

    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    pairs: np.ndarray
    sums: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        """Compute the moments of a matrix's columns."""
        is_finite = np.isfinite(matrix)
        values = np.where(is_finite, matrix, np.nan)
        low = np.fmin.reduce(values, initial=np.inf)
        high = np.fmax.reduce(values, initial=-np.inf)
        mask = is_finite.astype(float)
        values = np.where(is_finite, matrix, 0)
        mean = _stable_mean(values.sum(axis=0), mask.sum(axis=0), low, high)
        centred = (values - mean) * mask
        return cls(
            mean, low, high, mask.T @ mask, centred.T @ mask, centred.T @ centred
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of finite values in each column."""
        return self.pairs.diagonal()

    @property
    def rows(self) -> int:
        """The row count, taken from the last column (the target), which is never missing."""
        return int(self.counts[-1])

    @property
    def varies(self) -> np.ndarray:
        """A boolean mask of the non-constant columns."""
        return (self.low < self.high) & (self.products.diagonal() > 0)

    @property
    def scale(self) -> np.ndarray:
        """Population standard deviations after mean imputation; 1 for a constant column."""
        return np.sqrt(np.where(self.varies, self.products.diagonal() / self.rows, 1.0))

    def about(self, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``sums`` and ``products`` re-centred on ``centre`` instead of the mean."""
        shift = self.mean - centre
        sums = self.sums + shift[:, None] * self.pairs
        return sums, self.products + sums * shift + self.sums.T * shift[:, None]

    def __add__(self, other: Moments) -> Moments:
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        total = self.mean * self.counts + other.mean * other.counts
        mean = _stable_mean(total, self.counts + other.counts, low, high)
        sums, products = map(add, self.about(mean), other.about(mean))
        return Moments(mean, low, high, self.pairs + other.pairs, sums, products)


def _stable_mean(
    total: np.ndarray, count: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Compute column means, using a constant column's exact value so it centres to exactly 0."""
    return np.where(low == high, low, total / np.maximum(count, 1))


def segment_moments(
    df: DataFrame, features: Sequence[str], target: str, segment: Column
) -> dict[int, Moments]:
    """Compute the moments of the features and the finite target per segment, sorted by segment.

    ``segment`` must be a low-cardinality integer, such as a fold or year. Each task aggregates its
    rows to one summary per segment, and the summaries are merged by a two-level tree aggregation.
    """
    columns = [*features, target]
    merged_df = (
        df.select(
            segment.cast("int").alias("segment"),
            to_double_array(columns).alias("values"),
        )
        .mapInArrow(_compute_partial_moments, _SCHEMA)
        .withColumn("branch", F.spark_partition_id() % _MERGE_BRANCHES)
        .groupBy("segment", "branch")
        .applyInArrow(_merge_moments, _SCHEMA)
        .groupBy("segment")
        .applyInArrow(_merge_moments, _SCHEMA)
    )
    max_segments = max(
        _MAX_COLLECTED_BYTES // (24 * len(columns) * (len(columns) + 1)), 1
    )
    summaries = merged_df.limit(max_segments + 1).toArrow()
    if len(summaries) > max_segments:
        raise ValueError(
            f"{len(columns)} columns allow at most {max_segments} segments"
        )
    return dict(sorted(_deserialize_moments(summaries), key=lambda item: item[0]))


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals: dict[int, Moments] = {}
    for batch in batches:
        matrix = arrays_to_matrix(batch["values"])
        for segment, row_indices in iter_group_indices(batch["segment"]):
            moments = Moments.of(matrix[row_indices])
            totals[segment] = (
                totals[segment] + moments if segment in totals else moments
            )
    for segment, moments in totals.items():
        yield _serialize_moments(segment, moments)


def _merge_moments(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partial_moments = (
        moments for batch in batches for _, moments in _deserialize_moments(batch)
    )
    yield _serialize_moments(key[0].as_py(), reduce(add, partial_moments))


def _serialize_moments(segment: int, moments: Moments) -> pa.RecordBatch:
    stacked = np.vstack(
        [
            moments.mean,
            moments.low,
            moments.high,
            moments.pairs,
            moments.sums,
            moments.products,
        ]
    )
    return pa.record_batch(
        {
            "segment": pa.array([segment], pa.int32()),
            "width": pa.array([stacked.shape[1]], pa.int32()),
            "packed": pa.array([stacked.tobytes()], pa.binary()),
        }
    )


def _deserialize_moments(
    summaries: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, Moments]]:
    for row in summaries.to_pylist():
        stacked = np.frombuffer(row["packed"]).reshape(-1, row["width"])
        yield row["segment"], Moments(*stacked[:3], *np.split(stacked[3:], 3))
