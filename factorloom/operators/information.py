"""Rank factors by their mutual information with the target.

Uses the first KSG estimator (Kraskov, Stoegbauer and Grassberger, 2004). For each of ``n`` points
it finds the distance to the ``k``-th neighbour, and counts the points strictly closer than that
along the factor axis (``nx``) and along the target axis (``ny``). With harmonic numbers ``H``::

    mi = H(n - 1) + H(k - 1) - mean(H(nx) + H(ny))

A *series* is one factor within one group of rows. Every row is used and the neighbour search is
exact: a series that fits in one task is searched there, and a larger one is partitioned into cells.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorloom.functions.arrays import (
    to_double_array,
    arrays_to_matrix,
    iter_group_indices,
    unpack_integers,
)
from factorloom.functions.neighbours import GRID_LIMIT, count_marginal_neighbours
from factorloom.functions.numeric import null_to_zero
from factorloom.operators.features import fit_scaling, filter_finite_target
from factorloom.operators.neighbour_counts import MAX_CELLS, neighbour_counts
from factorloom.sources.tables import create_local_df
from factorloom.study import RANK_DECIMALS, TARGET

NEIGHBOURS = 3
TASK_POINTS = 4_000_000

# Jitter, in standard deviations, that breaks the many ties created by mean imputation.
_NOISE = 1e-10
_MAX_SERIES = 1_000_000
# The distributed search uses about eight times as much memory per point as the single-task one.
_CELL_POINTS = TASK_POINTS // 8
_HARMONIC_TABLE = np.concatenate([[0.0], np.cumsum(1 / np.arange(1, 64))])
_BLOCK_SCHEMA = "series int, x binary, y binary"
_TOTAL_SCHEMA = "series int, total double"


class _GroupStats(NamedTuple):
    """A group's first series ID, row count and per-column scaling statistics (target last)."""

    first_series: int
    rows: int
    mean: np.ndarray
    scale: np.ndarray
    varies: np.ndarray


_NO_ROWS = _GroupStats(0, 0, *np.empty((3, 0)))


def mutual_information(
    panel: DataFrame,
    factors: Sequence[str],
    target: str = TARGET,
    by: str | None = None,
    k: int = NEIGHBOURS,
    task_points: int = TASK_POINTS,
) -> DataFrame:
    """Return ``n_rows`` and ``mi`` (in nats) per ``factor``, grouped by the integer column ``by``.

    Missing values are mean-imputed, and both axes are scaled to unit variance. Estimates are
    floored at 0. A constant factor or target, or ``k`` rows or fewer, gives exactly 0. The jitter
    is derived from ``line_id``, so reruns and task retries are deterministic. No task holds much
    more than ``task_points`` points; the result does not depend on that setting.
    """
    spark = panel.sparkSession
    columns = [*factors, target]
    valid_df = filter_finite_target(panel, target).withColumn(
        "_group", F.col(by) if by else F.lit(0)
    )
    valid_df = valid_df.filter(F.col("_group").isNotNull())
    groups = _compute_group_stats(valid_df, columns)
    series_sizes = {
        group.first_series + slot: group.rows
        for group in groups.values()
        for slot in np.flatnonzero(group.varies[:-1]).tolist()
        if group.varies[-1] and group.rows > k
    }

    def build_blocks(series_ids: Sequence[int]) -> DataFrame:
        slots = sorted(
            {series_id % len(columns) for series_id in series_ids} | {len(factors)}
        )
        required_columns = {slot: columns[slot] for slot in slots}
        values = to_double_array(list(required_columns.values())).alias("values")
        to_blocks = partial(
            _pack_point_blocks,
            groups=groups,
            columns=required_columns,
            wanted=frozenset(series_ids),
        )
        values_df = valid_df.select("_group", F.col("line_id").cast("long"), values)
        return values_df.mapInArrow(to_blocks, _BLOCK_SCHEMA)

    small_series = {
        series: size for series, size in series_sizes.items() if size <= task_points
    }
    num_partitions = max(
        spark.sparkContext.defaultParallelism * 2,
        sum(small_series.values()) // task_points,
    )
    sum_dfs = (
        [
            _small_series_harmonic_sums(
                build_blocks(list(small_series)), k, num_partitions
            )
        ]
        if small_series
        else []
    )
    cell_points = min(task_points, _CELL_POINTS)
    for batch in _batch_large_series(
        {s: size for s, size in series_sizes.items() if s not in small_series},
        cell_points,
    ):
        sum_dfs.append(
            _large_series_harmonic_sums(
                build_blocks(list(batch)), batch, k, cell_points
            )
        )

    harmonic_sums_df = reduce(
        DataFrame.unionByName, sum_dfs, create_local_df(spark, [], _TOTAL_SCHEMA)
    )
    metadata_df = _build_series_metadata(
        spark, groups if groups or by else {0: _NO_ROWS}, factors, k
    )
    estimate = null_to_zero(
        F.round(F.col("ceiling") - F.try_divide("total", "n_rows"), RANK_DECIMALS)
    )
    return metadata_df.join(harmonic_sums_df, "series", "left").select(
        *([F.col("_group").alias(by)] if by else []),
        "factor",
        "n_rows",
        F.greatest(estimate, F.lit(0.0)).alias("mi"),
    )


def factor_rank(by: Sequence[str] = ()) -> Column:
    """Return each factor's 1-based rank within its group, by ``mi`` descending, then name."""
    return F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("mi"), "factor"))


def top_factors(scores: DataFrame, n: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``n`` highest-scoring factors in each group, with their ``rank_no``."""
    return scores.withColumn("rank_no", factor_rank(by)).filter(F.col("rank_no") <= n)


def harmonic_number(counts: np.ndarray) -> np.ndarray:
    """Compute ``1 + 1/2 + ... + 1/count`` by lookup for small counts, else by asymptotic expansion."""
    n = np.maximum(counts, len(_HARMONIC_TABLE)).astype(float)
    expansion = (
        np.log(n) + np.euler_gamma + (0.5 - (1 / 12 - 1 / (120 * n * n)) / n) / n
    )
    tabulated = _HARMONIC_TABLE.take(counts, mode="clip")
    return np.where(counts < len(_HARMONIC_TABLE), tabulated, expansion)


def _compute_group_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[int, _GroupStats]:
    scaling = fit_scaling(df, columns, by=["_group"]).limit(_MAX_SERIES + 1).toArrow()
    if len(scaling) > _MAX_SERIES:
        raise ValueError(
            f"over {_MAX_SERIES} pairs of group and factor; use coarser groups"
        )
    scaling = scaling.sort_by([("_group", "ascending"), ("slot", "ascending")])
    groups = {}
    for offset in range(0, len(scaling), len(columns)):
        stats = scaling.slice(offset, len(columns))
        arrays = (stats[name].to_numpy() for name in ("mean", "scale", "varies"))
        groups[stats["_group"][0].as_py()] = _GroupStats(
            offset, stats["n_rows"][0].as_py(), *arrays
        )
    return groups


def _build_series_metadata(
    spark: SparkSession, groups: dict[int, _GroupStats], factors: Sequence[str], k: int
) -> DataFrame:
    """Map each series ID to its group, factor, row count and ``ceiling``, ``H(n - 1) + H(k - 1)``."""
    rows = []
    for key, group in groups.items():
        upper_bound = float(harmonic_number(np.array([group.rows - 1, k - 1])).sum())
        indexed_factors = enumerate(factors, start=group.first_series)
        rows += [
            (series, key, factor, group.rows, upper_bound)
            for series, factor in indexed_factors
        ]
    schema = "series int, _group int, factor string, n_rows long, ceiling double"
    return create_local_df(spark, rows, schema)


def _batch_large_series(
    series_sizes: dict[int, int], cell_points: int
) -> Iterator[dict[int, int]]:
    """Split the large series into batches whose cell boundaries are small enough to broadcast."""
    series_ids = list(series_sizes)
    batch_size = max(
        MAX_CELLS * cell_points // (2 * max(series_sizes.values(), default=1)), 1
    )
    for start in range(0, len(series_ids), batch_size):
        yield {
            series_id: series_sizes[series_id]
            for series_id in series_ids[start : start + batch_size]
        }


def _pack_point_blocks(
    batches: Iterator[pa.RecordBatch],
    groups: dict[int, _GroupStats],
    columns: dict[int, str],
    wanted: frozenset[int],
) -> Iterator[pa.RecordBatch]:
    """Convert each batch of wide rows to one row of packed grid points per series in ``wanted``.

    ``columns`` maps the slot (column index) of each value in a row to its name, with the target last.
    """
    slots = list(columns)
    for batch in batches:
        matrix = arrays_to_matrix(batch["values"])
        line_ids = batch["line_id"].to_numpy()
        for key, row_indices in iter_group_indices(batch["_group"]):
            group = groups[key]
            z = _impute_and_scale(
                matrix[row_indices], group.mean[slots], group.scale[slots]
            ).T
            z = (
                _NOISE * _normal_noise(line_ids[row_indices], list(columns.values()))
                + z
            )
            # A z-score is bounded by the square root of the row count, so this fits the grid.
            *xs, y = (z * (GRID_LIMIT / 2 / np.sqrt(group.rows))).astype(
                np.int64, order="C"
            )
            series_ids = (group.first_series + slot for slot in slots)
            packed = {
                series_id: x.tobytes()
                for series_id, x in zip(series_ids, xs)
                if series_id in wanted
            }
            yield pa.record_batch(
                {
                    "series": pa.array(packed.keys(), pa.int32()),
                    "x": pa.array(packed.values(), pa.binary()),
                    "y": pa.array([y.tobytes()] * len(packed), pa.binary()),
                }
            )


def _impute_and_scale(
    values: np.ndarray, mean: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Mean-impute and standardise, rounding the statistics so summation order has no effect."""
    precision = np.exp2(np.floor(np.log2(scale)) - 24)
    mean, scale = (
        np.round(statistic / precision) * precision for statistic in (mean, scale)
    )
    return np.where(np.isfinite(values), (values - mean) / scale, 0.0)


def _normal_noise(line_ids: np.ndarray, columns: Sequence[str]) -> np.ndarray:
    """Generate standard normal noise per column and line ID using SplitMix64 and Box-Muller."""
    salts = np.array([zlib.crc32(name.encode()) for name in columns], dtype=np.uint64)
    bits = line_ids.astype(np.uint64) * 0x9E3779B97F4A7C15 + salts[:, None]
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        bits ^= bits >> shift
        bits *= multiplier
    radius_draw = (bits >> 32) + 0.5
    angle_draw = bits.astype(np.uint32).astype(np.float32)
    return np.sqrt(-2 * np.log(radius_draw / 2**32)) * np.cos(
        angle_draw * (2 * np.pi / 2**32)
    )


def _small_series_harmonic_sums(
    blocks_df: DataFrame, k: int, num_partitions: int
) -> DataFrame:
    """Sum ``H(nx) + H(ny)`` for each series that fits in a single task."""

    def compute_harmonic_sum(table: pa.Table) -> pa.Table:
        x, y = (unpack_integers(table[axis], copy=False) for axis in ("x", "y"))
        total = sum(
            harmonic_number(counts).sum()
            for counts in count_marginal_neighbours(x, y, k)
        )
        return pa.table({"series": table["series"][:1], "total": [total]})

    # The blocks are small but expensive to search, so their partitions must not be coalesced.
    repartitioned_df = blocks_df.repartitionById(num_partitions, "series")
    return repartitioned_df.groupBy("series").applyInArrow(
        compute_harmonic_sum, _TOTAL_SCHEMA
    )


def _large_series_harmonic_sums(
    blocks_df: DataFrame, series_sizes: dict[int, int], k: int, cell_points: int
) -> DataFrame:
    """Sum ``H(nx) + H(ny)`` for each series that must be distributed across tasks."""

    def compute_harmonic_numbers(counts: pa.Array) -> pa.Array:
        return pa.array(harmonic_number(counts.to_numpy()))

    total = F.sum(
        F.col("times") * F.arrow_udf(compute_harmonic_numbers, "double")("closer")
    )
    counts_df = neighbour_counts(blocks_df, series_sizes, k, cell_points)
    return counts_df.groupBy("series").agg(total.alias("total"))
