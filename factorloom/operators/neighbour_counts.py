"""Compute exact neighbour counts for point sets that are too large for a single task.

The plane is partitioned into *cells*, and each axis into *slabs* (range partitions), of similar
size. Boundaries come from a sample, which affects load balance but never the result. Every point
is shuffled for steps 1, 4 and 5. Only points near a boundary are shuffled for steps 2 and 3.

1. A search in each point's own cell bounds its k-NN radius. For interior points the bound is exact.
2. Where the bound crosses a boundary, the halos of the other cells are queried for closer points.
3. Merging the results gives the exact radius, which defines an interval on each axis.
4. The slabs containing the interval's endpoints rank them, however many slabs lie between.
5. The point's own cell subtracts the ranks to get the count.

Points are shuffled as *messages* (the ``_PARCELS`` schema): rows that pack up to ``_PARCEL_POINTS``
points for the cell or slab in ``place``. Message kinds include ``residents`` (a cell's own points),
``visitors`` (cross-cell queries), ``strips`` (halo depths), ``hosts`` (halo points) and ``answers``
(query results).
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.functions.arrays import iter_group_indices, unpack_integers
from factorloom.functions.neighbours import (
    FAR_AWAY,
    SplitTree,
    compute_knn_distances,
    compute_knn_radius,
)
from factorloom.workspace import materialize_to_parquet

# Boundaries and halo depths each take 32 bytes per cell, so this caps each broadcast at 32 MB.
MAX_CELLS = 1_000_000

_SAMPLE_PER_CELL = 64
_PARCEL_POINTS = 65_536
_PIECE_POINTS = 2**17
_POINTS_PER_ROUTING = 2**22
_UNSETTLED = -1
_AXES = ("x", "y")
_PARCELS = pa.schema(
    {
        "series": pa.int32(),
        "kind": pa.string(),
        "place": pa.int64(),
        "size": pa.int64(),
        "payload": pa.binary(),
    }
)


class _SpatialPartition(NamedTuple):
    """One cell or slab of a series, with the series' boundaries and the messages it received."""

    series: int
    place: int
    cells: SplitTree
    slabs: dict[str, np.ndarray]
    parcels: pa.Table

    def open(self, kind: str, width: int) -> np.ndarray:
        """Unpack the payloads of all messages of the given ``kind`` into ``width`` columns."""
        payloads = self.parcels.filter(pc.field("kind") == kind)["payload"]
        return np.ascontiguousarray(unpack_integers(payloads).reshape(-1, width).T)


def neighbour_counts(
    blocks_df: DataFrame, series_sizes: Mapping[int, int], k: int, cell_points: int
) -> DataFrame:
    """Count, for each point and axis, the other points closer than its k-th nearest neighbour.

    ``blocks_df`` has a ``series`` ID and packed integer coordinates ``x`` and ``y``.
    ``series_sizes`` maps each series to its number of points. Returns a frequency table over both
    axes: within ``series``, the neighbour count ``closer`` has frequency ``times``.
    """
    depths = {
        series: ((size - 1) // cell_points).bit_length()
        for series, size in series_sizes.items()
    }
    if sum(2**depth for depth in depths.values()) > MAX_CELLS:
        raise ValueError(
            f"over {MAX_CELLS} cells; pass fewer series at a time or larger cells"
        )
    borders = _broadcast_boundaries(blocks_df, series_sizes, depths)

    def run_step(
        step: Callable, series: int, partition_id: int, messages: pa.Table
    ) -> pa.Table:
        axes, cuts, *slabs = borders.value[series]
        partition = _SpatialPartition(
            series,
            partition_id,
            SplitTree(axes, cuts),
            dict(zip(_AXES, slabs)),
            messages,
        )
        return _build_message_table(series, step(partition, k))

    def shuffle_and_apply(
        messages_df: DataFrame, step: Callable, *extra_keys: str
    ) -> DataFrame:
        def process_group(messages: pa.Table) -> pa.Table:
            return run_step(
                step,
                messages["series"][0].as_py(),
                messages["place"][0].as_py(),
                messages,
            )

        grouped = messages_df.groupBy("series", "place", *extra_keys)
        return grouped.applyInArrow(process_group, from_arrow_schema(_PARCELS))

    def map_local_points(step: Callable) -> DataFrame:
        """Apply a step to each cell's materialised points without a shuffle."""

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cell_keys = (
                    np.int64(batch["series"].to_numpy()) << 32
                    | batch["place"].to_numpy()
                )
                for cell_key, row_indices in iter_group_indices(cell_keys):
                    messages = pa.table(batch.take(row_indices))
                    yield from run_step(
                        step, *divmod(cell_key, 2**32), messages
                    ).to_batches()

        return filter_by_kind("residents").mapInArrow(
            process_batches, from_arrow_schema(_PARCELS)
        )

    def filter_by_kind(*kinds: str) -> DataFrame:
        return materialized_df.where(F.col("kind").isin(*kinds)).select(_PARCELS.names)

    local_search_df = shuffle_and_apply(
        _partition_by_cell(blocks_df, borders), _search_local_neighbours
    )
    materialized_df = materialize_to_parquet(
        local_search_df, by="kind", large_rows=True
    )
    halo_depths = _broadcast_halo_depths(filter_by_kind("strips"), depths)
    halo_df = map_local_points(
        lambda cell, _: _emit_halo_points(
            cell, halo_depths.value[cell.series][cell.place]
        )
    )
    distances_df = shuffle_and_apply(
        filter_by_kind("visitors").union(halo_df), _answer_visitors
    ).union(filter_by_kind("answers"))
    intervals_df = map_local_points(_emit_interior_intervals).union(
        shuffle_and_apply(distances_df, _emit_boundary_intervals)
    )
    ranks_df = shuffle_and_apply(
        intervals_df.unionByName(_compute_slab_offsets(filter_by_kind(*_AXES))),
        _rank,
        "kind",
    )
    counts_df = shuffle_and_apply(ranks_df, _count_neighbours_from_ranks)
    return counts_df.select(
        "series", F.col("place").alias("closer"), F.col("size").alias("times")
    )


def _rows(
    kind: str,
    partition_ids: np.ndarray,
    sizes: np.ndarray,
    payloads: pa.Array | None = None,
) -> pa.RecordBatch:
    """Build messages without the ``series`` column. With no payload, ``size`` carries the value."""
    payloads = (
        pa.nulls(len(partition_ids), pa.binary()) if payloads is None else payloads
    )
    columns = [pa.repeat(kind, len(partition_ids)), partition_ids, sizes, payloads]
    return pa.record_batch(columns, schema=_PARCELS.remove(0))


def _pack_messages(
    kind: str, partition_ids: np.ndarray | int, *columns: np.ndarray
) -> pa.RecordBatch:
    """Sort points by destination partition into one buffer and slice it into messages."""
    partition_ids = np.broadcast_to(partition_ids, len(columns[0]))
    order = partition_ids.astype(
        np.min_scalar_type(partition_ids.max(initial=0))
    ).argsort(kind="stable")
    partition_ids = partition_ids[order]
    points = np.stack(columns, axis=1).take(order, axis=0)
    is_message_start = np.diff(partition_ids, prepend=-1) > 0
    is_message_start[::_PARCEL_POINTS] = True
    offsets = np.append(np.flatnonzero(is_message_start), len(partition_ids))
    buffers = [
        None,
        pa.py_buffer(offsets * 8 * len(columns)),
        pa.py_buffer(points.ravel()),
    ]
    payloads = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return _rows(
        kind,
        partition_ids[is_message_start],
        np.diff(offsets),
        payloads.cast(pa.binary()),
    )


def _build_message_table(series: int, messages: Iterable[pa.RecordBatch]) -> pa.Table:
    table = pa.Table.from_batches(messages, _PARCELS.remove(0))
    return table.add_column(
        0, "series", pa.repeat(pa.scalar(series, pa.int32()), len(table))
    )


def _iter_series_points(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each series' points, buffered across blocks to produce fewer, larger messages.

    Routing needs many times the memory of the points themselves, so a series is flushed once it
    reaches ``_PIECE_POINTS``. All series are flushed once they total ``_POINTS_PER_ROUTING``.
    """
    buffers = defaultdict(list)
    buffer_sizes = Counter()
    total_buffered = 0
    for series, xy in _iter_block_chunks(batches):
        buffers[series].append(xy)
        buffer_sizes[series] += xy.shape[1]
        total_buffered += xy.shape[1]
        full_series = [series] if buffer_sizes[series] >= _PIECE_POINTS else []
        for series_to_flush in (
            list(buffers) if total_buffered >= _POINTS_PER_ROUTING else full_series
        ):
            total_buffered -= buffer_sizes.pop(series_to_flush)
            yield series_to_flush, np.hstack(buffers.pop(series_to_flush))
    yield from ((series, np.hstack(chunks)) for series, chunks in buffers.items())


def _iter_block_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each block in chunks of up to ``_PIECE_POINTS``, copied so the batch can be freed."""
    for batch in batches:
        for series, *packed in zip(
            batch["series"].to_pylist(), *(batch[axis] for axis in _AXES)
        ):
            x, y = (np.frombuffer(values.as_buffer(), np.int64) for values in packed)
            for start in range(0, len(x), _PIECE_POINTS):
                chunk = slice(start, start + _PIECE_POINTS)
                yield series, np.stack([x[chunk], y[chunk]])


def _broadcast_boundaries(
    blocks_df: DataFrame, series_sizes: Mapping[int, int], depths: Mapping[int, int]
) -> Broadcast:
    """Broadcast four rows per series: cell split axes, split values, and x and y slab edges."""

    def sample_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng()
        for series, xy in _iter_series_points(batches):
            fraction = (_SAMPLE_PER_CELL << depths[series]) / series_sizes[series]
            sample = xy[:, rng.random(xy.shape[1]) < fraction]
            yield from _build_message_table(
                series, [_pack_messages("sample", 0, *sample)]
            ).to_batches()

    def compute_boundaries(sample: pa.Table) -> pa.Table:
        xy = unpack_integers(sample["payload"]).reshape(-1, 2).T
        depth = min(depths[sample["series"][0].as_py()], xy.shape[1].bit_length() - 1)
        per_cell = xy.shape[1] >> depth
        xy = np.random.default_rng().choice(
            xy, per_cell << depth, replace=False, axis=1
        )
        tree, _ = SplitTree.grow(xy, depth)
        borders = np.vstack([tree.axes, tree.cuts, np.sort(xy)[:, per_cell::per_cell]])
        return pa.table(
            {"series": sample["series"][:1], "borders": [borders.tobytes()]}
        )

    samples_df = blocks_df.mapInArrow(sample_points, from_arrow_schema(_PARCELS))
    rows = (
        samples_df.groupBy("series")
        .applyInArrow(compute_boundaries, "series int, borders binary")
        .collect()
    )
    borders = {
        row.series: np.frombuffer(row.borders, np.int64).reshape(4, -1) for row in rows
    }
    return blocks_df.sparkSession.sparkContext.broadcast(borders)


def _partition_by_cell(blocks_df: DataFrame, borders: Broadcast) -> DataFrame:
    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for series, xy in _iter_series_points(batches):
            cell_ids = SplitTree(*borders.value[series][:2]).locate(xy)
            yield from _build_message_table(
                series, [_pack_messages("points", cell_ids, *xy)]
            ).to_batches()

    return blocks_df.mapInArrow(assign_cells, from_arrow_schema(_PARCELS))


def _search_local_neighbours(
    cell: _SpatialPartition, k: int
) -> Iterator[pa.RecordBatch]:
    """Index the cell's points, bound their k-NN radius, and count the points in each slab.

    A point whose bound crosses a boundary queries every cell it overlaps, including its own. The
    halo depth required from each remote cell is also emitted.
    """
    xy = cell.open("points", 2)
    radius = compute_knn_radius(xy, k)
    index, target_cells = cell.cells.reach(xy, radius)
    index = index[target_cells != cell.place]
    target_cells = target_cells[target_cells != cell.place]
    source_cells = np.full(len(index), cell.place)
    yield _pack_messages(
        "visitors", target_cells, source_cells, index, *xy[:, index], radius[index]
    )
    yield _compute_halo_depths(cell, target_cells, xy[:, index], radius[index])

    boundary_index = np.unique(index)
    distances = compute_knn_distances(
        xy, xy[:, boundary_index], k + 1, limit=radius[boundary_index]
    )
    yield _pack_messages(
        "answers", cell.place, boundary_index, *xy[:, boundary_index], *distances.T
    )
    radius[boundary_index] = _UNSETTLED
    yield _pack_messages("residents", cell.place, np.arange(len(radius)), *xy, radius)

    for (axis, edges), values in zip(cell.slabs.items(), xy):
        slab_ids, counts = np.unique(edges.searchsorted(values), return_counts=True)
        # Always emit the last slab: it is the only one that can be empty yet contain an endpoint.
        yield _rows(axis, np.append(slab_ids, len(edges)), np.append(counts, 0))


def _side_distances(xy: np.ndarray) -> np.ndarray:
    """Return each point's distance from the left, bottom, right and top, up to a constant."""
    return np.vstack([xy, -xy])


def _compute_halo_depths(
    cell: _SpatialPartition,
    target_cells: np.ndarray,
    xy: np.ndarray,
    radius: np.ndarray,
) -> pa.RecordBatch:
    """Compute how far queries extend into each target cell, on the side facing the source cell."""
    levels_below_split = np.frexp(target_cells ^ cell.place)[1]
    split_node = (len(cell.cells.cuts) + 1 + target_cells >> levels_below_split) - 1
    side = cell.cells.axes[split_node] + 2 * (target_cells < cell.place)
    halo_ids, halo_index = np.unique(4 * target_cells + side, return_inverse=True)
    halo_depths = np.full(len(halo_ids), -FAR_AWAY)
    np.maximum.at(
        halo_depths,
        halo_index,
        _side_distances(xy)[side, np.arange(len(side))] + radius,
    )
    return _rows("strips", halo_ids, halo_depths)


def _broadcast_halo_depths(
    halo_depths_df: DataFrame, depths: Mapping[int, int]
) -> Broadcast:
    """Broadcast, per series, the maximum halo depth on each of the four sides of every cell."""
    max_depths = (
        halo_depths_df.groupBy("series", "place")
        .agg(F.max("size").alias("size"))
        .toArrow()
    )
    halo_ids = max_depths["place"].to_numpy()
    halo_depths = max_depths["size"].to_numpy()
    halos_by_series = {
        series: np.full((2**depth, 4), -FAR_AWAY) for series, depth in depths.items()
    }
    for series, row_indices in iter_group_indices(max_depths["series"]):
        halos_by_series[series].put(halo_ids[row_indices], halo_depths[row_indices])
    return halo_depths_df.sparkSession.sparkContext.broadcast(halos_by_series)


def _emit_halo_points(
    cell: _SpatialPartition, halo_depths: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit the cell's points that may be in range of a query from another cell."""
    xy = cell.open("residents", 4)[1:3]
    yield _pack_messages(
        "hosts",
        cell.place,
        *xy[:, (_side_distances(xy) <= halo_depths[:, None]).any(axis=0)],
    )


def _answer_visitors(cell: _SpatialPartition, k: int) -> Iterator[pa.RecordBatch]:
    """Send each query's ``k + 1`` smallest distances to halo points back to its source cell."""
    queries = cell.open("visitors", 5)
    source_cells, index, *xy, max_radius = queries
    distances = compute_knn_distances(
        cell.open("hosts", 2), queries[2:4], k + 1, limit=max_radius
    )
    yield _pack_messages("answers", source_cells, index, *xy, *distances.T)


def _emit_boundary_intervals(
    cell: _SpatialPartition, k: int
) -> Iterator[pa.RecordBatch]:
    """Merge query results into exact radii and emit the intervals. The nearest match is the point itself."""
    results = cell.open("answers", k + 4)
    query_index = np.tile(results[0], k + 1)
    distances = results[3:].ravel()
    order = np.lexsort((distances, query_index))
    kth_index = order[np.unique(query_index[order], return_index=True)[1] + k]
    return _route_to_slabs(
        cell,
        np.vstack([results[:3, kth_index % results.shape[1]], distances[kth_index]]),
    )


def _emit_interior_intervals(
    cell: _SpatialPartition, _: int
) -> Iterator[pa.RecordBatch]:
    local_points = cell.open("residents", 4)
    return _route_to_slabs(
        cell, local_points.compress(local_points[3] != _UNSETTLED, axis=1)
    )


def _route_to_slabs(
    cell: _SpatialPartition, resolved_points: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Route each point to the slabs containing its value and its interval's endpoints."""
    index, *xy, radius = resolved_points
    for (axis, edges), value in zip(cell.slabs.items(), xy):
        slab_ids = edges.searchsorted(_interval_bounds(value, radius))
        bound, row = np.nonzero(np.diff(slab_ids, axis=0, prepend=-1))
        source_cells = np.full(len(row), cell.place)
        yield _pack_messages(
            axis,
            slab_ids[bound, row],
            source_cells,
            index[row],
            value[row],
            radius[row],
        )


def _interval_bounds(value: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Return start, value and end, where ``(start, end]`` covers values strictly within the radius."""
    return np.stack([value - radius, value, value + np.maximum(radius - 1, 0)])


def _compute_slab_offsets(slab_counts_df: DataFrame) -> DataFrame:
    """Return one message per slab, with no payload and the preceding slabs' point count as ``size``."""
    axis_window = Window.partitionBy("series", "kind").orderBy("place")
    return (
        slab_counts_df.groupBy("series", "kind", "place", "payload")
        .agg(F.sum("size").alias("size"))
        .withColumn("size", F.sum("size").over(axis_window) - F.col("size"))
    )


def _rank(slab: _SpatialPartition, _: int) -> Iterator[pa.RecordBatch]:
    """Send each point's partial neighbour count back to its source cell.

    The count is the end rank minus the start rank, minus one for the point itself. Each slab
    contributes only the terms that fall within it.
    """
    (offset_row,) = slab.parcels.filter(pc.field("payload").is_null()).to_pylist()
    axis = offset_row["kind"]
    offset = offset_row["size"]
    # Sort by value to improve the cache locality of the binary searches.
    points = slab.open(axis, 4)
    source_cells, index, value, radius = points.take(points[2].argsort(), axis=1)
    interval = _interval_bounds(value, radius)
    has_start, has_point, has_end = (
        slab.slabs[axis].searchsorted(interval) == slab.place
    )
    start_rank, end_rank = offset + np.sort(value[has_point]).searchsorted(
        interval[::2], "right"
    )
    partial_counts = (
        has_end * end_rank - has_start * start_rank - (has_point & (radius > 0))
    )
    yield _pack_messages(axis, source_cells, index, partial_counts)


def _count_neighbours_from_ranks(
    cell: _SpatialPartition, _: int
) -> Iterator[pa.RecordBatch]:
    """Sum each point's partial counts; emit each total as ``place`` and its frequency as ``size``."""
    for axis in _AXES:
        index, partial_counts = cell.open(axis, 2)
        counts = np.zeros(index.max() + 1, dtype=np.int64)
        np.add.at(counts, index, partial_counts)
        yield _rows(axis, *np.unique(counts, return_counts=True))
