"""Exact 2-D k-nearest-neighbour search under the Chebyshev (maximum) norm, within a single task.

Points are ``(2, n)`` arrays of integers no larger than ``GRID_LIMIT``. Integer coordinates make
``value + distance`` exact, so strict distance comparisons are never affected by rounding.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np

GRID_LIMIT = 2**59
FAR_AWAY = 4 * GRID_LIMIT

_LEAF_POINTS = 12
_QUERY_CHUNK = 4096
_TILE_POINTS = 2**17
_SAMPLE_PER_TILE = 512


def _extent(nodes: np.ndarray) -> np.ndarray:
    return np.ptp(nodes, axis=2)


def _spread_at_median(nodes: np.ndarray) -> np.ndarray:
    """Return the point spacing around each axis's median, which is near 0 within a run of ties."""
    quantiles = np.sort(nodes, axis=2).take(
        np.arange(15, 18) * nodes.shape[2] // 32, axis=2
    )
    return np.diff(quantiles, axis=2).min(axis=2)


@dataclass(frozen=True)
class SplitTree:
    """A balanced k-d tree, stored as the axis and value of each split in level order."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, depth: int, width: Callable = _extent
    ) -> tuple[SplitTree, np.ndarray]:
        """Build ``depth`` levels of median splits on the wider axis; return the tree and leaves."""
        padding = np.full((2, -points.shape[1] % 2**depth), FAR_AWAY)
        nodes = np.concatenate([points, padding], axis=1)[:, None, :]
        tree = cls(*np.empty((2, 2**depth - 1), dtype=np.int64))
        for axes, cuts in tree._levels():
            _, n_nodes, size = nodes.shape
            axes[:] = width(nodes).argmax(axis=0)
            coords = nodes[axes, np.arange(n_nodes)]
            order = (
                coords.argpartition(size // 2, axis=1)
                + size * np.arange(n_nodes)[:, None]
            )
            cuts[:] = coords.take(order[:, size // 2])
            nodes = nodes.reshape(2, -1).take(order.reshape(2 * n_nodes, -1), axis=1)
        return tree, nodes

    def _levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for level in range(len(self.cuts).bit_length()):
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            yield self.axes[level_slice], self.cuts[level_slice]

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        coords, n_points = points.ravel(), points.shape[1]
        index = np.arange(n_points)
        node = np.zeros(n_points, dtype=np.int64)
        for axes, cuts in self._levels():
            node = 2 * node + (
                coords.take(axes.take(node) * n_points + index) >= cuts.take(node)
            )
        return node

    def reach(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return every (point index, leaf) pair where the leaf is within the point's radius."""
        coords, n_points = points.ravel(), points.shape[1]
        index = np.arange(n_points)
        node = np.zeros(n_points, dtype=np.int64)
        for axes, cuts in self._levels():
            split_offset = coords.take(axes.take(node) * n_points + index) - cuts.take(
                node
            )
            node = 2 * node + (split_offset >= 0)
            crosses_split = np.flatnonzero(np.abs(split_offset) <= radius)
            node = np.concatenate([node, node.take(crosses_split) ^ 1])
            index = np.concatenate([index, index.take(crosses_split)])
            radius = np.concatenate([radius, radius.take(crosses_split)])
        return index, node


def count_marginal_neighbours(
    x: np.ndarray, y: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """For each point and axis, count the other points closer than its ``k``-th nearest neighbour.

    Counts are yielded in chunks, in no particular order. A search needs many times the memory of
    its points, so the plane is partitioned into tiles that are searched one at a time. Tile
    boundaries come from a sample and never affect the result. Only a sorted copy of each axis and
    each point's tile id stay in memory throughout.
    """
    depth = ((len(x) - 1) // _TILE_POINTS).bit_length()
    sample_idx = np.random.default_rng(0).integers(
        len(x), size=_SAMPLE_PER_TILE << depth
    )
    tile_tree, _ = SplitTree.grow(
        np.stack([x[sample_idx], y[sample_idx]]), depth, _spread_at_median
    )
    tile_ids = np.empty(len(x), np.min_scalar_type(2**depth))
    for start in range(0, len(x), _TILE_POINTS):
        chunk = slice(start, start + _TILE_POINTS)
        tile_ids[chunk] = tile_tree.locate(np.stack([x[chunk], y[chunk]]))

    def get_tile_points(tile: int) -> np.ndarray:
        indices = np.flatnonzero(tile_ids == tile)
        return np.stack([x[indices], y[indices]])

    sorted_axes = np.sort(x), np.sort(y)
    for current_tile in range(2**depth):
        if (points := get_tile_points(current_tile)).size:
            radius = _knn_radius_across_tiles(
                points, k, current_tile, tile_tree, get_tile_points
            )
            yield from (
                count_within_radius(values, radius, axis)
                for values, axis in zip(points, sorted_axes)
            )


def _knn_radius_across_tiles(
    points: np.ndarray,
    k: int,
    current_tile: int,
    tile_tree: SplitTree,
    get_tile_points: Callable,
) -> np.ndarray:
    """Bound each k-NN radius using the current tile, then search other tiles within that bound."""
    radius = compute_knn_radius(points, k)
    index, tile_ids = tile_tree.reach(points, radius)
    index = index[tile_ids != current_tile]
    tile_ids = tile_ids[tile_ids != current_tile]
    if not len(index):
        return radius
    border_idx, inverse = np.unique(index, return_inverse=True)
    best = compute_knn_distances(
        points, points.take(border_idx, axis=1), k + 1, limit=radius[border_idx]
    )
    for tile in np.unique(tile_ids).tolist():
        rows = inverse[tile_ids == tile]
        candidates = get_tile_points(tile)
        queries = points.take(border_idx[rows], axis=1)
        bound = best[rows, k]
        low = (queries - bound).min(axis=1)
        high = (queries + bound).max(axis=1)
        in_bbox = ((candidates >= low[:, None]) & (candidates <= high[:, None])).all(
            axis=0
        )
        distances = compute_knn_distances(
            candidates.compress(in_bbox, axis=1), queries, k, limit=bound
        )
        best[rows] = np.sort(np.hstack([best[rows], distances]), axis=1)[:, : k + 1]
    radius[border_idx] = best[:, k]
    return radius


def compute_knn_radius(points: np.ndarray, k: int) -> np.ndarray:
    """Return the distance from each point to its ``k``-th nearest neighbour, excluding itself."""
    radius, is_exact = _knn_radius_within_ties(points, k)
    unresolved = np.flatnonzero(~is_exact)
    if len(unresolved):
        queries = points.take(unresolved, axis=1)
        radius[unresolved] = compute_knn_distances(
            points, queries, k + 1, limit=radius[unresolved]
        )[:, k]
    return radius


def _knn_radius_within_ties(
    points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fast path for groups of points with nearly equal x, typical of imputed and rounded factors.

    Within a group, neighbours are found by sorting on y. The resulting radius is an upper bound,
    and is exact if it exceeds the group's width but not the gap to the nearest other group.
    Returns the radii and a mask of those known to be exact.
    """
    n_points = points.shape[1]
    x_order, y_order = points.argsort(axis=1)
    x = points[0].take(x_order)
    gaps = np.diff(x, prepend=-FAR_AWAY, append=FAR_AWAY)
    starts = np.flatnonzero(gaps > np.ptp(points, axis=1).max() >> 24)
    group_gap = np.minimum(gaps[starts[:-1]], gaps[starts[1:]])
    width = x[starts[1:] - 1] - x[starts[:-1]]
    group_ids = np.empty(n_points, dtype=np.int64)
    group_ids[x_order] = np.arange(len(width)).repeat(np.diff(starts))

    order = y_order.take(
        np.sort(group_ids.take(y_order) * n_points + np.arange(n_points)) % n_points
    )
    padded = np.pad(
        points.take(order, axis=1), ((0, 0), (k, k)), constant_values=FAR_AWAY
    )
    distances = [
        np.abs(padded[:, i : i + n_points] - padded[:, k:-k]).max(axis=0)
        for i in range(2 * k + 1)
    ]
    # A point and its k nearest neighbours form one of the sliding windows of size k + 1 around it.
    window_radii = (
        reduce(np.maximum, distances[start : start + k + 1]) for start in range(k + 1)
    )
    radius = np.empty(n_points, dtype=np.int64)
    radius[order] = reduce(np.minimum, window_radii)
    return radius, (width.take(group_ids) < radius) & (
        radius <= group_gap.take(group_ids)
    )


def compute_knn_distances(
    points: np.ndarray, queries: np.ndarray, k: int, limit: np.ndarray
) -> np.ndarray:
    """Return ascending distances from each query to its ``k`` nearest points, as ``(queries, k)``.

    Each query's search radius is its ``limit``; larger distances are clipped to that value.
    """
    points = np.concatenate(
        [points, np.full((2, max(k - points.shape[1], 0)), FAR_AWAY)], axis=1
    )
    # Use larger leaves when there are too few queries to amortise building a deep tree.
    leaf_scale = min(math.isqrt(points.shape[1] // max(queries.shape[1], 1)), 16)
    leaf_size = max(_LEAF_POINTS * leaf_scale, _LEAF_POINTS, 2 * k)
    tree, leaves = SplitTree.grow(
        points, max(points.shape[1] // leaf_size, 1).bit_length() - 1
    )
    # Sort queries by leaf for cache locality: each chunk then touches only part of the tree.
    order = tree.locate(queries).argsort()
    distances = np.empty((len(limit), k), dtype=np.int64)
    for start in range(0, len(order), _QUERY_CHUNK):
        chunk = order[start : start + _QUERY_CHUNK]
        distances[chunk] = _search(
            tree, leaves, queries.take(chunk, axis=1), k, limit[chunk]
        )
    return distances


def _search(
    tree: SplitTree, leaves: np.ndarray, queries: np.ndarray, k: int, limit: np.ndarray
) -> np.ndarray:
    """Bound each query's k-NN distances using its own leaf, then search other leaves in range."""
    own_leaf = tree.locate(queries)
    best = np.sort(_leaf_distances(leaves, own_leaf, queries), axis=1)[:, :k].clip(
        max=limit[:, None]
    )
    bound = best[:, -1].copy()

    index, leaf_ids = tree.reach(queries, bound)
    is_other_leaf = leaf_ids != own_leaf.take(index)
    index = index[is_other_leaf]
    leaf_ids = leaf_ids[is_other_leaf]
    distances = _leaf_distances(leaves, leaf_ids, queries.take(index, axis=1))
    closer = np.flatnonzero(distances < bound.take(index)[:, None])
    index = index.take(closer // leaves.shape[2])
    distances = distances.take(closer)

    # Each pass replaces a query's current k-th distance with its closest remaining candidate.
    for _ in range(k):
        min_distance = bound.copy()
        np.minimum.at(min_distance, index, distances)
        closest_idx = np.flatnonzero(distances == min_distance.take(index))
        improved, first_idx = np.unique(index.take(closest_idx), return_index=True)
        best[improved, -1] = min_distance[improved]
        best[improved] = np.sort(best[improved], axis=1)
        bound = best[:, -1].copy()
        is_candidate = distances < bound.take(index)
        is_candidate[closest_idx[first_idx]] = False
        index = index[is_candidate]
        distances = distances[is_candidate]
    return best


def _leaf_distances(
    leaves: np.ndarray, leaf_ids: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    deltas = leaves.take(leaf_ids, axis=1)
    deltas -= queries[:, :, None]
    np.abs(deltas, out=deltas)
    return np.maximum(deltas[0], deltas[1], out=deltas[0])


def count_within_radius(
    values: np.ndarray, radius: np.ndarray, among: np.ndarray | None = None
) -> np.ndarray:
    """Count the other values strictly within each value's radius. Results are ordered by value.

    If ``values`` is a subset, ``among`` must hold the full set, sorted in ascending order.
    """
    order = values.argsort()
    values = values.take(order)
    radius = radius.take(order)
    among = values if among is None else among
    counts = among.searchsorted(values + radius) - among.searchsorted(
        values - radius, "right"
    )
    return np.maximum(counts - 1, 0)
