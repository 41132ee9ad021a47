"""Learned partitions of a vector space (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-nearest-neighbour graph of a sample is split into balanced partitions with a small edge cut.
A softmax classifier then extends the partitioning to the whole space.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from factorloom.llm.learning import fit_softmax

_MAX_IMBALANCE = 0.1
_REFINEMENT_SWEEPS = 12


@dataclass(frozen=True)
class Router:
    """Linear classifier that routes vectors to partitions."""

    centre: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, neighbours: np.ndarray, n_partitions: int
    ) -> Router:
        """Fit the router on distinct vectors and their neighbour indices within the sample.

        Each vector's soft label is the distribution of partitions over itself and its neighbours,
        so the classifier also learns which partitions to probe second and third.
        """
        centre = sample.mean(axis=0)
        scale = (sample - centre).std() or 1.0
        points = (sample - centre) / scale
        labels = balanced_partition(points, neighbours, n_partitions)
        local_labels = np.column_stack([labels, labels[neighbours]])
        targets = np.zeros((len(sample), n_partitions))
        np.add.at(
            targets,
            (np.arange(len(sample))[:, None], local_labels),
            1 / local_labels.shape[1],
        )
        coefficients = fit_softmax(points, targets, penalty=1.0)
        return cls(centre, coefficients[:-1] / scale, coefficients[-1])

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        logits = (vectors - self.centre) @ self.weights + self.bias
        return np.argsort(-logits, axis=1, kind="stable").astype(np.int32)


def balanced_partition(
    points: np.ndarray, neighbours: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Assign nodes to partitions with a small edge cut, keeping sizes within 10% of the mean.

    Recursive bisection produces equal-sized partitions. Nodes are then moved, highest gain first,
    to the partition that holds most of their edges, subject to the balance constraint.
    """
    labels = np.zeros(len(points), np.int64)
    _bisect(points, np.arange(len(points)), labels, 0, n_partitions)
    knn_edges = np.stack(
        [np.repeat(np.arange(len(points)), neighbours.shape[1]), neighbours.ravel()]
    )
    sources, targets = np.hstack([knn_edges, knn_edges[::-1]])
    adjacency = np.split(targets[np.argsort(sources)], np.cumsum(np.bincount(sources)))
    edge_counts = np.zeros((len(points), n_partitions), np.int64)
    np.add.at(edge_counts, (sources, labels[targets]), 1)
    sizes = np.bincount(labels, minlength=n_partitions)
    mean_size = len(points) / n_partitions
    for _ in range(_REFINEMENT_SWEEPS):
        gains = edge_counts.max(axis=1) - edge_counts[np.arange(len(points)), labels]
        for node in np.argsort(-gains, kind="stable")[
            : np.count_nonzero(gains)
        ].tolist():
            old = labels[node]
            new = np.argmax(
                edge_counts[node] * (sizes + 1 <= mean_size * (1 + _MAX_IMBALANCE))
            )
            is_balanced = (
                max(sizes[new] + 1 - mean_size, mean_size - sizes[old] + 1)
                <= mean_size * _MAX_IMBALANCE
            )
            if is_balanced and edge_counts[node, new] > edge_counts[node, old]:
                labels[node] = new
                sizes[[old, new]] += (-1, 1)
                np.add.at(edge_counts, (adjacency[node][:, None], [old, new]), (-1, 1))
    return labels


def _bisect(
    points: np.ndarray,
    members: np.ndarray,
    labels: np.ndarray,
    first_label: int,
    n_partitions: int,
) -> None:
    if n_partitions == 1:
        labels[members] = first_label
        return
    centred = points[members] - points[members].mean(axis=0)
    direction = centred[np.argmax((centred**2).sum(axis=1))]
    for _ in range(16):
        direction = centred.T @ (centred @ direction)
        direction /= np.linalg.norm(direction) or 1.0
    sorted_members = members[np.argsort(centred @ direction)]
    n_left = n_partitions // 2
    split_index = len(members) * n_left // n_partitions
    _bisect(points, sorted_members[:split_index], labels, first_label, n_left)
    _bisect(
        points,
        sorted_members[split_index:],
        labels,
        first_label + n_left,
        n_partitions - n_left,
    )
