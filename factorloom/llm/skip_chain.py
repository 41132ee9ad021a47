"""A skip-chain conditional random field (Sutton and McCallum, 2004).

Chain edges connect adjacent tokens, and skip edges connect distant mentions of the same word. Each
edge type has a learned potential for every label pair. Together the edges form cycles, so inference
uses loopy belief propagation: sum-product for training and max-product for tagging. The number of
sweeps is fixed so that a document's result does not depend on the other documents in its batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from factorloom.llm.learning import minimise_adam, softmax

_MESSAGE_PASSING_SWEEPS = 5
_WEIGHT_LIMIT = 12
_RIDGE, _LASSO = 0.25, 0.02


@dataclass(frozen=True)
class TokenGraph:
    """Feature ids (one column per token) and edge lists (two rows of token indices per type)."""

    features: np.ndarray
    chain: np.ndarray
    skips: np.ndarray


@dataclass(frozen=True)
class SkipChainCrf:
    """Skip-chain CRF whose weights are log-potentials, with one row per label.

    The columns hold the feature weights, then the pairwise weights for chain edges, then those for
    skip edges. Pairwise columns are indexed by the label at the other end of the edge.
    """

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: TokenGraph,
        labels: np.ndarray,
        weight_bounds: np.ndarray,
        n_labels: int,
    ) -> SkipChainCrf:
        """Maximise the regularised likelihood of ``labels``, where 0 marks a non-entity token.

        The two rows of ``weight_bounds`` hold each feature's minimum and maximum weight for entity
        labels. Weights with a lower bound of zero get an L1 penalty to keep them sparse. Edge
        weights can only penalise label disagreement.
        """
        n_features = weight_bounds.shape[1]
        shape = (n_labels, n_features + 2 * n_labels)
        lower, upper = np.zeros((2, *shape), np.float32)
        lower[1:, :n_features], upper[1:, :n_features] = weight_bounds
        lower[:, n_features:] = -_WEIGHT_LIMIT * np.tile(1 - np.eye(n_labels), 2)
        l1_gradient = np.float32(_LASSO) * (lower == 0)

        one_hot = np.eye(n_labels, dtype=np.float32)[:, labels]
        pair_counts = [
            one_hot[:, src] @ one_hot[:, dst].T
            for src, dst in (graph.chain, graph.skips)
        ]

        is_trainable = weight_bounds.any(axis=0)[graph.features]
        feature_ids = graph.features[is_trainable]
        token_indices = np.nonzero(is_trainable)[1]

        def count_features(
            marginals: np.ndarray, pair_counts: list[np.ndarray]
        ) -> np.ndarray:
            return np.hstack(
                [
                    _sum_by_group(
                        feature_ids, marginals.take(token_indices, axis=1), n_features
                    ),
                    *pair_counts,
                ]
            )

        observed = count_features(one_hot, pair_counts)

        def gradient(weights: np.ndarray) -> np.ndarray:
            expected = count_features(*cls(weights)._propagate(graph, np.matmul))
            return expected - observed + _RIDGE * weights + l1_gradient

        return cls(
            minimise_adam(
                gradient, np.zeros(shape, np.float32), 80, 0.6, (lower, upper)
            )
        )

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return the marginal probability of each label, with one column per token."""
        return self._propagate(graph, np.matmul)[0]

    def max_marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return the normalised score of the best labelling that gives each token each label."""
        return self._propagate(graph, _max_product)[0]

    def _propagate(
        self, graph: TokenGraph, message_fn: Callable
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the token beliefs and the expected label-pair counts for each edge type."""
        n_labels = len(self.weights)
        n_tokens = graph.features.shape[1]
        chain, skip = np.split(np.exp(self.weights[:, -2 * n_labels :]), 2, axis=1)
        # Edge directions are stored in pairs, so ``direction ^ 1`` is the reverse of ``direction``.
        senders = [*graph.chain, *graph.skips]
        potentials = [chain.T, chain, skip.T, skip]
        messages = [np.zeros((n_labels, len(nodes)), np.float32) for nodes in senders]
        belief = sum(self.weights.take(row, axis=1) for row in graph.features)

        def cavity(direction: int) -> np.ndarray:
            return softmax(
                belief.take(senders[direction], axis=1) - messages[direction ^ 1], 0
            )

        for _ in range(_MESSAGE_PASSING_SWEEPS):
            for direction in reversed(range(len(senders))):
                delta = (
                    np.log(message_fn(potentials[direction], cavity(direction)))
                    - messages[direction]
                )
                messages[direction] += delta
                belief += _sum_by_group(senders[direction ^ 1], delta, n_tokens)
        pair_counts = []
        for potential, src, dst in (
            (chain, cavity(0), cavity(1)),
            (skip, cavity(2), cavity(3)),
        ):
            pair_counts.append(
                potential * ((src / (src * (potential @ dst)).sum(axis=0)) @ dst.T)
            )
        return softmax(belief, 0), pair_counts


def _max_product(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return np.stack([(row[:, None] * columns).max(axis=0) for row in matrix])


def _sum_by_group(groups: np.ndarray, columns: np.ndarray, n_groups: int) -> np.ndarray:
    return np.stack(
        [np.bincount(groups, row, n_groups) for row in columns], dtype=np.float32
    )
