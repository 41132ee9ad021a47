"""Vectorized pairwise intersection sizes between two collections of sets."""

from __future__ import annotations

import numpy as np

from factorloom.llm import ragged

# For members of more sets than this, a dense matrix product is cheaper than a postings list.
_MAX_POSTINGS_LENGTH = 8


class SetIndex:
    """An inverted index over non-empty sets of hashes, given as flattened members and set sizes."""

    def __init__(self, members: np.ndarray, sizes: np.ndarray) -> None:
        sort_idx = np.argsort(members)
        self._count = len(sizes)
        self._holders = ragged.parent_indices(sizes)[sort_idx]
        self._starts = np.flatnonzero(ragged.run_start_mask(members[sort_idx]))
        self._members = members[sort_idx[self._starts]]
        postings_lengths = np.diff(self._starts, append=len(members))
        self._common = np.flatnonzero(postings_lengths > _MAX_POSTINGS_LENGTH)
        self._postings = np.where(
            postings_lengths > _MAX_POSTINGS_LENGTH, 0, postings_lengths
        )
        self._matrix = np.zeros((len(self._common), self._count))
        dense_idx = ragged.concat_ranges(
            self._starts[self._common], postings_lengths[self._common]
        )
        self._matrix[
            ragged.parent_indices(postings_lengths[self._common]),
            self._holders[dense_idx],
        ] = 1

    def overlaps(self, members: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return intersection sizes, with one row per query set and one column per indexed set."""
        positions = np.minimum(
            np.searchsorted(self._members, members), len(self._members) - 1
        )
        is_indexed = self._members[positions] == members
        positions = positions[is_indexed]
        query_ids = ragged.parent_indices(sizes)[is_indexed]
        postings_lengths = self._postings[positions]
        set_ids = self._holders[
            ragged.concat_ranges(self._starts[positions], postings_lengths)
        ]
        flat_idx = np.repeat(query_ids * self._count, postings_lengths) + set_ids
        counts = np.bincount(flat_idx, minlength=len(sizes) * self._count).reshape(
            len(sizes), -1
        )
        if len(self._common):
            query_matrix = np.zeros((len(sizes), len(self._common)))
            query_matrix[
                query_ids[postings_lengths == 0],
                np.searchsorted(self._common, positions[postings_lengths == 0]),
            ] = 1
            counts += (query_matrix @ self._matrix).astype(np.int64)
        return counts
