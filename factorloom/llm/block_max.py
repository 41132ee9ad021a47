"""Exact top-k search over sparse non-negative vectors with a block-max inverted index.

Examples are ordered so that similar ones are adjacent, then partitioned into blocks. Posting lists
of rare terms are short and always scanned in full. Those of common terms are stored per block,
along with each block's maximum weight. A query's products with the rare terms and these maxima give
an upper bound on every score in a block (Ding and Suel, 2011). A search scores the blocks with the
highest bounds first, then only those that can still reach the k-th score. Queries run in batches.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from factorloom.llm import ragged

_DECIMALS = 9
_DENSE_TERM_FRACTION = 1 / 32
_MAX_DENSE_CELLS = 2**24
_CELLS_PER_BATCH = 2**21
_INITIAL_BLOCKS = 2


class SparseRows(NamedTuple):
    """Sparse vectors stored as concatenated indices (``places``), values and per-row lengths."""

    places: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def of_rows(self, row_mask: np.ndarray) -> SparseRows:
        """Return the rows where ``row_mask`` is true."""
        entry_mask = np.repeat(row_mask, self.lengths)
        return SparseRows(
            self.places[entry_mask], self.values[entry_mask], self.lengths[row_mask]
        )


class BlockMaxIndex:
    """Inverted index over sparse examples whose indices are term ids less than ``terms``."""

    def __init__(self, examples: SparseRows, terms: int, block_size: int = 256) -> None:
        term_ids, weights, lengths = examples
        row_ids = ragged.parent_indices(lengths)
        doc_freqs = np.bincount(term_ids, minlength=terms)
        num_blocks = max(-(-len(lengths) // block_size), 1)
        top_terms = np.argsort(-doc_freqs, kind="stable")[
            : _MAX_DENSE_CELLS // (num_blocks * block_size)
        ]
        dense_terms = top_terms[
            doc_freqs[top_terms] > _DENSE_TERM_FRACTION * len(lengths)
        ]
        self._column_of = np.full(terms, -1)
        self._column_of[dense_terms] = np.arange(len(dense_terms))

        columns = self._column_of[term_ids]
        is_rare = columns < 0
        matrix = np.zeros((num_blocks * block_size, max(len(dense_terms), 1)))
        matrix[row_ids[~is_rare], columns[~is_rare]] = weights[~is_rare]
        self._examples = np.lexsort((matrix.max(axis=1), matrix.argmax(axis=1)))
        self._blocks = matrix[self._examples].reshape(num_blocks, block_size, -1)
        self._maxima = self._blocks.max(axis=1).T

        posting_order = np.flatnonzero(is_rare)[np.argsort(term_ids[is_rare])]
        self._slots = np.argsort(self._examples).astype(np.int32)[
            row_ids[posting_order]
        ]
        self._weights = weights[posting_order]
        self._sizes = doc_freqs * (self._column_of < 0)
        self._starts = ragged.bounds(self._sizes)

    def search(self, queries: SparseRows, k: int) -> SparseRows:
        """Return each query's top ``k`` examples by positive dot product, in descending order.

        Products are rounded to nine decimals, and ties are broken by lowest example index.
        """
        terms, weights, lengths = queries
        costs = (
            ragged.sums(self._sizes[terms], lengths)
            + len(self._examples)
            + len(self._maxima)
        )
        offsets = ragged.bounds(lengths)
        results = [(lengths[:0], np.empty(0), lengths[:0])]
        for batch in ragged.chunk_slices(costs, _CELLS_PER_BATCH):
            entries = slice(offsets[batch.start], offsets[batch.stop])
            results.append(
                self._search(
                    SparseRows(terms[entries], weights[entries], lengths[batch]), k
                )
            )
        return SparseRows(*map(np.concatenate, zip(*results)))

    def _search(self, queries: SparseRows, k: int) -> SparseRows:
        terms, weights, lengths = queries
        query_ids = ragged.parent_indices(lengths)
        sizes = self._sizes[terms]
        num_slots = len(self._examples)
        postings = ragged.concat_ranges(self._starts[terms], sizes)
        cells = np.repeat(query_ids * num_slots, sizes) + self._slots[postings]
        products = np.repeat(weights, sizes) * self._weights[postings]
        scores = np.bincount(cells, products, len(lengths) * num_slots).astype(
            float, copy=False
        )
        scores = scores.reshape(len(lengths), *self._blocks.shape[:2])

        columns = self._column_of[terms]
        dense_queries = np.zeros((len(lengths), len(self._maxima)))
        dense_queries[query_ids[columns >= 0], columns[columns >= 0]] = weights[
            columns >= 0
        ]
        upper_bounds = scores.max(axis=2) + dense_queries @ self._maxima
        initial_mask = np.argsort(np.argsort(-upper_bounds)) < _INITIAL_BLOCKS
        self._open(initial_mask, dense_queries, scores)
        self._open(
            ~initial_mask & (upper_bounds >= _top_k_threshold(scores, k)),
            dense_queries,
            scores,
        )

        scores = scores.reshape(len(lengths), num_slots)
        query_ids, slots = np.nonzero(scores >= _top_k_threshold(scores, k))
        examples = self._examples[slots]
        products = scores[query_ids, slots].round(_DECIMALS)
        counts = np.bincount(query_ids, minlength=len(lengths))
        top_k = np.lexsort((examples, -products, query_ids))[
            ragged.concat_ranges(0, counts) < k
        ]
        return SparseRows(examples[top_k], products[top_k], np.minimum(counts, k))

    def _open(
        self, wanted: np.ndarray, dense_queries: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add the dense-term products to ``scores`` for the (query, block) pairs in ``wanted``."""
        for block in np.flatnonzero(wanted.any(axis=0)):
            query_ids = np.flatnonzero(wanted[:, block])
            scores[query_ids, block] += dense_queries[query_ids] @ self._blocks[block].T


def _top_k_threshold(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a positive per-query threshold below which no score can round into the top ``k``."""
    flat = scores.reshape(len(scores), -1)
    kth = max(flat.shape[1] - k, 0)
    return np.maximum(
        np.partition(flat, kth)[:, [kth]] - 10.0**-_DECIMALS, 10.0**-_DECIMALS
    )
