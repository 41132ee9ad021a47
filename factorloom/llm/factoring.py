"""The task-local steps of relative Lempel-Ziv parsing, run on one batch of documents.

Positions are measured in words. An *offset* (``place`` in column names) is relative to one text or
block; all other positions index into the concatenated texts of the batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from factorloom.llm import ragged
from factorloom.llm.words import TokenizedTexts, ngram_hashes, mix64, split_words

_OFFSET_MASK = np.uint64(2**16 - 1)


@dataclass(frozen=True)
class AnchoredWindows:
    """Sliding windows of ``size`` words, each keyed by its *anchor* (minimizer).

    The anchor is the window's n-gram of ``gram`` words with the smallest hash. It depends only on
    the window's own words, so equal windows have equal anchors at equal offsets, while adjacent
    windows usually share an anchor.
    """

    size: int
    gram: int

    def anchors(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each window's position, its anchor's position, and the hash of every n-gram."""
        gram_hashes = ngram_hashes(hashes, self.gram)
        ranks = gram_hashes & ~_OFFSET_MASK
        min_ranks = ranks[: max(len(hashes) - self.size + 1, 0)].copy()
        for offset in range(1, self.size - self.gram + 1):
            np.minimum(
                min_ranks,
                ranks[offset : offset + len(min_ranks)] + offset,
                out=min_ranks,
            )
        starts = ragged.concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - self.size + 1, 0)
        )
        return (
            starts,
            starts + (min_ranks[starts] & _OFFSET_MASK).astype(np.int64),
            gram_hashes,
        )

    def reference_blocks(
        self,
        words: TokenizedTexts,
        texts: np.ndarray,
        offsets: np.ndarray,
        counts: np.ndarray,
    ) -> tuple[pa.Array, np.ndarray]:
        """Extract all words that a window containing one of the given anchors could cover.

        Block ``i`` comes from text ``texts[i]`` and covers the next ``counts[i]`` anchor offsets,
        which must be ascending. Returns the blocks and each anchor's offset within its block.
        """
        block_idx = ragged.parent_indices(counts)
        text_idx = texts[block_idx]
        ends = np.minimum(offsets + self.size, words.counts[text_idx])
        prev_ends = np.where(ragged.run_start_mask(block_idx), 0, np.roll(ends, 1))
        starts = np.maximum(offsets - (self.size - self.gram), prev_ends)
        sizes = ragged.sums(ends - starts, counts)
        blocks = words.joined(
            ragged.concat_ranges(words.bounds[text_idx] + starts, ends - starts), sizes
        )
        return (
            blocks,
            np.cumsum(ends - starts)
            - (ends - offsets)
            - ragged.bounds(sizes)[block_idx],
        )


class Factorisation:
    """The greedy factorisation of a batch of texts against each text's reference blocks.

    ``factors`` holds the factor columns, ordered by position. ``undecided`` holds the windows whose
    anchor occurs earlier but which cross a boundary of the match around that anchor.
    """

    def __init__(
        self, texts: pa.Array, block_lists: pa.ListArray, windows: AnchoredWindows
    ) -> None:
        self.words = split_words(texts)
        self._windows = windows
        self._hashes = self.words.hashes()
        blocks, block_counts = ragged.from_lists(block_lists)
        seeds, seed_counts = ragged.from_lists(blocks.field("seeds"))
        block_idx = ragged.parent_indices(seed_counts)
        text_idx = ragged.parent_indices(block_counts)[block_idx]
        seed_pos = self.words.bounds[text_idx] + seeds.field("place").to_numpy()
        starts, ends = self._extend(
            seed_pos, text_idx, split_words(blocks.field("text")), block_idx, seeds
        )

        shifts = seeds.field("source_place").to_numpy() - seed_pos
        match_idx, ends = _merge_overlapping_matches(block_idx, shifts, starts, ends)
        is_long_enough = ends - starts[match_idx] >= windows.size
        match_idx = match_idx[is_long_enough]
        ends = ends[is_long_enough]
        selected, factor_starts = _greedy_cover(starts[match_idx], ends)
        self.factors = {
            "start": factor_starts,
            "end": ends[selected],
            "source_id": blocks.field("source_id").take(block_idx[match_idx[selected]]),
            "source_start": factor_starts + shifts[match_idx[selected]],
        }

        num_words = len(self._hashes)
        is_matched = ragged.coverage_mask(
            num_words, starts[match_idx], ends - windows.size + 1
        )
        is_seed = np.zeros(num_words, bool)
        is_seed[seed_pos] = True
        positions, anchors, _ = windows.anchors(self.words, self._hashes)
        self.undecided = positions[is_seed[anchors] & ~is_matched[positions]]

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each batch position to its text index and its offset within that text."""
        text_idx = np.searchsorted(self.words.bounds, positions, "right") - 1
        return text_idx, (positions - self.words.bounds[text_idx]).astype(np.int32)

    def undecided_digests(self) -> np.ndarray:
        """Return a 128-bit digest of each undecided window, as two rows of 64-bit integers."""
        digests = np.zeros((2, len(self.undecided)), np.uint64)
        weights = mix64(np.arange(2 * self._windows.size)).reshape(-1, 2, 1) | 1
        for offset, weight in enumerate(weights):
            digests += weight * self._hashes[self.undecided + offset]
        return digests.view(np.int64)

    def _extend(
        self,
        seed_pos: np.ndarray,
        text_idx: np.ndarray,
        reference: TokenizedTexts,
        block_idx: np.ndarray,
        seeds: pa.Array,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each seed match in both directions, word by word, within its block."""
        ref_hashes = reference.hashes()
        window_size = self._windows.size
        ref_pos = reference.bounds[block_idx] + seeds.field("block_place").to_numpy()

        def count_matching_words(
            start_offset: int, step: int, limits: np.ndarray
        ) -> np.ndarray:
            lengths = np.zeros(len(seed_pos), np.int64)
            active = np.arange(len(seed_pos))
            for i in range(window_size):
                active = active[limits[active] > i]
                offset = start_offset + i * step
                active = active[
                    self._hashes[seed_pos[active] + offset]
                    == ref_hashes[ref_pos[active] + offset]
                ]
                lengths[active] += 1
            return lengths

        max_left = np.minimum(
            seed_pos - self.words.bounds[text_idx],
            ref_pos - reference.bounds[block_idx],
        )
        max_right = np.minimum(
            self.words.bounds[text_idx + 1] - seed_pos,
            reference.bounds[block_idx + 1] - ref_pos,
        )
        max_left = np.minimum(max_left, window_size - self._windows.gram)
        return seed_pos - count_matching_words(
            -1, -1, max_left
        ), seed_pos + count_matching_words(0, 1, max_right)


def _merge_overlapping_matches(
    block_idx: np.ndarray, shifts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent matches that have the same block and shift.

    Returns the index of the first match in each merged group, and the group's end position.
    """
    order = np.lexsort((ends, starts, shifts, block_idx))
    starts, ends = starts[order], ends[order]
    is_new_group = ragged.run_start_mask(block_idx[order], shifts[order]) | (
        starts > np.roll(ends, 1)
    )
    return order[is_new_group], np.maximum.reduceat(ends, np.flatnonzero(is_new_group))


def _greedy_cover(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select the furthest-reaching matches left to right. Return their indices and factor starts."""
    order = np.lexsort((-ends, starts))
    order = order[ragged.run_start_mask(np.maximum.accumulate(ends[order]))]
    starts = starts[order].tolist()
    ends = ends[order].tolist()
    selected, factor_starts, position = [], [], 0
    for i, start in enumerate(starts):
        position = max(position, start)
        if i + 1 == len(starts) or starts[i + 1] > position:
            selected.append(i)
            factor_starts.append(position)
            position = ends[i]
    return order[selected], np.array(factor_starts, np.int64)
