"""Multi-pattern byte string matching (Wu and Manber, 1994).

A window as long as the shortest pattern slides over the text. The hash of its last block of bytes
indexes a shift table, which gives the distance it can advance without missing a match. When the
shift is zero, the same hash selects a bucket of patterns, a hash of the window's first block
filters the bucket, and the remaining candidates are verified against the text.

A single window would need one Python iteration per shift. The text is therefore split into lanes,
each with its own window, and all windows advance in one vectorized step.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from factorloom.llm import ragged

# Texts and patterns are read eight bytes at a time, so they need this many bytes of trailing padding.
PADDING = 8

_LANE_BYTES = 512
_MAX_WINDOW_BYTES = 64
_MAX_COMPARISONS = 2**20
# Group patterns at these length boundaries, since one short pattern would limit the shift for all.
_LENGTH_CLASSES = (8, 16, 32)
# The odd number nearest to 2**64 over the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Matcher(NamedTuple):
    """A matcher for patterns of similar length, stored as ranges of ``data`` sorted by bucket key."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray
    shifts: np.ndarray

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and pattern index of every match, including overlapping ones."""
        window = _window_size(self.lengths)
        text_u64 = _uint64_view(text)
        positions = self._stops(text_u64, window, len(text) - PADDING)
        keys = _bucket_keys(text_u64, positions, window, len(self.shifts))
        bucket_starts = np.searchsorted(self.keys, keys)
        sizes = np.searchsorted(self.keys, keys, "right") - bucket_starts
        matches = [np.empty((2, 0), np.int64)]
        for chunk in ragged.chunk_slices(sizes, _MAX_COMPARISONS):
            candidates = np.repeat(
                positions[chunk], sizes[chunk]
            ), ragged.concat_ranges(bucket_starts[chunk], sizes[chunk])
            matches.append(
                self._confirmed(text_u64, np.stack(candidates), len(text) - PADDING)
            )
        return tuple(np.hstack(matches))

    def _stops(self, text_u64: np.ndarray, window: int, text_length: int) -> np.ndarray:
        """Return the candidate positions, where the shift table gives a shift of zero."""
        positions = np.arange(0, text_length - window + 1, _LANE_BYTES)
        lane_ends = np.minimum(positions + _LANE_BYTES, text_length - window + 1)
        block_size = _block(window)
        candidates = [positions[:0]]
        while len(positions):
            shifts = self.shifts[
                _hashes(
                    text_u64[positions + (window - block_size)],
                    block_size,
                    len(self.shifts),
                )
            ]
            candidates.append(positions[shifts == 0])
            positions = positions + np.maximum(shifts, 1)
            positions, lane_ends = (
                positions[positions < lane_ends],
                lane_ends[positions < lane_ends],
            )
        return np.concatenate(candidates)

    def _confirmed(
        self, text_u64: np.ndarray, candidates: np.ndarray, text_length: int
    ) -> np.ndarray:
        """Return the (position, pattern index) columns of ``candidates`` that match byte for byte."""
        candidates = candidates[
            :, candidates[0] + self.lengths[candidates[1]] <= text_length
        ]
        patterns_u64 = _uint64_view(self.data)
        matches = [candidates[:, :0]]
        offset = 0
        while candidates.size:
            remaining = self.lengths[candidates[1]] - offset
            difference = (
                text_u64[candidates[0] + offset]
                ^ patterns_u64[self.starts[candidates[1]] + offset]
            )
            is_equal = (
                difference << (64 - 8 * np.minimum(remaining, 8)).astype(np.uint64) == 0
            )
            matches.append(candidates[:, is_equal & (remaining <= 8)])
            candidates = candidates[:, is_equal & (remaining > 8)]
            offset = offset + 8
        return np.hstack(matches)


def build_matchers(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[tuple[Matcher, np.ndarray]]:
    """Build matchers for non-empty ranges of ``data``, each paired with the indices of its ranges."""
    classes = np.searchsorted(_LENGTH_CLASSES, lengths, "right")
    data_u64 = _uint64_view(data)
    matchers = []
    for pattern_ids in (
        np.flatnonzero(classes == length_class) for length_class in np.unique(classes)
    ):
        window = _window_size(lengths[pattern_ids])
        block_size = _block(window)
        max_blocks = min(len(pattern_ids) * window, len(data))
        shifts = np.full(
            8 << max_blocks.bit_length(), window - block_size + 1, np.uint8
        )
        for offset in range(window - block_size + 1):
            slots = _hashes(
                data_u64[starts[pattern_ids] + offset], block_size, len(shifts)
            )
            shifts[slots] = window - block_size - offset
        keys = _bucket_keys(data_u64, starts[pattern_ids], window, len(shifts))
        pattern_ids = pattern_ids[np.argsort(keys)]
        matcher = Matcher(
            data, starts[pattern_ids], lengths[pattern_ids], np.sort(keys), shifts
        )
        matchers.append((matcher, pattern_ids))
    return matchers


def _window_size(lengths: np.ndarray) -> int:
    return min(int(lengths.min()), _MAX_WINDOW_BYTES)


def _block(window: int) -> int:
    return min(window // 2 + 1, 8)


def _uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the little-endian uint64 that starts at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _hashes(values: np.ndarray, block_size: int, num_slots: int) -> np.ndarray:
    """Hash the first ``block_size`` bytes of each value into ``num_slots`` slots (a power of two)."""
    mixed = (values << 64 - 8 * block_size) * np.uint64(_HASH_MULTIPLIER)
    return (mixed >> 65 - num_slots.bit_length()).view(np.int64)


def _bucket_keys(
    data_u64: np.ndarray, starts: np.ndarray, window: int, num_slots: int
) -> np.ndarray:
    """Pack each window's suffix hash (high bits) and prefix hash (low 24 bits) into one key."""
    block_size = _block(window)
    suffix_hashes = _hashes(
        data_u64[starts + (window - block_size)], block_size, num_slots
    )
    return suffix_hashes << 24 | _hashes(data_u64[starts], block_size, 2**24)
