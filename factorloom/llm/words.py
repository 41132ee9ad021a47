"""Vectorized word splitting and hashing for batches of texts, without a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.llm import ragged

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that every output bit depends on all input bits."""
    mixed = values.astype(np.uint64) + _GOLDEN
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def hash_columns(columns: np.ndarray | list[np.ndarray]) -> np.ndarray:
    """Return one hash per row of the integer columns. Column order affects the result."""
    hashes = mix64(columns[0])
    for column in columns[1:]:
        hashes = mix64(hashes * _GOLDEN + column.astype(np.uint64, copy=False))
    return hashes


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for each sliding window of ``n`` word hashes."""
    count = max(len(hashes) - n + 1, 0)
    ngrams = hashes[:count].copy()
    for offset in range(1, n):
        ngrams *= _FIRST
        ngrams += hashes[offset : offset + count]
    return mix64(ngrams)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, stored as byte ranges of a shared buffer.

    Text ``i`` starts at byte ``text_starts[i]`` and contains the words from ``bounds[i]`` up to but
    not including ``bounds[i + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """Return a 64-bit hash of each whole word, ASCII-lowercasing it first if ``lower``."""
        data = self.data.lower() if lower else self.data
        data_u64 = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return hash_columns(
                [
                    data_u64[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)],
                    remaining,
                ]
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        num_tail_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, num_tail_blocks)
        offsets = 8 * ragged.concat_ranges(1, num_tail_blocks)
        tail_hashes = hash_blocks(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        hashes[long_words] += ragged.sums(tail_hashes, num_tail_blocks)
        return hashes

    def take(self, indices: np.ndarray) -> pa.StringArray:
        """Return the words at ``indices`` as strings."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(offsets) - 1, buffers
        )
        return words_and_gaps.take(2 * indices).cast(pa.string())

    def joined(self, indices: np.ndarray, counts: np.ndarray) -> pa.StringArray:
        """Join the words at ``indices`` into space-separated texts of ``counts`` words each."""
        return pc.binary_join(ragged.to_lists(self.take(indices), counts), " ")


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
    """Split non-null texts on the given ASCII separators, which must include the space."""
    prefixed, sizes = ragged.from_binary(
        pc.binary_join_element_wise("", texts.cast("string"), " ")
    )
    data = prefixed.tobytes() + b" " * 8
    is_word_byte = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    text_starts = ragged.bounds(sizes) + 1
    return TokenizedTexts(
        data, starts, ends, np.searchsorted(starts, text_starts), text_starts[:-1]
    )
