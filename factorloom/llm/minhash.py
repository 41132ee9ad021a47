"""b-bit MinHash sketches of word shingles, and Jaccard similarity estimation from them."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from factorloom.llm import ragged
from factorloom.llm.words import hash_columns, ngram_hashes, mix64, split_words

SKETCH_SCHEMA = "n_shingles long, set_high long, set_low long, bands array<long>, signature array<long>"

_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate criteria and MinHash sketching parameters.

    Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least
    ``threshold``. A shingle is ``shingle_words`` consecutive words, with A to Z lower-cased; a
    shorter text is a single shingle. Shingles are compared by 64-bit hashes.

    A signature keeps the low ``bits`` of each of ``permutations`` min-hashes. The LSH bands and the
    cutoff on estimated similarity are derived so that each has a false negative rate of at most
    ``miss_rate`` for a pair exactly at the threshold, and a far lower one for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 256
    bits: int = 2
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and self.shingle_words > 0
            and self.permutations % 64 == 0
        ):
            raise ValueError(
                "need 0 < threshold < 1, shingles of words, and permutations in 64s"
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows per band)`` for the longest LSH bands that meet the miss rate."""
        for rows in range(16, 0, -1):
            bands = math.ceil(
                math.log(self.miss_rate) / math.log1p(-self.threshold**rows)
            )
            if bands * rows <= self.permutations:
                return bands, rows
        raise ValueError("too few permutations for this threshold and miss rate")

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingle hashes, concatenated, and the set sizes."""
        words, n = split_words(texts), self.shingle_words
        offsets = ragged.bounds(words.counts + n - 1)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[ragged.concat_ranges(offsets[:-1], words.counts)] = words.hashes(
            lower=True
        )
        counts = np.maximum(words.counts - n + 1, words.counts > 0)
        shingles = ngram_hashes(padded, n)[ragged.concat_ranges(offsets[:-1], counts)]
        for start, end in pairwise(ragged.bounds(counts).tolist()):
            shingles[start:end].sort()
        distinct_mask = ragged.run_start_mask(ragged.parent_indices(counts), shingles)
        return shingles[distinct_mask], ragged.sums(distinct_mask, counts)

    def sketch(self, texts: pa.Array) -> dict:
        """Compute the ``SKETCH_SCHEMA`` columns. The two ``set_`` columns hash the whole set."""
        shingles, sizes = self.shingle_sets(texts)
        min_hashes = self._minima(shingles, sizes)
        bands, rows = self.banding()
        band_keys = hash_columns(
            [min_hashes[:, row : bands * rows : rows] for row in range(rows)]
        )
        bit_planes = np.hstack(
            [(min_hashes >> bit & 1).astype(bool) for bit in range(self.bits)]
        )
        signatures = np.packbits(bit_planes, axis=1).view(np.int64)
        return {
            "n_shingles": sizes,
            "set_high": ragged.sums(shingles, sizes).view(np.int64),
            "set_low": ragged.sums(mix64(shingles), sizes).view(np.int64),
            "bands": _matrix_to_lists(band_keys.view(np.int64)),
            "signature": _matrix_to_lists(signatures),
        }

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of signature pairs, corrected for random collisions.

        A signature is a row of bit planes, so the min-hashes that differ in any retained bit are
        counted with one popcount per 64 permutations.
        """
        mismatches = reduce(np.bitwise_or, np.split(left ^ right, self.bits, axis=1))
        return self._corrected(
            self.permutations - np.bitwise_count(mismatches).sum(axis=1)
        )

    @cached_property
    def least_estimate(self) -> float:
        """The estimate cutoff that rejects at most ``miss_rate`` of the pairs at the threshold."""
        n = self.permutations
        p = self.threshold + (1 - self.threshold) / 2**self.bits
        log_pmf = (
            math.log(math.comb(n, k)) + k * math.log(p) + (n - k) * math.log1p(-p)
            for k in range(n + 1)
        )
        min_matches = sum(
            cdf <= self.miss_rate for cdf in accumulate(map(math.exp, log_pmf))
        )
        return self._corrected(min_matches - 0.5)

    def are_links(
        self, overlap: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
    ) -> np.ndarray:
        """Return whether set pairs with these sizes and overlaps meet the Jaccard threshold."""
        numerator, denominator = self.ratio
        return overlap * denominator >= (size_a + size_b - overlap) * numerator

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that borderline pairs are compared exactly."""
        return Fraction(str(self.threshold)).limit_denominator(10**6).as_integer_ratio()

    def _corrected(self, matches: np.ndarray | float) -> np.ndarray | float:
        collision_prob = 2.0**-self.bits
        return (matches / self.permutations - collision_prob) / (1 - collision_prob)

    def _minima(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute each text's min-hashes, rehashed as a product's low bits are poorly mixed."""
        seeds = mix64(np.arange(self.permutations))
        multipliers = seeds.astype(np.uint32) | 1
        values = shingles.astype(np.uint32) | 1
        min_hashes = np.full((len(sizes), self.permutations), 2**32 - 1, np.uint32)
        for text_mins, (start, end) in zip(
            min_hashes, pairwise(ragged.bounds(sizes).tolist())
        ):
            for pos in range(start, end, _SHINGLES_PER_BATCH):
                permuted = (
                    values[pos : min(pos + _SHINGLES_PER_BATCH, end), None]
                    * multipliers
                )
                np.minimum(text_mins, permuted.min(axis=0), out=text_mins)
        return mix64(min_hashes + seeds)


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return ragged.to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
