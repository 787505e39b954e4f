"""b-bit MinHash (Li and König, 2010) over sets of word shingles.

LSH bands over the full minhashes generate candidate pairs. Only the lowest bits of each minhash are
stored, packed into a signature of a few 64-bit words, from which similarity is estimated by popcount.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from holdlog.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    lengths_to_offsets,
    make_list_array,
    map_texts,
    mix64,
    make_struct_array,
)


@dataclass(frozen=True)
class MinHash:
    """Settings for finding sets with a Jaccard similarity of at least `threshold`.

    The band size and minimum estimate are derived from `miss_rate`, which bounds each filter's false
    negative rate for pairs exactly at the threshold. More similar pairs are missed far less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    permutations: int = 128
    bits: int = 2
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.permutations % 64
            or not 1 <= self.bits <= 16
        ):
            raise ValueError(
                "need 0 < threshold <= 1, a multiple of 64 permutations and 1 to 16 bits"
            )

    @cached_property
    def band_rows(self) -> int:
        """The largest number of minhashes per band that `miss_rate` allows, which minimizes false positives."""
        band_sizes = range(1, self.permutations + 1)
        miss_rates = {
            rows: (1 - self.threshold**rows) ** (self.permutations // rows)
            for rows in band_sizes
        }
        return max(
            (rows for rows in band_sizes if miss_rates[rows] <= self.miss_rate),
            default=1,
        )

    @cached_property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to be compared exactly, from the binomial distribution."""
        p_match = self.threshold + (1 - self.threshold) / 2**self.bits
        n = self.permutations
        cdf = accumulate(
            comb(n, k) * p_match**k * (1 - p_match) ** (n - k) for k in range(n + 1)
        )
        return self._corrected(sum(prob <= self.miss_rate for prob in cdf))

    def sign(self, text: Column) -> Column:
        """Return a struct of the text's `n_shingles`, `set_digest`, `bands` and packed `signature`."""
        result_type = "n_shingles long, set_digest binary, bands array<long>, signature array<long>"
        return map_texts(text, self._sign, result_type)

    def shingle(self, text: Column) -> Column:
        """Return a struct of the text's `set_digest` and the 64-bit hashes of its distinct `shingles`."""

        def shingle_batch(texts: pa.Array) -> pa.StructArray:
            hashes, offsets = self._shingle_sets(texts)
            return make_struct_array(
                set_digest=_set_digests(hashes, offsets),
                shingles=make_list_array(hashes.view(np.int64), offsets),
            )

        return map_texts(text, shingle_batch, "set_digest binary, shingles array<long>")

    def unpack(self, signatures: pa.ChunkedArray) -> np.ndarray:
        """Convert signatures to an array of shape (documents, bit planes, 64-bit words)."""
        words = signatures.combine_chunks().flatten().to_numpy().view(np.uint64)
        return words.reshape(len(signatures), self.bits, self.permutations // 64)

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between an unpacked signature and each of the `candidates`."""
        n_mismatches = np.bitwise_count(
            np.bitwise_or.reduce(signature ^ candidates, axis=-2)
        ).sum(axis=-1, dtype=np.int64)
        return self._corrected(self.permutations - n_mismatches)

    def is_similar(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Check whether the Jaccard similarity meets the threshold, using exact integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    def _corrected(self, n_matches: np.ndarray | int) -> np.ndarray | float:
        """Return the fraction of matching minhashes, corrected for random b-bit collisions."""
        collision_prob = 2.0**-self.bits
        return (n_matches / self.permutations - collision_prob) / (1 - collision_prob)

    def _shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
        words = Words.of(pc.ascii_lower(texts))
        starts_shingle = words.remaining() >= self.shingle_words
        starts_shingle[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
        hashes = words.run_hashes(self.shingle_words)[starts_shingle]
        offsets = lengths_to_offsets(starts_shingle)[words.bounds]
        for start, stop in pairwise(offsets):
            hashes[start:stop].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return hashes[is_first[:-1]], lengths_to_offsets(is_first)[offsets]

    def _sign(self, texts: pa.Array) -> pa.StructArray:
        hashes, offsets = self._shingle_sets(texts)
        minhashes = self._minima(hashes, offsets)
        n_bands = self.permutations // self.band_rows
        bands = np.tile(np.arange(n_bands, dtype=np.uint64), (len(texts), 1))
        for row in range(self.band_rows):
            bands = mix64(
                bands * GOLDEN_RATIO_64
                + minhashes[:, row * n_bands : (row + 1) * n_bands]
            )
        bit_planes = np.hstack(
            [np.packbits((minhashes >> bit) & 1, axis=1) for bit in range(self.bits)]
        )
        return make_struct_array(
            n_shingles=np.diff(offsets),
            set_digest=_set_digests(hashes, offsets),
            bands=_matrix_to_list_array(bands.view(np.int64)),
            signature=_matrix_to_list_array(bit_planes.view(np.int64)),
        )

    def _minima(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the minhash for each text and permutation. Permutations have the form (a * x + b) mod 2**32."""
        values = (hashes >> 32).astype(np.uint32)
        has_shingles = np.diff(offsets) > 0
        starts = offsets[:-1][has_shingles]
        minhashes = np.zeros((len(has_shingles), self.permutations), np.uint32)
        constants = mix64(
            np.arange(1, 2 * self.permutations + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ).astype(np.uint32)
        for i, (multiplier, increment) in enumerate(constants.reshape(-1, 2)):
            minhashes[has_shingles, i] = np.minimum.reduceat(
                values * (multiplier | 1) + increment, starts
            )
        # Mix in higher bits; otherwise a shingle's low bits would be correlated across all permutations.
        return minhashes ^ (minhashes >> 13)


def _set_digests(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [
            xxhash.xxh3_128_digest(hashes[start:stop])
            for start, stop in pairwise(offsets)
        ],
        pa.binary(),
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return make_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
