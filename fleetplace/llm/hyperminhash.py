"""HyperMinHash sketches of word shingles (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

The top bits of a shingle's hash select a bucket. Each bucket's register stores its minimum hash as a compact float:
the number of leading zeros and the mantissa bits after them. Two sets match in a bucket with probability roughly
equal to their Jaccard similarity plus the random collision rate, which the estimator corrects for.

Short texts leave buckets empty, and LSH bands of empty registers would all match. Sketches are therefore densified:
an empty bucket copies the register of the first non-empty one in a fixed random order, and is flagged as densified.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetplace.llm.batches import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    run_start_mask,
    sorted_distinct,
    split_words,
    hash_strings,
)

REGISTER_DTYPE = np.dtype("<u2")
# Register layout: one flag bit, five bits for the leading zero count and ten mantissa bits.
_DENSIFIED_FLAG = 1 << 15
_MAX_LEADING_ZEROS = 31
_MANTISSA_BITS = 10
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Sketcher:
    """Builds shingle sets and sketches, with ``shingle_words`` words per shingle and 2 ** ``bucket_bits`` buckets."""

    shingle_words: int = 5
    bucket_bits: int = 8

    @property
    def buckets(self) -> int:
        """The number of registers in a sketch."""
        return 1 << self.bucket_bits

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

        A text with fewer than ``shingle_words`` words, but at least one, produces a single shingle of all its words.
        """
        words, counts = split_words(pc.ascii_lower(texts))
        word_hashes = hash_strings(words.dictionary)[words.indices.to_numpy()]
        sizes = np.where(counts > 0, np.maximum(counts - self.shingle_words + 1, 1), 0)
        starts = np.arange(sizes.sum()) + np.repeat(
            (sizes_to_offsets(counts) - sizes_to_offsets(sizes))[:-1], sizes
        )
        lengths = np.repeat(counts, sizes)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.shingle_words):
            hashes += word_hashes.take(starts + offset, mode="clip") * (
                offset < lengths
            )
            hashes ^= hashes >> np.uint64(32)
            hashes *= _HASH_MULTIPLIER
        return [
            sorted_distinct(text_hashes)
            for text_hashes in np.split(hashes, sizes_to_offsets(sizes)[1:-1])
        ]

    def registers(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one row of registers for each set of sorted hashes."""
        hashes = np.concatenate(shingle_sets)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        slots = sizes_to_segment_ids(sizes) * self.buckets + (
            hashes >> np.uint64(64 - self.bucket_bits)
        ).astype(np.int64)
        is_min = run_start_mask(slots)
        fraction, exponent = np.frexp(
            ((hashes[is_min] << np.uint64(self.bucket_bits)) >> np.uint64(12)) + 0.5
        )
        leading_zeros = np.minimum(52 - exponent, _MAX_LEADING_ZEROS)
        mantissa = ((2 * fraction - 1) * 2**_MANTISSA_BITS).astype(int)
        sparse_registers = np.full(
            (len(shingle_sets), self.buckets), _DENSIFIED_FLAG, REGISTER_DTYPE
        )
        sparse_registers.reshape(-1)[slots[is_min]] = (
            leading_zeros << _MANTISSA_BITS | mantissa
        )
        return self._borrow(sparse_registers, sizes > 0)

    def estimate(
        self, sketch: np.ndarray, size: int, others: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Estimate the collision-corrected Jaccard similarity of ``sketch`` to ``others``, given their set sizes."""
        num_matches = np.count_nonzero(
            (others == sketch) & (sketch < _DENSIFIED_FLAG), axis=1
        )
        num_filled = np.count_nonzero((others & sketch) < _DENSIFIED_FLAG, axis=1)
        collision_rate = self._expected_collisions(size, other_sizes) / num_filled
        return (num_matches / num_filled - collision_rate) / (1 - collision_rate)

    def least_estimate(self, similarity: float, miss_rate: float) -> float:
        """Return a lower bound on the estimate at this similarity, violated with probability at most ``miss_rate``."""
        cdf = 0.0
        for num_matches in range(self.buckets + 1):
            num_mismatches = self.buckets - num_matches
            cdf += (
                math.comb(self.buckets, num_matches)
                * similarity**num_matches
                * (1 - similarity) ** num_mismatches
            )
            if cdf > miss_rate:
                break
        return (num_matches - 1) / self.buckets

    def band_width(self, similarity: float, miss_rate: float) -> int:
        """Return the widest LSH band, in registers, with a false negative rate <= ``miss_rate`` at this similarity."""
        widths = range(1, self.buckets + 1)
        return max(
            (
                w
                for w in widths
                if (1 - similarity**w) ** (self.buckets // w) <= miss_rate
            ),
            default=1,
        )

    def _borrow(
        self, sparse_registers: np.ndarray, has_shingles: np.ndarray
    ) -> np.ndarray:
        rows, empty_buckets = np.nonzero(
            (sparse_registers == _DENSIFIED_FLAG) & has_shingles[:, None]
        )
        if not len(rows):
            return sparse_registers
        probe_order = (
            np.random.RandomState(0)
            .random((self.buckets, self.buckets))
            .argsort(axis=0)
        )
        registers = sparse_registers.copy()
        for source_buckets in probe_order:
            candidates = sparse_registers[rows, source_buckets[empty_buckets]]
            is_filled = candidates < _DENSIFIED_FLAG
            registers[rows[is_filled], empty_buckets[is_filled]] |= candidates[
                is_filled
            ]
            rows = rows[~is_filled]
            empty_buckets = empty_buckets[~is_filled]
        return registers

    def _expected_collisions(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the expected number of matching buckets for disjoint sets.

        Sums the probability that both minima fall in the same mantissa step over all leading zero counts.
        """
        rate = size / self.buckets
        rates = other_sizes / self.buckets
        bounds = 0.5 ** np.arange(_MAX_LEADING_ZEROS + 1)
        interval_probs = np.diff(np.exp(-np.outer(rate + rates, bounds)), axis=1)
        return (
            self.buckets
            * rate
            * rates
            / (rate + rates)
            * (interval_probs @ bounds[1:])
            / 2**_MANTISSA_BITS
        )
