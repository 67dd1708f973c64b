"""Shingling, min-max hash LSH banding, and exact Jaccard comparison within a bounded block of shingle sets."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from thermoline.llm.arrays import (
    distinct,
    lengths_to_offsets,
    offsets_to_row_indices,
    mark_run_starts,
)
from thermoline.llm.words import HASH_MULTIPLIER, Words

_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criteria and the LSH settings used to generate candidates.

    A text's shingles are its distinct n-grams of `shingle_words` words, after ASCII lowercasing; a shorter text is a
    single shingle. Two sets are linked if their Jaccard similarity is at least `threshold`. A band matches with a
    probability of about similarity ** (2 * `band_permutations`), so the defaults miss 3 in 10 million pairs at exactly
    0.8, and fewer above it. Lower thresholds need more bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 50
    band_permutations: int = 3
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_permutations) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and the sizes must be positive."
            )

    def reached(self, intersection_size, union_size):
        """Check whether the Jaccard ratio meets the threshold, using exact integer arithmetic on arrays or columns."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return intersection_size * denominator >= union_size * numerator

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingles as sorted, distinct 64-bit hashes."""
        hashes, offsets = Words(pc.ascii_lower(texts)).window_hashes(
            self.shingle_words, keep_short=True
        )
        return [distinct(hashes[start:stop]) for start, stop in pairwise(offsets)]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the min and max hash of each non-empty set per permutation, with shape (sets, permutations, 2).

        One hashing pass yields both values, and each matches between two sets with a probability equal to their
        Jaccard similarity (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).
        """
        n_permutations = self.bands * self.band_permutations
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=n_permutations, dtype=np.uint32
            )
            | 1
        )
        signatures = np.empty((len(shingle_sets), n_permutations, 2), np.uint32)
        if shingle_sets:
            # Shingles are already hashed, so multiplying by an odd number is a good enough permutation.
            shingles = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
            starts = lengths_to_offsets(
                [len(shingle_set) for shingle_set in shingle_sets]
            )[:-1]
            permuted = np.empty_like(shingles)
            for index, multiplier in enumerate(multipliers):
                np.multiply(shingles, multiplier, out=permuted)
                signatures[:, index, 0] = np.minimum.reduceat(permuted, starts)
                signatures[:, index, 1] = np.maximum.reduceat(permuted, starts)
        return signatures

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one LSH bucket key per non-empty set and band, hashing the band index with its minima and maxima."""
        band_values = self.signatures(shingle_sets).reshape(
            len(shingle_sets), self.bands, 2 * self.band_permutations
        )
        keys = np.arange(self.bands, dtype=np.uint64) << 32
        for column in np.moveaxis(band_values, 2, 0):
            keys = (keys ^ column) * HASH_MULTIPLIER
            keys ^= keys >> 32
        return keys.view(np.int64)

    def smallest_linked(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Label each set in a bounded block with the smallest index in its connected component, by exact Jaccard."""
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        intersections = _intersection_sizes(shingle_sets, sizes)
        adjacency = self.reached(
            intersections, sizes[:, None] + sizes - intersections
        ) & (intersections > 0)
        roots = np.arange(len(shingle_sets))
        while not np.array_equal(
            min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1), roots
        ):
            roots = min_roots[min_roots]
        return roots


def _intersection_sizes(
    shingle_sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix, skipping shingles that occur in only one set."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    is_first = mark_run_starts(shingles[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = offsets_to_row_indices(lengths_to_offsets(sizes))[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    sizes = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for start, stop in pairwise(
        [*np.flatnonzero(mark_run_starts(columns // _SHINGLE_BATCH_SIZE)), len(columns)]
    ):
        batch_columns = columns[start:stop] - columns[start]
        incidence = np.zeros((len(shingle_sets), batch_columns[-1] + 1), np.float32)
        incidence[rows[start:stop], batch_columns] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes
