"""Shingle sets and their min-max hash signatures (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelcast.llm.batches import (
    Words,
    hash_windows,
    counts_to_offsets,
    concat_ranges,
    scramble,
)
from parcelcast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class MinMaxHash:
    """Similarity threshold and LSH banding scheme for near-duplicate detection.

    Each permutation yields two signature values. The defaults give 48 bands, with a false negative probability of 5e-7
    for a pair exactly at the threshold and 1e-10 at a similarity of 0.85.
    """

    shingle_words: int = 5
    percent: int = 80
    permutations: int = 144
    band_width: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.permutations, self.band_width) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "Sizes must be positive, and percent must be above 0 and at most 100"
            )
        if 2 * self.permutations % self.band_width:
            raise ValueError("band_width must divide twice the number of permutations")

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes after ASCII lowercasing.

        Text shorter than the shingle size is treated as one shingle.
        """
        words = Words.of(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.firsts, counts)
        shingle_widths = np.repeat(widths, counts)
        hashes = np.empty(len(starts), np.uint64)
        for width in np.unique(widths):
            hashes[shingle_widths == width] = hash_windows(
                words.hashes, starts[shingle_widths == width], width
            )
        sorted_hashes = map(np.sort, np.split(hashes, counts_to_offsets(counts)[1:-1]))
        return [
            np.delete(row, np.flatnonzero(row[1:] == row[:-1])) for row in sorted_hashes
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature per set: the minimum under each permutation, then the maxima. Empty sets get zeros."""
        sizes = np.array([len(shingles) for shingles in sets])
        starts = counts_to_offsets(sizes)[:-1][sizes > 0]
        values = np.concatenate(sets).astype(np.uint32)
        random_bits = scramble(
            np.arange(1, self.permutations + 1, dtype=np.uint64)
            + np.uint64(self.seed << 32)
        )
        multipliers = random_bits.astype(np.uint32) | 1
        increments = (random_bits >> 32).astype(np.uint32)
        extrema = np.empty((2, self.permutations, len(starts)), np.uint32)
        for i, (multiplier, increment) in enumerate(zip(multipliers, increments)):
            permuted = values * multiplier + increment
            extrema[0, i] = np.minimum.reduceat(permuted, starts)
            extrema[1, i] = np.maximum.reduceat(permuted, starts)
        signatures = np.zeros((len(sets), 2 * self.permutations), np.uint64)
        signatures[sizes > 0] = extrema.reshape(2 * self.permutations, len(starts)).T
        return signatures

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the LSH bucket keys, with one row per set and one column per band."""
        values = self.signatures(sets).ravel()
        keys = hash_windows(
            values, np.arange(0, len(values), self.band_width), self.band_width
        )
        return keys.view(np.int64).reshape(len(sets), -1)

    def are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two full, non-empty shingle sets meets the threshold."""
        return self._reaches(
            len(np.intersect1d(left, right, assume_unique=True)), len(left) + len(right)
        )

    def first_partners(
        self, sets: list[np.ndarray], candidates: list[np.ndarray]
    ) -> Iterator[tuple[int, int]]:
        """Yield (set index, candidate index) for each set's first match, if any. Expects full, non-empty sets."""
        if not candidates:
            return
        sizes = np.array([len(candidate) for candidate in candidates])
        shingles, inverse = np.unique(np.concatenate(candidates), return_inverse=True)
        for query_idx, query in enumerate(sets):
            positions = shingles.searchsorted(query).clip(max=len(shingles) - 1)
            in_query = np.zeros(len(shingles), bool)
            in_query[positions[shingles[positions] == query]] = True
            intersection_sizes = np.add.reduceat(
                in_query.take(inverse), counts_to_offsets(sizes)[:-1], dtype=np.int64
            )
            for match_idx in np.flatnonzero(
                self._reaches(intersection_sizes, len(query) + sizes)
            )[:1]:
                yield query_idx, match_idx

    def _reaches(
        self, intersection_size: int | np.ndarray, size_sum: int | np.ndarray
    ) -> bool | np.ndarray:
        return 100 * intersection_size >= self.percent * (size_sum - intersection_size)
