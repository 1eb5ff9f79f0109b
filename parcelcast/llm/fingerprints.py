"""Compact one-permutation MinHash document fingerprints, computed with Spark SQL expressions and no shuffle.

See Li, Owen and Zhang, "One Permutation Hashing" (2012); Shrivastava, "Optimal Densification for Fast and Accurate
Minwise Hashing" (2017); and Li and König, "b-Bit Minwise Hashing" (2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.llm.expressions import let, window_hashes, words

_RANDOM_PROBES = 6


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of ``bins * bits`` bits from case-sensitive shingles of ``shingle_words`` words."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill whole 64-bit words, with 16 bits at most"
            )
        if self.shingle_words < 1:
            raise ValueError("shingle_words must be positive")

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of ``text`` as an array of longs.

        Text shorter than the shingle size is treated as one shingle. Null, empty and blank texts share a fingerprint.
        """
        hashes = window_hashes(words(text), self.shingle_words)
        return let(let(self._bin_minima(hashes), self._densify), self._pack)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints, correcting for random collisions."""
        low_bit_mask = (
            sum(1 << offset for offset in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatches(diff: Column) -> Column:
            mismatch_bits = reduce(
                Column.bitwiseOR,
                (F.shiftrightunsigned(diff, shift) for shift in range(self.bits)),
            )
            return F.bit_count(mismatch_bits.bitwiseAND(low_bit_mask))

        diffs = F.zip_with(left, right, lambda x, y: x.bitwiseXOR(y))
        match_rate = (
            1
            - F.aggregate(
                diffs, F.lit(0), lambda acc, diff: acc + count_mismatches(diff)
            )
            / self.bins
        )
        collision_prob = 2.0**-self.bits
        return F.greatest(
            (match_rate - collision_prob) / (1 - collision_prob), F.lit(0.0)
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Return each bin's minimum hash, or null. The high bits are the bin ID, so one sort groups and orders them."""
        shift = 65 - self.bins.bit_length()
        max_offset = (1 << shift) - 1
        bin_ids = F.sequence(
            F.lit(-self.bins // 2).cast("long"), F.lit(self.bins // 2 - 1).cast("long")
        )
        sentinels = F.transform(
            bin_ids, lambda bin_id: F.shiftleft(bin_id, shift).bitwiseOR(max_offset)
        )

        def take_first_per_bin(sorted_hashes: Column) -> Column:
            return F.filter(
                sorted_hashes,
                lambda x, i: (i == 0)
                | (F.shiftright(x.bitwiseXOR(sorted_hashes[i - 1]), shift) != 0),
            )

        minima = let(F.sort_array(F.concat(hashes, sentinels)), take_first_per_bin)
        return F.transform(
            minima, lambda x: F.when(x.bitwiseAND(max_offset) != max_offset, x)
        )

    def _densify(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its probe sequence, which is the same for all texts.

        Probing tries a few independent random bins, then all bins in random order, so it always terminates.
        """

        def fill_empty_bins(non_empty_bins: Column) -> Column:
            def fill_bin(bin_min: Column, bin_idx: Column) -> Column:
                probes = (
                    F.xxhash64(bin_idx, F.lit(-1 - attempt))
                    for attempt in range(_RANDOM_PROBES)
                )
                ranked = F.transform(
                    non_empty_bins,
                    lambda src_bin: F.xxhash64(bin_idx, src_bin)
                    .bitwiseAND(-self.bins)
                    .bitwiseOR(src_bin),
                )
                src_bins = (
                    probe.bitwiseAND(self.bins - 1).cast("int")
                    for probe in (*probes, F.array_min(ranked))
                )
                return F.coalesce(bin_min, *(minima[src_bin] for src_bin in src_bins))

            return F.transform(minima, fill_bin)

        return let(
            F.filter(
                F.sequence(F.lit(0), F.lit(self.bins - 1)),
                lambda i: minima[i].isNotNull(),
            ),
            fill_empty_bins,
        )

    def _pack(self, values: Column) -> Column:
        """Pack each bin's low bits into longs. Rehashing with the bin index makes copied bins collide independently."""
        bins_per_long = 64 // self.bits
        mask = (1 << self.bits) - 1

        def pack_long(first_bin: Column) -> Column:
            return F.aggregate(
                F.sequence(first_bin, first_bin + (bins_per_long - 1)),
                F.lit(0).cast("long"),
                lambda acc, i: F.shiftleft(acc, self.bits).bitwiseOR(
                    F.xxhash64(values[i], i).bitwiseAND(mask)
                ),
            )

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_long)), pack_long
        )


def with_fingerprints(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from each row's full ``text``."""
    return docs.withColumn("fingerprint", fingerprinter.fingerprint("text"))


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    return F.array_join(
        F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), ""
    )
