"""Document fingerprinting with one-permutation MinHash, using only built-in DataFrame functions.

Each shingle is hashed once (Li, Owen and Zhang, 2012). The top bits of the hash select a bin, and
each bin keeps its minimum hash. Empty bins are filled by optimal densification (Shrivastava, 2017).
Only the low-order bits of each bin are stored, and the similarity estimate is corrected for random
collisions (b-bit MinHash; Li and König, 2010). No shuffle is required.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of probes for an empty bin before falling back to ranking all non-empty bins.
DIRECT_PROBES = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _bitwise_or_all(values: list[Column]) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), values)


@dataclass(frozen=True)
class OnePermutationMinHash:
    """Compute fingerprints of `bins` * `bits` bits over shingles of `shingle_words` words.

    Text is lowercased and split on whitespace. A text with fewer than `shingle_words` words yields
    a single shingle of all its words. Empty and null texts yield a single empty shingle, so they
    match each other and no other text.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16):
            raise ValueError("a bin keeps 1, 2, 4, 8 or 16 bits")
        if self.bins < 64 or self.bins.bit_count() != 1 or self.shingle_words < 1:
            raise ValueError(
                "bins must be a power of two from 64, and a shingle needs a word"
            )

    @property
    def _value_bits(self) -> int:
        return 65 - self.bins.bit_length()

    def _bin(self, hash_value: Column) -> Column:
        return F.shiftright(hash_value, self._value_bits)

    def _shingle_hashes(self, words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda i: F.xxhash64(F.slice(words, i, self.shingle_words))
        )

    def _least_per_bin(self, hashes: Column) -> Column:
        """Return each bin's minimum hash, or null if empty, using its upper bound as a sentinel."""
        max_value = (1 << self._value_bits) - 1
        half = self.bins // 2
        sentinels = (
            f"{(n << self._value_bits) + max_value}L" for n in range(-half, half)
        )

        def take_first_per_bin(sorted_hashes: Column) -> Column:
            return F.filter(
                sorted_hashes,
                lambda value, i: ~self._bin(value).eqNullSafe(
                    self._bin(F.get(sorted_hashes, i - 1))
                ),
            )

        min_hashes = _let(
            F.sort_array(F.concat(hashes, F.expr(f"array({', '.join(sentinels)})"))),
            take_first_per_bin,
        )
        return F.transform(
            min_hashes, lambda x: F.when(x.bitwiseAND(max_value) != max_value, x)
        )

    def _densified(self, bins: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its own pseudorandom probe sequence.

        The sequence depends only on the bin index, never on the text. It starts with the direct
        probes and continues through all bins in hash order, so a non-empty bin is always found.
        """

        def find_fill_value(bin_idx: Column, non_empty: Column) -> Column:
            probes = (
                F.get(bins, F.hash(bin_idx, F.lit(attempt)).bitwiseAND(self.bins - 1))
                for attempt in range(DIRECT_PROBES)
            )
            ranked = F.transform(
                non_empty,
                lambda x: F.struct(F.xxhash64(bin_idx, self._bin(x)), x.alias("v")),
            )
            return F.coalesce(*probes, F.array_min(ranked)["v"])

        return _let(
            F.filter(bins, lambda value: value.isNotNull()),
            lambda non_empty: F.transform(
                bins, lambda x, i: F.coalesce(x, find_fill_value(i, non_empty))
            ),
        )

    def _packed(self, bins: Column) -> Column:
        bins_per_long = 64 // self.bits

        def pack(start: Column) -> Column:
            low_bits = [
                F.get(bins, start + n).bitwiseAND(2**self.bits - 1)
                for n in range(bins_per_long)
            ]
            return _bitwise_or_all(
                [F.shiftleft(value, n * self.bits) for n, value in enumerate(low_bits)]
            )

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_long)), pack
        )

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of the whole text as an array of 64-bit integers."""
        words = F.array_remove(
            F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), ""
        )
        bins = self._least_per_bin(_let(words, self._shingle_hashes))
        return _let(_let(bins, self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingles from their fingerprints.

        Returns exactly 1 for equal fingerprints, and null if either is null.
        """
        lsb_mask = (
            sum(1 << bit for bit in range(0, 64, self.bits)) if self.bits > 1 else -1
        )

        def add_mismatches(acc: Column, diff: Column) -> Column:
            mismatch_bits = _bitwise_or_all(
                [F.shiftrightunsigned(diff, shift) for shift in range(self.bits)]
            )
            return acc + F.bit_count(mismatch_bits.bitwiseAND(lsb_mask))

        diffs = F.zip_with(left, right, lambda x, y: x.bitwiseXOR(y))
        match_rate = 1 - F.aggregate(diffs, F.lit(0), add_mismatches) / self.bins
        collision_prob = 0.5**self.bits
        similarity = (match_rate - collision_prob) / (1 - collision_prob)
        return _let(similarity, lambda value: F.when(value < 0, 0.0).otherwise(value))

    def with_fingerprints(self, docs: DataFrame) -> DataFrame:
        """Add the `fingerprint` of the `text` column to every row, including duplicates."""
        return docs.withColumn("fingerprint", self.fingerprint(F.col("text")))


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_parts = F.transform(fingerprint, lambda part: F.lpad(F.hex(part), 16, "0"))
    return F.lower(F.array_join(hex_parts, ""))
