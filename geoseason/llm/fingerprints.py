"""Compact text fingerprints for similarity estimation, using one-permutation MinHash.

Each word shingle is hashed once. The hash's top bits select a bin, and each bin keeps its minimum
hash (Li, Owen and Zhang, 2012). Empty bins are filled by optimal densification (Shrivastava,
2017), and only the low bits of each bin are stored (Li and König, 2010).

Only built-in column expressions are used, so fingerprinting needs one scan and no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoseason.llm.text import ascii_lower, text_or_empty, words

# Fingerprints are packed and compared in groups of this many bits.
GROUP_BITS = 32
GROUP_DIGITS = GROUP_BITS // 4


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares MinHash fingerprints with `bins` values of `bits` bits each."""

    bins: int = 128
    bits: int = 8
    shingle_words: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if self.bins < GROUP_BITS or self.bins.bit_count() != 1:
            raise ValueError(
                f"The bins must number a power of two, at least {GROUP_BITS}."
            )
        if self.bits not in (1, 2, 4, 8, 16) or self.shingle_words < 1:
            raise ValueError(
                "A bin keeps 1, 2, 4, 8 or 16 bits, and a shingle needs a word."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of a full text of any length as a lower-case hex string.

        It depends only on the set of shingles, with A-Z lower-cased, so equal texts get equal
        fingerprints. A text shorter than a shingle is treated as a single shingle. Null, empty and
        blank texts therefore share one fingerprint, which is dissimilar to that of any other text.
        """
        hashes = _let(words(ascii_lower(text_or_empty(text))), self._shingle_hashes)
        min_hashes = _let(F.sort_array(hashes), self._first_of_each_bin)
        return _let(_let(min_hashes, self._densified), self._packed)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints.

        The estimate is corrected for chance collisions in the stored bits. Returns null if either
        fingerprint is null.
        """
        low_bit_mask = sum(1 << shift for shift in range(0, GROUP_BITS, self.bits))

        def parse_group(fingerprint: Column | str, index: Column) -> Column:
            digits = F.substring(fingerprint, index * GROUP_DIGITS + 1, GROUP_DIGITS)
            return F.conv(digits, 16, 10).cast("long")

        def count_mismatches(xor: Column) -> Column:
            folded = xor
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(F.shiftright(xor, shift))
            return F.bit_count(folded.bitwiseAND(low_bit_mask))

        xors = F.transform(
            self._groups(),
            lambda i: parse_group(left, i).bitwiseXOR(parse_group(right, i)),
        )
        mismatches = F.aggregate(
            xors, F.lit(0), lambda acc, xor: acc + count_mismatches(xor)
        )
        expected_if_unrelated = self.bins * (1 - 2.0**-self.bits)
        estimate = 1 - mismatches / expected_if_unrelated
        return _let(estimate, lambda value: F.when(value < 0, 0.0).otherwise(value))

    def _shingle_hashes(self, tokens: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = (
                F.get(tokens, start + offset) for offset in range(self.shingle_words)
            )
            return F.xxhash64(F.lit(self.seed), *shingle)

        last_start = F.greatest(F.size(tokens) - self.shingle_words, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last_start), hash_shingle)

    def _bin(self, value: Column) -> Column:
        return F.shiftrightunsigned(value, 65 - self.bins.bit_length()).cast("int")

    def _first_of_each_bin(self, hashes: Column) -> Column:
        return F.filter(
            hashes,
            lambda value, i: ~self._bin(value).eqNullSafe(
                self._bin(F.get(hashes, i - 1))
            ),
        )

    def _densified(self, min_hashes: Column) -> Column:
        """Return a value for every bin; each empty bin probes the others in its own random order.

        The probe order is defined by a hash of both bin indices, so the first filled bin probed
        is the one with the smallest hash, and no limit on the number of probes is needed.
        """

        def get_bin_value(target: Column, filled: Column) -> Column:
            ranks = F.transform(
                filled, lambda donor: F.xxhash64(target * self.bins + donor)
            )
            first_probed = _let(
                ranks, lambda order: F.array_position(order, F.array_min(order))
            )
            position = _let(
                F.array_position(filled, target),
                lambda pos: F.when(pos > 0, pos).otherwise(first_probed),
            )
            # Rehash with the bin index so that bins sharing a donor have independent collisions.
            return F.xxhash64(F.element_at(min_hashes, position.cast("int")), target)

        all_bins = F.sequence(F.lit(0), F.lit(self.bins - 1))
        return _let(
            F.transform(min_hashes, self._bin),
            lambda filled: F.transform(
                all_bins, lambda target: get_bin_value(target, filled)
            ),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_group = GROUP_BITS // self.bits
        radix = 1 << self.bits

        def group_to_hex(index: Column) -> Column:
            packed = F.aggregate(
                F.slice(values, index * bins_per_group + 1, bins_per_group),
                F.lit(0).cast("long"),
                lambda acc, value: acc * radix + value.bitwiseAND(radix - 1),
            )
            return F.lpad(F.hex(packed), GROUP_DIGITS, "0")

        return F.lower(F.array_join(F.transform(self._groups(), group_to_hex), ""))

    def _groups(self) -> Column:
        return F.sequence(F.lit(0), F.lit(self.bins * self.bits // GROUP_BITS - 1))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if a nested lambda references it."""
    return F.transform(F.array(value), body)[0]
