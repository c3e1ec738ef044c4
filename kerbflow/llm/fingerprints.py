"""Document fingerprints by b-bit one-permutation MinHash, in built-in functions.

Every shingle is hashed once. The hash's high bits choose a bin, and each bin keeps its least hash
(Li, Owen and Zhang, 2012). An empty bin borrows from the first filled bin in a probe sequence of
its own (optimal densification; Shrivastava, 2017). Only the low bits of each bin are stored, and
the chance that they agree by accident is taken out of the estimate (Li and König, 2010).

A fingerprint is a column expression of one text: it needs no shuffle, and equal texts and repeated
rows get equal fingerprints. Texts are lower-cased and count whole at any length. One with fewer
words than a shingle has them all as its only shingle; null, empty and blank texts are all alike.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.llm.corpus import WORD_PATTERN

_QUICK_PROBES = 12


@dataclass(frozen=True)
class OnePermutationMinHash:
    """Fingerprints of ``bins`` times ``bits`` bits, over shingles of ``shingle_words`` words."""

    bins: int = 128
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        are_powers_of_two = self.bins.bit_count() == self.bits.bit_count() == 1
        if not are_powers_of_two or self.bits > 32 or self.bins * self.bits < 64:
            raise ValueError(
                f"bins and bits must be powers of two that fill whole longs: {self}"
            )

    def fingerprint(self, text: Column) -> Column:
        """The low bits of all bins, packed into an array of longs."""
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
        )
        steps = [self._hashes, self._minima, self._bins, self._densified, self._packed]
        return reduce(_bind_once, steps, words)

    def likeness(self, first: Column, second: Column) -> Column:
        """The Jaccard similarity that two fingerprints estimate, from 0 to 1."""
        lowest_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        mask = F.lit(int.from_bytes(lowest_bits.to_bytes(8), signed=True))

        def differing_bins(left: Column, right: Column) -> Column:
            shifted = [
                F.shiftrightunsigned(left.bitwiseXOR(right), n)
                for n in range(self.bits)
            ]
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(mask)
            )

        counts = F.zip_with(first, second, differing_bins)
        agreement = (
            1 - F.aggregate(counts, F.lit(0), lambda total, n: total + n) / self.bins
        )
        by_chance = 0.5**self.bits
        return F.greatest((agreement - by_chance) / (1 - by_chance), F.lit(0.0))

    def _hashes(self, words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
        )
        hashes = F.transform(
            starts, lambda at: F.xxhash64(F.slice(words, at, self.shingle_words))
        )
        return F.sort_array(hashes)

    def _bin_of(self, value: Column) -> Column:
        return F.shiftrightunsigned(value, 65 - self.bins.bit_length())

    def _minima(self, ordered: Column) -> Column:
        def opens_bin(value: Column, place: Column) -> Column:
            return ~self._bin_of(value).eqNullSafe(
                self._bin_of(F.get(ordered, place - 1))
            )

        minima = F.filter(ordered, opens_bin)
        return F.map_from_entries(
            F.transform(minima, lambda v: F.struct(self._bin_of(v), v))
        )

    def _bins(self, minima: Column) -> Column:
        numbers = F.sequence(F.lit(0).cast("long"), F.lit(self.bins - 1))
        return F.transform(numbers, lambda number: F.try_element_at(minima, number))

    def _densified(self, bins: Column) -> Column:
        def filled(value: Column, number: Column) -> Column:
            # An odd stride visits every bin, so the search always ends.
            stride = F.pmod(F.hash(number, F.lit(1)), F.lit(self.bins)).bitwiseOR(1)
            start = F.pmod(F.hash(number), F.lit(self.bins))

            def probe(attempt: Column) -> Column:
                return F.get(bins, (start + attempt * stride) % self.bins)

            # Array functions cannot stop at the first hit, but coalesce does.
            later = F.transform(F.sequence(F.lit(0), F.lit(self.bins - 1)), probe)
            quick = [probe(F.lit(attempt)) for attempt in range(_QUICK_PROBES)]
            borrowed = F.coalesce(*quick, F.get(F.array_compact(later), 0))
            # Bins that borrow the same value must not all agree by the same accident.
            return F.coalesce(value, F.xxhash64(borrowed, number))

        return F.transform(bins, filled)

    def _packed(self, bins: Column) -> Column:
        per_long = 64 // self.bits

        def append(packed: Column, value: Column) -> Column:
            return F.shiftleft(packed, self.bits).bitwiseOR(
                value.bitwiseAND(2**self.bits - 1)
            )

        def pack(start: Column) -> Column:
            return F.aggregate(
                F.slice(bins, start, per_long), F.lit(0).cast("long"), append
            )

        return F.transform(
            F.sequence(F.lit(1), F.lit(self.bins), F.lit(per_long)), pack
        )


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as lower-case hexadecimal text."""
    digits = F.transform(fingerprint, lambda packed: F.lpad(F.hex(packed), 16, "0"))
    return F.lower(F.array_join(digits, ""))


def _bind_once(value: Column, step: Callable[[Column], Column]) -> Column:
    """``step(value)`` with the value computed once, however often the step uses it."""
    return F.transform(F.array(value), lambda once: step(once))[0]
