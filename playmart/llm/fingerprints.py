"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each shingle once and keeps the minimum
hash per bin. Empty bins are filled by optimal densification (Shrivastava, 2017), and only the low
bits of each bin are stored (Li and König, 2010). Everything uses row-level built-in Spark
functions, so no Python UDFs or shuffles are needed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    bit_count,
    coalesce,
    col,
    element_at,
    get,
    greatest,
    lit,
    lower,
    lpad,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    xxhash64,
    zip_with,
)

from playmart.llm.documents import WORD_PATTERN, doc_id

_NUM_PROBES = 12


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element re-evaluation inside lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def _transform_range(count: int, func: Callable[[Column], Column]) -> Column:
    return transform(sequence(lit(0), lit(count - 1)), lambda index: func(index))


def _bitwise_or(columns: list[Column]) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), columns)


@dataclass(frozen=True)
class MinHash:
    """Computes fingerprints of ``bins * bits`` bits from lowercased word shingles."""

    bins: int = 128
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bins.bit_count() != 1 or self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError(
                "bins and bits must be powers of two, with at most 32 bits"
            )
        if self.bins * self.bits < 64 or self.shingle_words < 1:
            raise ValueError(
                "a fingerprint takes at least 64 bits, and a shingle at least a word"
            )

    def _shingle_hashes(self, words: Column) -> Column:
        last_start = greatest(size(words) - self.shingle_words + 1, lit(1))
        return transform(
            sequence(lit(1), last_start),
            lambda start: xxhash64(F.slice(words, start, self.shingle_words)),
        )

    def _bin_of(self, hash_value: Column) -> Column:
        return shiftrightunsigned(hash_value, 65 - self.bins.bit_length()).cast("int")

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        """Return the minimum hash of each non-empty bin.

        The top bits determine the bin, so hashes in the same bin are contiguous once sorted.
        """
        return F.filter(
            sorted_hashes,
            lambda value, i: ~self._bin_of(value).eqNullSafe(
                self._bin_of(get(sorted_hashes, i - 1))
            ),
        )

    def _densify(self, minima: Column) -> Column:
        """Fill each empty bin by probing other bins in a pseudorandom order seeded by its index.

        If all probes miss, fall back to ranking the non-empty bins by hash, which selects each with
        the same probability as further probing would. Both orders are the same for every text.
        """

        def get_bin_value(sparse_bins: Column, index: Column) -> Column:
            probes = (
                get(sparse_bins, pmod(F.hash(index, lit(attempt)), lit(self.bins)))
                for attempt in range(_NUM_PROBES)
            )
            ranks = transform(
                minima, lambda value: xxhash64(index, self._bin_of(value))
            )
            min_rank_position = _let(
                ranks, lambda arr: array_position(arr, array_min(arr))
            )
            fallback = element_at(minima, min_rank_position.cast("int"))
            return coalesce(get(sparse_bins, index), *probes, fallback)

        minima_by_bin = map_from_arrays(transform(minima, self._bin_of), minima)
        sparse_bins = _let(
            minima_by_bin,
            lambda bin_map: _transform_range(self.bins, lambda index: bin_map[index]),
        )
        return _let(
            sparse_bins,
            lambda arr: _transform_range(
                self.bins, lambda index: get_bin_value(arr, index)
            ),
        )

    def _pack(self, bin_values: Column) -> Column:
        bins_per_word = 64 // self.bits

        def get_low_bits(index: Column) -> Column:
            # Salt with the bin index so bins densified from the same value do not collide together.
            return xxhash64(bin_values[index], index).bitwiseAND(2**self.bits - 1)

        def pack_word(index: Column) -> Column:
            fields = enumerate(
                get_low_bits(index * bins_per_word + slot)
                for slot in range(bins_per_word)
            )
            return _bitwise_or(
                [shiftleft(bits, slot * self.bits) for slot, bits in fields]
            )

        return _transform_range(self.bins // bins_per_word, pack_word)

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of a full text, packed into an array of 64-bit words.

        A text with fewer than ``shingle_words`` words forms a single shingle. All texts with no
        words, including null, therefore share one fingerprint, distinct from any other text's.
        """
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)
        minima = _let(sort_array(_let(words, self._shingle_hashes)), self._bin_minima)
        return _let(_let(minima, self._densify), self._pack)

    def likeness(self, first: Column, second: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints.

        Corrects for bins with different minima colliding with probability ``1 / 2 ** bits``.
        """
        unsigned_mask = sum(1 << shift for shift in range(0, 64, self.bits))
        low_bit_mask = int.from_bytes(unsigned_mask.to_bytes(8), signed=True)

        def count_mismatched_bins(left: Column, right: Column) -> Column:
            shifted = [
                shiftrightunsigned(left.bitwiseXOR(right), shift)
                for shift in range(self.bits)
            ]
            return bit_count(_bitwise_or(shifted).bitwiseAND(low_bit_mask))

        n_mismatches = aggregate(
            zip_with(first, second, count_mismatched_bins),
            lit(0),
            lambda acc, x: acc + x,
        )
        return greatest(
            1 - n_mismatches / (self.bins * (1 - 2.0**-self.bits)), lit(0.0)
        )


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return lower(
        array_join(transform(fingerprint, lambda w: lpad(F.hex(w), 16, "0")), "")
    )


def fingerprint_documents(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for each row, including rows with null or duplicate ids."""
    return docs.select(doc_id(), minhash.fingerprint(col("text")).alias("fingerprint"))
