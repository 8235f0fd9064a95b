"""Compute word and word n-gram hashes for a batch of texts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from playmart.llm.ragged import positions_in_sequence

# Odd multipliers taken from the SplitMix64 generator.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def _hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * _SPREAD + second
    mixed = (mixed ^ (mixed >> 30)) * _SCRAMBLE
    return mixed ^ (mixed >> 31)


@dataclass(frozen=True)
class WordHashes:
    """The 64-bit hash of each word in a batch of texts, in order, and the word count per text."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordHashes:
        word_lists = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(word_lists.flatten()), 0)
        dict_encoded = word_lists.flatten().filter(is_word).dictionary_encode()
        distinct = dict_encoded.dictionary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))
        text_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
        return cls(
            hashes[dict_encoded.indices.to_numpy()],
            np.bincount(text_indices, minlength=len(texts)),
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def places(self) -> np.ndarray:
        """The position of each word within its text."""
        return positions_in_sequence(self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.counts, self.counts) - self.places

    def slide(
        self, values: np.ndarray, window_size: int, combine: Callable
    ) -> np.ndarray:
        """Reduce ``values`` over a sliding window starting at each word, by repeated doubling.

        Windows that extend past the end of a text are zero-padded.
        """
        current_size = 1
        while current_size < window_size:
            step = min(current_size, window_size - current_size)
            values = combine(values, np.roll(values, -step) * (self.remaining > step))
            current_size += step
        return values

    def run_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        return self.slide(self.hashes, ngram_size, _hash_pair).view(np.int64)
