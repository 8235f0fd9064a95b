"""Length-limited canonical Huffman coding with independently decodable blocks."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from playmart.llm.ragged import lengths_to_offsets, run_offsets

# A code plus its offset of up to seven bits within its first byte must fit in one 32-bit read.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using the package-merge algorithm.

    See Larmore and Hirschberg (1990). Ties in count give the longer code to the earlier symbol.
    """
    if not 1 <= max_bits <= MAX_CODE_BITS or len(counts) > 2**max_bits:
        raise ValueError(
            f"{len(counts)} symbols cannot have codes of at most {max_bits} bits"
        )
    if len(counts) <= 2:
        return np.ones(len(counts), dtype=np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order]
    packages = counts[:0]
    leaf_masks = []
    for _ in range(max_bits):
        merged = np.concatenate([leaves, packages])
        merged_order = np.argsort(merged, kind="stable")
        leaf_masks.append(merged_order < len(leaves))
        packages = (
            merged[merged_order][: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        )

    lengths = np.zeros(len(counts), dtype=np.int64)
    n_selected = 2 * len(counts) - 2
    for is_leaf in reversed(leaf_masks):
        n_selected_leaves = int(is_leaf[:n_selected].sum())
        lengths[order[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code, with codewords assigned in order of length, then symbol."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort((symbols, lengths))
        self.symbols = np.asarray(symbols, np.uint32)[order]
        self.lengths = np.asarray(lengths, np.int64)[order]
        self._width = int(self.lengths.max(initial=1))
        self._spans = 1 << (self._width - self.lengths)

    @cached_property
    def _by_symbol(self) -> tuple[np.ndarray, np.ndarray]:
        """Encoding tables mapping each symbol to its code (left-aligned in 64 bits) and length."""
        table_size = int(self.symbols.max()) + 1
        codes = np.zeros(table_size, np.uint64)
        lengths = np.zeros(table_size, np.uint8)
        codes[self.symbols] = lengths_to_offsets(self._spans)[:-1].astype(
            np.uint64
        ) << (64 - self._width)
        lengths[self.symbols] = self.lengths
        return codes, lengths

    @cached_property
    def _by_prefix(self) -> tuple[np.ndarray, np.ndarray]:
        """Decoding tables mapping each ``_width``-bit prefix to its symbol and code length."""
        lengths = self.lengths.astype(np.uint8)
        return np.repeat(self.symbols, self._spans), np.repeat(lengths, self._spans)

    def encode(self, symbols: np.ndarray, block: int) -> tuple[bytes, np.ndarray]:
        """Return the MSB-first bitstream and the bit offset of every ``block``-th symbol."""
        codes, lengths = (table[symbols] for table in self._by_symbol)
        offsets = lengths_to_offsets(lengths)
        starts = offsets[:-1]
        # Group codes by the 32-bit word they start in; a code may overflow into the next word.
        group_starts = run_offsets(starts >> 5)[:-1]
        word_pairs = np.bitwise_or.reduceat(
            codes >> (starts & 31).astype(np.uint64), group_starts
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)
        return words.astype(">u4").tobytes()[: -(-offsets[-1] // 8)], starts[::block]

    def decode(
        self, stream: bytes, block_offsets: np.ndarray, block: int, count: int
    ) -> np.ndarray:
        """Decode the first ``count`` symbols of the blocks starting at ``block_offsets`` (in bits).

        Decoding is vectorised across blocks, with one table lookup per symbol.
        """
        symbols, lengths = self._by_prefix
        sliding_view = np.ndarray(len(stream), ">u4", stream + bytes(3), strides=(1,))
        windows = sliding_view.astype(np.uint32)
        positions = block_offsets.astype(np.int64)
        decoded = np.empty((min(block, count), len(positions)), np.uint32)
        for row in decoded:
            window = windows.take(positions >> 3, mode="clip") << (
                positions & 7
            ).astype(np.uint32)
            prefix = window >> (32 - self._width)
            row[:] = symbols.take(prefix)
            positions += lengths.take(prefix)
        return decoded.T.ravel()[:count]
