"""Exact tokenization with a cache, so the tokenizer library encodes each distinct word only once.

Texts are split at safe boundaries, which no token can span, and the pieces are encoded in batches
of equal byte size. Token ids are serialized as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import compress, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playmart.llm.ragged import (
    as_binary,
    flatten,
    join_values,
    lengths_to_offsets,
    slices_by_bytes,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

BatchEncoder = Callable[[list[str]], Iterable[Sequence[int]]]

_MAX_CACHED_PIECE_LENGTH = 40
_PIECES_PER_CALL = 2_000

# Maps each character that a text may be split before to the pattern that must precede it.
_SEPARATORS = {" ": r"\S", "\n": r"\S", ".": "[A-Za-z]", ",": "[A-Za-z]"}

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))

# Edge cases around the separators, used to verify that splitting does not change the token ids.
_PROBE_TEXT = " It's  1 2.3\n\nend.\nNo,\r\n 'll \t x\u00a0  y \u0301e e.g.,so... ΟΔΟΣ 漢字\n😀 !?\n  "


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of vocabulary file ``name`` in ``directory`` (default ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class PieceCache:
    """A cache of token ids for up to ``capacity`` short pieces of text."""

    def __init__(self, encode: BatchEncoder, capacity: int) -> None:
        self._encode = encode
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> list[bytes]:
        packed = [struct.pack(f"<{len(ids)}I", *ids) for ids in self._encode(pieces)]
        is_cacheable = [len(piece) <= _MAX_CACHED_PIECE_LENGTH for piece in pieces]
        self._known.update(compress(zip(pieces, packed, strict=True), is_cacheable))
        return packed

    def look_up(self, pieces: pa.Array) -> pa.DictionaryArray:
        """Return each piece's token ids, dictionary-encoded with one entry per distinct piece."""
        dict_encoded = pieces.dictionary_encode()
        distinct = dict_encoded.dictionary.cast(pa.string()).to_numpy(
            zero_copy_only=False
        )
        ids = np.fromiter(map(self._known.get, distinct), object, len(distinct))
        cache_misses = np.flatnonzero(np.equal(ids, None))
        for start in range(0, len(cache_misses), _PIECES_PER_CALL):
            indices = cache_misses[start : start + _PIECES_PER_CALL]
            ids[indices] = np.fromiter(self._learn(distinct[indices].tolist()), object)
        if len(self._known) > self._capacity:
            # Frequent pieces tend to be cached early, so evict the newest entries.
            for _ in range(len(self._known) - self._capacity * 3 // 4):
                self._known.popitem()
        return pa.DictionaryArray.from_arrays(
            dict_encoded.indices, pa.array(ids, pa.binary())
        )


def split_at_safe_boundaries(
    texts: pa.Array, separators: str
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before ``separators`` that start a whitespace run or follow an ASCII letter.

    Returns the pieces and each text's offset into them.
    """
    content, offsets = flatten(texts)
    is_boundary = np.zeros(len(content) + 1, dtype=bool)
    after_visible = content[:-1] > ord(" ")
    after_letter = (content[:-1] | 0x20) - ord("a") < 26
    for separator in separators:
        can_split = after_visible if separator.isspace() else after_letter
        is_boundary[1:-1] |= can_split & (content[1:] == ord(separator))
    after_multibyte = np.flatnonzero(is_boundary[2:] & (content[1:] >= 0x80)) + 2
    last_bytes = (
        content[after_multibyte - 2].astype(np.int64) << 8
        | content[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(last_bytes, _MULTIBYTE_SPACE_SUFFIXES)]] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return as_binary(content, boundaries), np.searchsorted(boundaries, offsets)


@dataclass(frozen=True)
class _TokenizerBackend:
    """An adapter for a tokenizer library. ``prefix`` is what the library prepends to each text."""

    encode_whole: BatchEncoder
    encode_pieces: BatchEncoder
    token_texts: list[str]
    prefix: str = ""


def _with_word_fast_path(tokenizer: Tokenizer, encode: BatchEncoder) -> BatchEncoder:
    """Wrap ``encode`` to pass plain words (a space plus Latin letters) directly to the model.

    Normalization and pre-tokenization take over half of the library's time. They are skipped only
    after verifying, for all letter pairs, that they keep such words whole and map them per letter.
    """

    def preprocess(text: str) -> list[str]:
        normalized = (
            text
            if tokenizer.normalizer is None
            else tokenizer.normalizer.normalize_str(text)
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added = (token.content for token in tokenizer.get_added_tokens_decoder().values())
    if tokenizer.pre_tokenizer is None or any(
        re.fullmatch(r" ?\w*", token) for token in added
    ):
        return encode
    probe_prefix = "".join(preprocess(" a"))
    char_map = {
        ord(c): "".join(preprocess(f" a{c}")).removeprefix(probe_prefix)
        for c in _LATIN_LETTERS
    }
    char_map[ord(" ")] = probe_prefix.removesuffix(char_map[ord("a")])
    all_pairs = " " + "".join(map("".join, product(_LATIN_LETTERS, repeat=2)))
    if preprocess(all_pairs) != [all_pairs.translate(char_map)]:
        return encode
    match_word = re.compile(f" [{_LATIN_LETTERS}]+").fullmatch
    tokenize = tokenizer.model.tokenize

    def encode_pieces(pieces: list[str]) -> list[Sequence[int]]:
        matches = list(map(match_word, pieces))
        fallback = iter(
            encode([piece for piece, match in zip(pieces, matches) if not match])
        )
        return [
            (
                [token.id for token in tokenize(piece.translate(char_map))]
                if match
                else next(fallback)
            )
            for piece, match in zip(pieces, matches)
        ]

    return encode_pieces


def _load_tokenizers_backend(content: bytes) -> _TokenizerBackend:
    # Each task has one core, but by default the library starts a thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            row.ids
            for row in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    vocab_ids = [[token_id] for token_id in range(tokenizer.get_vocab_size())]
    token_texts = tokenizer.decode_batch(vocab_ids, skip_special_tokens=False)
    # Added tokens with rstrip consume trailing whitespace, so they can also span a split point.
    rstrip_tokens = [
        token for token in tokenizer.get_added_tokens_decoder().values() if token.rstrip
    ]
    token_texts += [token.content + space for token in rstrip_tokens for space in " \n"]
    return _TokenizerBackend(
        encode, _with_word_fast_path(tokenizer, encode), token_texts
    )


def _load_sentencepiece_backend(content: bytes) -> _TokenizerBackend:
    model = SentencePieceProcessor(model_proto=content, num_threads=1)
    # The model prepends a space to each text. Absorb it with a sentinel that never merges.
    sentinel = "\0"
    sentinel_len = len(model.encode(sentinel))

    def encode_pieces(pieces: list[str]) -> list[list[int]]:
        return [
            ids[sentinel_len:]
            for ids in model.encode([sentinel + piece for piece in pieces])
        ]

    token_texts = [
        model.id_to_piece(token_id).replace("▁", " ") for token_id in range(len(model))
    ]
    return _TokenizerBackend(model.encode, encode_pieces, token_texts, prefix=" ")


_BACKEND_LOADERS = {
    ".json": _load_tokenizers_backend,
    ".model": _load_sentencepiece_backend,
}


def _can_split_before(backend: _TokenizerBackend, separator: str) -> bool:
    """Check that no token spans the split and that splitting preserves the probe text's ids."""
    spanning_pattern = re.compile(_SEPARATORS[separator] + re.escape(separator))
    if any(map(spanning_pattern.search, backend.token_texts)):
        return False
    pieces, _ = split_at_safe_boundaries(
        pa.array([backend.prefix + _PROBE_TEXT]), separator
    )
    piece_ids = backend.encode_pieces(pieces.cast(pa.string()).to_pylist())
    return [[token for ids in piece_ids for token in ids]] == backend.encode_whole(
        [_PROBE_TEXT]
    )


class Encoder:
    """A caching encoder that matches the library's whole-text output, adding no special tokens.

    Texts are not split if the tokenizer has no safe boundaries.
    """

    def __init__(
        self, backend: _TokenizerBackend, cache_capacity: int = 600_000
    ) -> None:
        self.separators = "".join(
            char for char in _SEPARATORS if _can_split_before(backend, char)
        )
        self._prefix = backend.prefix if self.separators else ""
        encode = backend.encode_pieces if self.separators else backend.encode_whole
        self._cache = PieceCache(encode, cache_capacity)

    def _encode_pieces(
        self, texts: pa.Array
    ) -> tuple[Iterator[pa.DictionaryArray], np.ndarray]:
        if self._prefix:
            prefixed = pc.binary_replace_slice(texts, 0, 0, self._prefix)
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        pieces, offsets = split_at_safe_boundaries(texts, self.separators)
        batches = slices_by_bytes(pieces) or [slice(0)]
        return (self._cache.look_up(pieces[batch]) for batch in batches), offsets

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return each text's token count without concatenating its token ids."""
        batches, offsets = self._encode_pieces(texts)
        sizes = [pc.binary_length(ids.dictionary).take(ids.indices) for ids in batches]
        return (
            np.diff(lengths_to_offsets(np.concatenate(sizes))[offsets])
            // TOKEN_ID_DTYPE.itemsize
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and text offsets."""
        batches, offsets = self._encode_pieces(texts)
        piece_ids = pa.concat_arrays([ids.dictionary_decode() for ids in batches])
        ids, offsets = flatten(join_values(piece_ids, offsets), TOKEN_ID_DTYPE)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file."""

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str | Path) -> TokenizerFile:
        path = Path(path)
        if path.suffix not in _BACKEND_LOADERS:
            raise ValueError(f"{path.name} is neither a .json nor a .model tokenizer")
        return cls(path.suffix, path.read_bytes())

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(_BACKEND_LOADERS[self.suffix](self.content))

    def broadcast(self, spark: SparkSession) -> Broadcast[TokenizerFile]:
        """Broadcast the file (a few megabytes) to the workers.

        Each worker reuses its encoder across tasks and releases it when it starts another step.
        """
        return spark.sparkContext.broadcast(replace(self))
