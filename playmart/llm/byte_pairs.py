"""Byte-level BPE encoding and decoding using a token rank file.

Long texts are split into overlapping chunks that are pre-tokenised in parallel. A chunk may start
in the middle of a pre-token, so its first boundaries can be wrong. Once it shares a boundary with
the previous chunk, the following boundaries are correct, so the two are stitched at that point.
Each pre-token is then encoded independently. Texts that fit in one chunk are never shuffled.
"""

from __future__ import annotations

import sys
from base64 import b64decode
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cache, lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, length, lit
from tiktoken import Encoding

from playmart.llm.documents import IDENTITY_FIELD_DDL, doc_id, identity, sanitized_text
from playmart.llm.ragged import (
    as_binary,
    flatten,
    join_values,
    lengths_to_offsets,
    slices_by_bytes,
)
from playmart.llm.tasks import Columns, arrow_function, map_batches
from playmart.llm.tokenizing import TOKEN_ID_DTYPE, PieceCache

# The pre-tokenisation pattern of the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_SCHEMA = "doc_id bigint, ids binary"
_CHUNKS_SCHEMA = f"{IDENTITY_FIELD_DDL}, start bigint, is_last boolean, text string"

# Number of trailing pre-tokens in a chunk whose boundaries may depend on the text that follows.
_UNSTABLE_PRE_TOKENS = 3
_PIECE_CACHE_SIZE = 100_000


@cache
def _get_chars_unknown_to_tiktoken() -> frozenset[str]:
    """Return letters and digits known to ``regex`` but not to tiktoken's older Unicode tables."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    candidates = "".join(regex.findall(r"[\p{L}\p{N}]+", all_chars))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoder = Encoding(
        "sieve", pat_str=r"[\p{L}\p{N}]", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return frozenset(candidates).difference(
        encoder.decode(encoder.encode_ordinary(candidates))
    )


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a rank file and a split pattern, which must match every character."""

    content: bytes = field(repr=False)
    pattern: str
    unassigned: frozenset[str] = field(repr=False)

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        return cls(Path(path).read_bytes(), pattern, _get_chars_unknown_to_tiktoken())


class _Codec:
    def __init__(self, vocabulary: Vocabulary) -> None:
        entries = filter(None, map(bytes.split, vocabulary.content.splitlines()))
        ranks = {b64decode(token): int(rank) for token, rank in entries}
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._splitter = regex.compile(vocabulary.pattern)
        self._unassigned = vocabulary.unassigned
        # A match-all pattern disables tiktoken's own splitting, so it only applies BPE merges.
        encoder = Encoding(
            "merger", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._cache = PieceCache(
            partial(map, encoder.encode_ordinary), _PIECE_CACHE_SIZE
        )

    def _for_matching(self, text: str) -> str:
        if text.isascii() or self._unassigned.isdisjoint(text):
            return text
        return text.translate(
            {ord(char): "\ufffd" for char in self._unassigned.intersection(text)}
        )

    def pre_token_lengths(self, text: str) -> np.ndarray:
        return np.fromiter(
            map(len, self._splitter.findall(self._for_matching(text))), np.int32
        )

    def stitch(self, text: str, chunks: Iterable[np.ndarray]) -> np.ndarray:
        """Merge per-chunk boundaries and return the pre-token lengths of the full ``text``.

        If two chunks share no boundary within their overlap, matching continues until they align.
        """
        text = self._for_matching(text)
        position, merged_boundaries = 0, [[0]]
        for boundaries in chunks:
            while position < boundaries[-1] and position not in boundaries:
                position = self._splitter.match(text, position).end()
                merged_boundaries.append([position])
            merged_boundaries.append(boundaries[boundaries > position])
            position = max(position, int(boundaries[-1]))
        return np.diff(np.concatenate(merged_boundaries))

    def encode(self, texts: pa.Array, lengths: list[np.ndarray]) -> pa.Array:
        """Encode each text as token ids, given its pre-token lengths in characters."""
        text_bytes, _ = flatten(texts)
        char_offsets = np.flatnonzero(np.append(text_bytes & 0xC0 != 0x80, True))
        boundaries = lengths_to_offsets(np.concatenate(lengths))
        if boundaries[-1] != len(char_offsets) - 1:
            raise ValueError("the split pattern leaves characters unmatched")
        pre_tokens = as_binary(text_bytes, char_offsets[boundaries])
        token_ids = self._cache.look_up(pre_tokens).dictionary_decode()
        return join_values(
            token_ids, lengths_to_offsets([len(doc_lengths) for doc_lengths in lengths])
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        token_ids, offsets = flatten(encoded, TOKEN_ID_DTYPE)
        if (
            token_ids.max(initial=0) >= len(self._tokens)
            or (tokens := self._tokens.take(token_ids)).null_count
        ):
            raise ValueError("an id is not in the vocabulary")
        return join_values(tokens, offsets)


@lru_cache(maxsize=1)
def _get_codec(vocabulary: Vocabulary) -> _Codec:
    return _Codec(vocabulary)


def _encode_unchunked(vocabulary: Vocabulary, docs: pa.RecordBatch) -> Columns:
    codec = _get_codec(vocabulary)
    lengths = [codec.pre_token_lengths(text) for text in docs["text"].to_pylist()]
    return {"doc_id": docs["doc_id"], "ids": codec.encode(docs["text"], lengths)}


def _split_into_chunks(stride: int, overlap: int, docs: pa.RecordBatch) -> Columns:
    chunks = [
        (
            row_index,
            start,
            start + stride >= len(text),
            text[start : start + stride + overlap],
        )
        for row_index, text in enumerate(docs["text"].to_pylist())
        for start in range(0, len(text), stride)
    ]
    row_indices, starts, is_last, texts = map(list, zip(*chunks))
    identities = docs["identity"].take(row_indices)
    return {"identity": identities, "start": starts, "is_last": is_last, "text": texts}


def _pre_tokenise(vocabulary: Vocabulary, chunks: pa.RecordBatch) -> Columns:
    codec = _get_codec(vocabulary)
    lengths = [
        codec.pre_token_lengths(text)[: None if is_last else -_UNSTABLE_PRE_TOKENS]
        for text, is_last in zip(
            chunks["text"].to_pylist(), chunks["is_last"].to_pylist()
        )
    ]
    return {**dict(zip(chunks.column_names, chunks.columns)), "lengths": lengths}


def _encode_in_chunks(
    docs: DataFrame, vocabulary: Vocabulary, stride: int, overlap: int
) -> DataFrame:
    def stitch_and_encode(chunks: pa.Table) -> pa.Table:
        # Chunks of duplicate rows land in the same group, so encode once and replicate the result.
        starts, first_indices = np.unique(chunks["start"].to_numpy(), return_index=True)
        repeat_indices = np.zeros(len(chunks) // len(starts), dtype=np.int64)
        chunks = chunks.take(first_indices)
        text = "".join(chunk_text[:stride] for chunk_text in chunks["text"].to_pylist())
        boundaries = (
            start + lengths_to_offsets(lengths.values.to_numpy())
            for start, lengths in zip(starts, chunks["lengths"])
        )
        codec = _get_codec(vocabulary)
        token_ids = codec.encode(pa.array([text]), [codec.stitch(text, boundaries)])
        doc_ids = chunks["identity"].combine_chunks().field("doc_id")
        return pa.table(
            {
                "doc_id": doc_ids.take(repeat_indices),
                "ids": token_ids.take(repeat_indices),
            }
        )

    texts = docs.select(identity(), sanitized_text())
    chunks = map_batches(
        texts, partial(_split_into_chunks, stride, overlap), _CHUNKS_SCHEMA, "text"
    )
    pre_tokenised = map_batches(
        chunks.repartition("identity", "start"),
        partial(_pre_tokenise, vocabulary),
        f"{_CHUNKS_SCHEMA}, lengths array<int>",
        "text",
    )
    return pre_tokenised.groupBy("identity").applyInArrow(
        stitch_and_encode, _ENCODED_SCHEMA
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Encode documents, returning ``(doc_id, ids)`` per row even for null or duplicate ``doc_id``.

    Token ids are packed as little-endian uint32 and match tiktoken's ``encode_ordinary`` regardless
    of chunk size and overlap. Null or empty text produces no tokens.
    """
    if chunk_chars < 1 or overlap < 0:
        raise ValueError(
            "chunks need a positive length and cannot overlap by less than nothing"
        )
    is_long = length(sanitized_text()) > chunk_chars
    short_docs = docs.filter(~is_long).select(doc_id(), sanitized_text())
    return map_batches(
        short_docs, partial(_encode_unchunked, vocabulary), _ENCODED_SCHEMA, "text"
    ).unionByName(
        _encode_in_chunks(docs.filter(is_long), vocabulary, chunk_chars, overlap)
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to concatenated raw bytes. Null yields empty bytes; unknown ids raise."""

    def decode_batches(encoded: pa.Array) -> pa.Array:
        codec = _get_codec(vocabulary)
        decoded = [
            codec.decode(encoded[batch_slice])
            for batch_slice in slices_by_bytes(encoded)
        ]
        return pa.chunked_array(decoded, pa.binary()).combine_chunks()

    return arrow_function(decode_batches, "binary")(coalesce(token_ids, lit(b"")))
