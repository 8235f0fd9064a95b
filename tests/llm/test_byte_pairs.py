from __future__ import annotations

import random
from base64 import b64decode
from collections import Counter

import pytest
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from playmart.llm.byte_pairs import SPLIT_PATTERN, Vocabulary, decode, encode
from playmart.llm.tokenizing import tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    make_documents_df,
    pack_token_ids,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(vocabulary):
    entries = map(bytes.split, vocabulary.content.splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_encode_matches_tiktoken_and_round_trips(spark, documents, vocabulary, library):
    encoded_df = encode(make_documents_df(spark, documents), vocabulary)
    assert collect_row_counts(
        encoded_df.withColumn("decoded", decode(col("ids"), vocabulary))
    ) == Counter(
        (
            doc_id,
            pack_token_ids(library.encode_ordinary(text or "")),
            (text or "").encode(),
        )
        for doc_id, text in documents
    )


@pytest.mark.parametrize("chunk_chars, overlap", [(1, 0), (7, 3), (16, 40)])
def test_token_ids_are_independent_of_chunking(
    spark, vocabulary, library, chunk_chars, overlap
):
    rng = random.Random(chunk_chars)
    fragments = [*" \n'lsé1!漢", "'ll", "   ", "word", "9" * 30]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(40)] + EDGE_CASE_TEXTS
    documents = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    assert collect_row_counts(
        encode(make_documents_df(spark, documents), vocabulary, chunk_chars, overlap)
    ) == Counter(
        (doc_id, pack_token_ids(library.encode_ordinary(text)))
        for doc_id, text in documents
    )


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(spark, vocabulary, library):
    partial_char_ids = pack_token_ids([library.encode_single_token(b"\xe6")])
    assert (
        spark.range(1).select(decode(lit(partial_char_ids), vocabulary)).first()[0]
        == b"\xe6"
    )
    with pytest.raises(PythonException, match="not in the vocabulary"):
        spark.range(1).select(
            decode(lit(pack_token_ids([60_000])), vocabulary)
        ).collect()
