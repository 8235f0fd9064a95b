from __future__ import annotations

from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from playmart.llm.ragged import slices_by_bytes
from playmart.llm.token_counts import count_tokens
from playmart.llm.tokenizing import TokenizerFile, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    make_documents_df,
    get_executed_plan,
)

FRAGMENTS = [*" \n\t\r.,'aZé1!\u00a0\u2003\u0301漢", "  ", "ll", "the", "<|endoftext|>"]


@cache
def library_encoder(name: str):
    path = str(tokenizer_path(name))
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return cache(lambda text: tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_split_encoding_matches_full_text_encoding(name):
    encoder = TokenizerFile.read(tokenizer_path(name)).encoder
    assert " " in encoder.separators

    @settings(max_examples=150, deadline=None, database=None, derandomize=True)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
    def check(texts):
        texts = texts + EDGE_CASE_TEXTS
        ids, offsets = encoder.encode(pa.array(texts), end_id=7)
        expected = [[*library_encoder(name)(text), 7] for text in texts]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    check()


def test_does_not_split_on_separator_inside_a_token():
    vocabulary = {"a": 0, " ": 1, "a ": 2}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", " ")]))
    encoder = TokenizerFile(".json", tokenizer.to_str().encode()).encoder
    assert " " not in encoder.separators
    assert encoder.count(pa.array(["a a a"])).tolist() == [3]


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["x" * 100] * 4 + ["x"] * 400)
    assert slices_by_bytes(texts, budget=500) == [slice(0, 4), slice(4, 404)]


def test_token_counts_match_reference_tokenizer(spark, documents):
    tokenizer = TokenizerFile.read(tokenizer_path("byte_bpe_50k.json"))
    expected = Counter()
    for doc_id, text in documents:
        n_tokens = len(library_encoder("byte_bpe_50k.json")(text or ""))
        expected[doc_id, len((text or "").encode()), n_tokens, n_tokens > 512] += 1
    assert (
        collect_row_counts(
            count_tokens(make_documents_df(spark, documents), tokenizer, limit=512)
        )
        == expected
    )


def test_count_tokens_does_not_shuffle(spark, data_dir):
    docs_df = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    plan = get_executed_plan(
        count_tokens(
            docs_df, TokenizerFile.read(tokenizer_path("byte_bpe_50k.json")), 9
        )
    )
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1
