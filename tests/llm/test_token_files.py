from __future__ import annotations

from collections import Counter
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from playmart.llm.huffman import HuffmanCode, compute_code_lengths
from playmart.llm.token_files import read_tokens, write_tokens
from playmart.llm.tokenizing import TokenizerFile, tokenizer_path
from tests.llm.corpora import make_documents_df, pack_token_ids
from tests.llm.test_token_counts import library_encoder
from tests.support import settings


@pytest.mark.parametrize("limit", [3, 4, 5])
def test_code_lengths_are_optimal_within_limit(limit):
    counts = np.array([13, 1, 55, 2, 1, 5])
    feasible_lengths = (
        lengths
        for lengths in product(range(1, limit + 1), repeat=len(counts))
        if sum(2.0**-length for length in lengths) <= 1
    )
    lengths = compute_code_lengths(counts, limit)
    assert lengths.max() <= limit
    assert (2.0**-lengths).sum() == 1
    assert counts @ lengths == min(counts @ candidate for candidate in feasible_lengths)


def test_codes_are_assigned_in_canonical_order():
    code = HuffmanCode([9, 4, 7, 5], [3, 3, 1, 2])
    stream, _ = code.encode(np.array([7, 5, 4, 9]), block=4)
    assert stream == int("0" "10" "110" "111".ljust(16, "0"), 2).to_bytes(2)


@pytest.mark.parametrize("n_symbols, limit", [(1, 8), (2, 1), (3000, 12), (3000, 25)])
def test_blocks_decode_independently(n_symbols, limit):
    symbols = np.random.default_rng(0).zipf(1.3, 20_001) % n_symbols
    unique_symbols, counts = np.unique(symbols, return_counts=True)
    code = HuffmanCode(unique_symbols, compute_code_lengths(counts, limit))
    stream, checkpoints = code.encode(symbols, block=100)
    assert (code.decode(stream, checkpoints, 100, len(symbols)) == symbols).all()
    assert (
        code.decode(stream, checkpoints[37:38], 100, 100) == symbols[3700:3800]
    ).all()


def test_files_store_token_ids_in_document_order(spark, documents, tmp_path):
    tokenizer = TokenizerFile.read(tokenizer_path("byte_bpe_50k.json"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_tokens(
            make_documents_df(spark, documents),
            str(tmp_path / "tokens"),
            tokenizer,
            end_id=0,
        )
    rows = read_tokens(spark, str(tmp_path / "tokens")).orderBy("start").collect()

    encode = library_encoder("byte_bpe_50k.json")
    assert Counter((row.doc_id, row.ids) for row in rows) == Counter(
        (doc_id, pack_token_ids([*encode(text or ""), 0])) for doc_id, text in documents
    )
    end_offsets = accumulate(len(row.ids) // 4 for row in rows)
    assert [row.start + row.n_tokens for row in rows] == list(end_offsets)
    files = sorted(tmp_path.rglob("*.parquet"))
    segments = (
        segment for file in files for segment in pq.read_table(file).to_pylist()
    )
    stored_doc_ids = [doc_id for segment in segments for doc_id in segment["doc_ids"]]
    assert stored_doc_ids == [row.doc_id for row in rows]
    assert stored_doc_ids == sorted(
        stored_doc_ids, key=lambda doc_id: (doc_id is not None, doc_id)
    )
    assert sum(file.stat().st_size for file in files) <= 1.5 * sum(
        row.n_tokens for row in rows
    )
