from __future__ import annotations

from collections import Counter
from statistics import fmean, pstdev

import pytest
from pyspark.sql.functions import col

from playmart.llm.fingerprints import MinHash, as_hex, fingerprint_documents
from playmart.session import create_small_dataframe
from tests.llm.corpora import make_documents_df, get_executed_plan, generate_words


def estimate_similarities(spark, minhash: MinHash, pairs: list[tuple]) -> list[float]:
    pairs_df = create_small_dataframe(spark, pairs, "first string, second string")
    fingerprints = (minhash.fingerprint(col(name)) for name in pairs_df.columns)
    return [
        row[0] for row in pairs_df.select(minhash.likeness(*fingerprints)).collect()
    ]


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(bins=256, bits=1)], ids=["bytes", "bits"]
)
@pytest.mark.parametrize("shingles, shared", [(2, 1), (40, 0), (40, 30), (900, 800)])
def test_estimates_are_unbiased_regardless_of_empty_bins(
    spark, minhash, shingles, shared
):
    word_lists = [
        generate_words(seed, 2 * shingles - shared + 4) for seed in range(200)
    ]
    pairs = [
        (" ".join(words[: shingles + 4]), " ".join(words[-shingles - 4 :]))
        for words in word_lists
    ]
    estimates = estimate_similarities(spark, minhash, pairs)
    assert fmean(estimates) == pytest.approx(shared / (2 * shingles - shared), abs=0.03)
    assert pstdev(estimates) < 0.075


def test_similarity_ignores_case_and_whitespace_and_empty_only_matches_empty(spark):
    equivalent_pairs = [
        ("Ä b  C\nd e f", "ä B c d e F "),
        (None, ""),
        ("", " \n"),
        ("one", "one"),
    ]
    assert estimate_similarities(spark, MinHash(), equivalent_pairs) == [1.0] * 4
    dissimilar_pairs = [
        ("", "word"),
        *((word, word + "s") for word in generate_words(0, 500)),
    ]
    assert max(estimate_similarities(spark, MinHash(), dissimilar_pairs)) < 0.1


def test_every_row_gets_a_packed_fingerprint(spark, documents):
    fingerprints_df = fingerprint_documents(make_documents_df(spark, documents))
    rows = fingerprints_df.select("doc_id", as_hex(col("fingerprint"))).collect()
    assert Counter(doc_id for doc_id, _ in rows) == Counter(
        doc_id for doc_id, _ in documents
    )
    assert all(
        len(bytes.fromhex(fingerprint_hex)) == 128 for _, fingerprint_hex in rows
    )


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, data_dir):
    docs_df = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    plan = get_executed_plan(fingerprint_documents(docs_df))
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
