from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from playmart.llm import exact_dedup
from playmart.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_documents,
)


def brute_force(documents) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text in documents:
        ids_by_text[re.sub(r"[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for rank, doc_id in enumerate(ids):
            expected[
                doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest()
            ] += 1
    return expected


def test_exact_duplicates_match_brute_force(spark, documents):
    assert collect_row_counts(
        find_exact_duplicates(make_documents_df(spark, documents))
    ) == brute_force(documents)


def test_deep_merge_tree_handles_skewed_key(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MAX_NODE_ENTRIES", 50)
    documents = [
        (300 - n, "hot\ttext" if n % 3 == 0 else f"text  {n % 200}") for n in range(900)
    ]
    docs_df = make_documents_df(spark, documents, partitions=11)
    assert collect_row_counts(find_exact_duplicates(docs_df, fan_in=2)) == brute_force(
        documents
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    original_key_of = exact_dedup._key_of
    digest = lit(bytes(32)).alias("digest")
    checksum = lit(0).cast("bigint").alias("checksum")
    docs_df = make_documents_df(spark, [(1, "one"), (2, "two"), (3, "one")])

    monkeypatch.setattr(
        exact_dedup, "_key_of", lambda text: [digest, *original_key_of(text)[1:]]
    )
    assert set(
        collect_row_counts(find_exact_duplicates(docs_df).select("doc_id", "keep_id"))
    ) == {(1, 1), (2, 2), (3, 1)}

    monkeypatch.setattr(
        exact_dedup,
        "_key_of",
        lambda text: [digest, original_key_of(text)[1], checksum],
    )
    with pytest.raises(ValueError, match="share all digests"):
        find_exact_duplicates(docs_df)


def test_dedup_keeps_one_unchanged_row_per_group(spark):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_row_counts(deduped_df) <= collect_row_counts(docs_df)
    expected = Counter(
        (row[0],) for row in brute_force(make_edge_case_documents()) if row[3]
    )
    assert collect_row_counts(deduped_df.select("doc_id")) == expected
