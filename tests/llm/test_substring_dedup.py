from __future__ import annotations

import random
from collections import Counter

import pytest

from playmart.llm import substring_dedup
from playmart.llm.substring_dedup import (
    find_duplicate_substrings,
    remove_duplicate_substrings,
)
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_documents,
    generate_words,
)


def brute_force(documents, window: int) -> Counter:
    first_id_by_ngram, expected = {}, Counter()
    for doc_id, text in sorted(documents, key=lambda document: document[0] or 0):
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1) if doc_id is not None else ():
            if (
                first_id_by_ngram.setdefault(
                    b" ".join(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        expected[
            doc_id,
            len(words),
            len(removed_positions),
            frozenset(removed_positions),
            remaining_words,
        ] += 1
    return expected


def collect_repeats(spark, documents, window: int) -> Counter:
    return Counter(
        (
            *row[:3],
            frozenset(pos for span in row.spans for pos in range(*span)),
            tuple((row.text or "").encode().split()),
        )
        for row in find_duplicate_substrings(
            make_documents_df(spark, documents), window
        ).collect()
    )


def test_removes_only_full_windows_seen_in_earlier_documents(spark):
    source_words = generate_words(10, 300)
    long_doc_words = generate_words(11, 9000)
    word_lists = [
        source_words,
        generate_words(12, 30) + source_words[:49] + generate_words(13, 30),
        generate_words(14, 30) + source_words[100:150],
        source_words[120:200] + generate_words(15, 5) + source_words[120:200],
        source_words[170:200] + generate_words(15, 5) + source_words[120:140],
        generate_words(16, 60) * 3,
        ["same"] * 50,
        ["same"] * 400,
        long_doc_words,
        generate_words(17, 3) + long_doc_words[7:],
    ]
    documents = [
        *enumerate(map(" ".join, word_lists), start=100),
        *make_edge_case_documents(),
    ]
    assert collect_repeats(spark, documents, 50) == brute_force(documents, 50)


@pytest.mark.parametrize("window", [1, 9])
def test_finds_overlapping_duplicates_in_split_shards(
    spark, large_tables, monkeypatch, window
):
    monkeypatch.setattr(substring_dedup, "WORDS_PER_AUTOMATON", 600)
    monkeypatch.setattr(substring_dedup, "WORDS_PER_SCAN", 1500)
    rng = random.Random(window)
    shared_words = generate_words(0, 20)
    word_lists = [
        generate_words(n, rng.randrange(80), vocabulary=3)
        + shared_words * (n % 3 == 0)
        + generate_words(n, 4)
        for n in range(200)
    ]
    documents = list(enumerate(map(" ".join, word_lists)))
    assert collect_repeats(spark, documents, window) == brute_force(documents, window)


def test_dedup_preserves_remaining_whitespace_and_other_columns(spark):
    docs_df = make_documents_df(
        spark, [(1, " a b\tc "), (2, "x\n\na  b c y\nz"), (3, None), (4, "a b c")]
    )
    deduped_df = remove_duplicate_substrings(docs_df, window=3)
    assert deduped_df.columns == docs_df.columns
    assert collect_row_counts(deduped_df.drop("text")) == collect_row_counts(
        docs_df.drop("text")
    )
    text_by_id = dict(deduped_df.select("doc_id", "text").collect())
    assert text_by_id == {1: " a b\tc ", 2: "x\n\ny\nz", 3: None, 4: ""}
