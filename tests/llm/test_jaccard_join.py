from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from playmart.llm import size_aware
from playmart.llm.jaccard_join import JaccardJoin
from playmart.session import create_small_dataframe
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_documents,
    generate_words,
)


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force(documents) -> Counter:
    shingle_sets = [shingles(text) for _, text in documents]
    components = [{i} for i in range(len(shingle_sets))]
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(set_a & set_b)
        if overlap and 100 * overlap >= 80 * (len(set_a) + len(set_b) - overlap):
            merged = components[a] | components[b]
            for i in merged:
                components[i] = merged

    def min_doc_id(indices):
        return min({documents[i][0] for i in indices} - {None}, default=None)

    return Counter(
        (
            doc_id,
            len(shingle_set),
            min_doc_id(component),
            min_doc_id(i for i in component if shingle_sets[i] == shingle_set),
        )
        for (doc_id, _), shingle_set, component in zip(
            documents, shingle_sets, components
        )
    )


def generate_near_duplicate_chains(vocabulary: int = 5000) -> list[tuple[int, str]]:
    """Generate chains of near-duplicates of varying lengths by randomly editing earlier texts."""
    rng, texts = random.Random(0), []
    for size in (1, 3, 5, 8, 9, 12, 14, 20, 30, 50, 90, 200):
        variants = [generate_words(size, size, vocabulary)]
        for edit in range(20):
            words = list(rng.choice(variants))
            pos = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[pos : pos + rng.randrange(3)] = generate_words(
                size + edit, rng.randrange(3), vocabulary
            )
            variants.append(words)
        texts += [
            rng.choice([str.lower, str.title])(" ".join(words)) for words in variants
        ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=100))


def test_components_match_brute_force(spark, large_tables):
    documents = generate_near_duplicate_chains() + make_edge_case_documents()
    assert collect_row_counts(
        JaccardJoin().components(make_documents_df(spark, documents))
    ) == brute_force(documents)


@pytest.mark.parametrize(
    "percent, width, boundary", [(80, 5, 0), (80, 5, 1000), (50, 2, 12)]
)
def test_finds_all_similar_pairs_for_any_size_boundary(
    spark, monkeypatch, percent, width, boundary
):
    monkeypatch.setattr(size_aware, "LABELS_PER_TILE", 3)
    documents = generate_near_duplicate_chains(vocabulary=30)
    id_by_shingles = {
        shingles(text, width): doc_id for doc_id, text in reversed(documents)
    }
    expected = Counter(
        (*sorted([id_by_shingles[a], id_by_shingles[b]]), len(a & b), len(a | b))
        for a, b in combinations(id_by_shingles, 2)
        if 100 * len(a & b) >= percent * len(a | b)
    )
    assert any(100 * overlap == percent * union for _, _, overlap, union in expected)
    assert (
        collect_row_counts(
            JaccardJoin(percent, width, boundary).links(
                make_documents_df(spark, documents)
            )
        )
        == expected
    )


def test_boundary_separates_small_sets_of_frequent_elements_from_large_sets(spark):
    rng = random.Random(0)
    small_sets = [rng.sample(range(60), 6) for _ in range(300)]
    large_sets = [
        range(1000 * pair, 1000 * pair + 400) for pair in range(1, 6) for _ in range(2)
    ]
    rows = [
        (set_id, len(members), element)
        for set_id, members in enumerate(small_sets + large_sets)
        for element in members
    ]
    elements_df = create_small_dataframe(
        spark, rows, "set_id bigint, size bigint, element bigint"
    )
    assert (
        size_aware.choose_boundary(size_aware.build_prefixes(elements_df, 80), 80) == 6
    )


def test_candidate_pair_count_is_linear_for_large_near_duplicate_group(
    spark, monkeypatch
):
    base_words = generate_words(0, 150)
    original_verified = JaccardJoin._verified
    candidate_counts = []

    def verified_spy(self, pairs, texts):
        candidate_counts.append(pairs.count())
        return original_verified(self, pairs, texts)

    monkeypatch.setattr(JaccardJoin, "_verified", verified_spy)
    variants = [
        [*base_words[: n % 150], f"edit{n}", *base_words[n % 150 + 1 :]]
        for n in range(1000)
    ]
    documents = [
        *enumerate(map(" ".join, variants)),
        (5000, "alone"),
        (5000, "alone"),
        (5001, None),
    ]
    docs_df = make_documents_df(spark, documents)
    deduped_df = JaccardJoin().drop_near_copies(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 5000, 5001]
    assert sum(candidate_counts) < 30 * len(variants)
