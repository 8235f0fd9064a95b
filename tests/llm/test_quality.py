from __future__ import annotations

from collections import Counter
from itertools import product
from statistics import fmean

import numpy as np
import pytest

from playmart.llm import queries
from playmart.llm.crf import LinearChainCRF
from playmart.llm.documents import read_documents
from playmart.llm.quality import classify, train
from playmart.session import create_small_dataframe
from tests.llm.corpora import collect_row_counts, make_documents_df


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return queries.train_quality_model(spark, str(data_dir / "sf0.01"))


def enumerate_labellings(
    unary_scores: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return all label sequences for a linear chain and their probabilities."""
    labels = np.array(list(product([0, 1], repeat=len(unary_scores))))
    weights = np.exp(
        labels @ unary_scores + coupling * (labels[:, 1:] == labels[:, :-1]).sum(axis=1)
    )
    return labels, weights / weights.sum()


def test_marginals_match_brute_force():
    lengths = np.array([3, 0, 1, 6])
    crf = LinearChainCRF(np.array([1.5, -0.7]), 0.2, 1.1)
    features = np.random.default_rng(0).normal(size=(10, 2))
    unary_scores = np.split(features @ crf.weights + crf.bias, [3, 4])
    expected = [
        probs @ labels
        for labels, probs in (
            enumerate_labellings(scores, 1.1) for scores in unary_scores
        )
    ]
    assert crf.marginals(features, lengths) == pytest.approx(np.concatenate(expected))


def test_fit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    features = rng.normal(1, 2, size=(4000, 4, 1))
    distributions = (
        enumerate_labellings(sequence[:, 0] * 0.8 - 0.5, 1.2) for sequence in features
    )
    labels = np.concatenate(
        [rng.choice(labellings, p=probs) for labellings, probs in distributions]
    )
    crf = LinearChainCRF.fit(
        features.reshape(-1, 1), labels, np.full(4000, 4), penalty=0.01
    )
    assert [*crf.weights, crf.bias, crf.coupling] == pytest.approx(
        [0.8, -0.5, 1.2], abs=0.08
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_held_out_recall_is_high_for_both_classes(spark, data_dir, size):
    labels_df = spark.read.parquet(str(data_dir / size / "labels.parquet"))
    scored_df = queries.quality_scores(spark, str(data_dir / size)).filter("held_out")
    rows = scored_df.join(labels_df, "doc_id").collect()
    for label in (0, 1):
        assert (
            fmean(row.predicted == label for row in rows if row.quality == label) > 0.95
        )


def test_mixed_quality_score_is_length_weighted_mean_of_line_scores(
    spark, data_dir, model
):
    docs_df = read_documents(spark, str(data_dir / "sf0.01"))
    good_lines = (
        docs_df.filter(model.score() > 0.99)
        .filter("n_chars > 2000")
        .first()
        .text.split("\n")
    )
    # Synthetic data: append copies of the long lines, corrupted with symbols.
    lines = good_lines + [
        line.replace(" ", "### ") for line in good_lines if len(line) > 100
    ]
    mixed_df = make_documents_df(spark, [(1, "\n".join(lines))])
    labelled_lines = model.label_lines(mixed_df).collect()
    long_lines = [row for row in labelled_lines if len(lines[row.line_no]) > 100]
    assert all(row.is_good == (row.line_no < len(good_lines)) for row in long_lines)
    expected_score = sum(
        len(lines[row.line_no]) * row.p_good for row in labelled_lines
    ) / sum(map(len, lines))
    assert classify(mixed_df, model).first().score == pytest.approx(expected_score)


def test_every_row_is_scored(spark, documents, model):
    rows = classify(make_documents_df(spark, documents), model).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in documents
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )


def test_without_usable_labels_only_blank_texts_are_rejected(spark):
    docs_df = make_documents_df(spark, [(1, "Some words."), (2, " \n"), (3, None)])
    labels_df = create_small_dataframe(
        spark, [(1, None), (None, 0), (9, 0)], "doc_id bigint, quality int"
    )
    assert set(collect_row_counts(classify(docs_df, train(docs_df, labels_df)))) == {
        (1, 1.0, 1),
        (2, 0.0, 0),
        (3, 0.0, 0),
    }
