from __future__ import annotations

from collections import Counter
from itertools import count

import numpy as np
import pytest

from playmart.llm import packing_plan
from playmart.llm.packing import assemble_sequences, split_into_pieces, pack
from playmart.llm.packing_plan import (
    best_configuration,
    sequence_count_lower_bound,
    plan_layouts,
    solve_configurations,
)
from playmart.llm.tokenizing import TokenizerFile, tokenizer_path
from tests.llm.corpora import collect_row_counts, make_documents_df, pack_token_ids
from tests.llm.test_token_counts import library_encoder


def count_sequences(histogram: np.ndarray) -> int:
    layouts = plan_layouts(histogram)
    packed_counts = np.zeros_like(histogram)
    for layout in layouts:
        assert sum(
            length * n_pieces for length, n_pieces in layout.copies.items()
        ) < len(histogram)
        for length, n_pieces in layout.copies.items():
            packed_counts[length] += n_pieces * layout.count
    assert (packed_counts == histogram).all()
    return sum(layout.count for layout in layouts)


def test_pricing_finds_max_weight_configuration():
    weights = np.array([0, 0, 0, 3.0, 4.5, 0, 7.0, 0, 0, 0, 0, 0])
    assert best_configuration(weights) == (4, 4, 3)


def test_fractional_solution_covers_demand():
    demand = np.array([0, 3, 0, 40, 25, 0, 0, 31, 0, 0, 2])
    covered = np.zeros(len(demand))
    for configuration, amount in solve_configurations(demand).items():
        assert sum(configuration) <= 10
        np.add.at(covered, list(configuration), amount)
    assert covered == pytest.approx(demand)


def test_plan_beats_best_fit_decreasing_on_its_worst_case():
    """Johnson's example: the optimum uses 9 sequences for every 11 used by best-fit decreasing."""
    histogram = np.zeros(101, dtype=np.int64)
    histogram[[51, 27, 26, 23]] = np.array([6, 6, 6, 12]) * 10**9
    assert count_sequences(histogram) <= 9.01 * 10**9


def test_plan_is_near_optimal_for_typical_lengths():
    lengths = (
        np.random.default_rng(0).lognormal(6.4, 0.9, 50_000).astype(int).clip(1, 4096)
    )
    assert (
        count_sequences(np.bincount(lengths, minlength=4097))
        <= 1.001 * lengths.sum() / 4096
    )


def test_packs_three_long_pieces_per_sequence_when_possible():
    """The 931 shortest lengths average a third of the capacity; the other 70 only fit in pairs."""
    histogram = np.zeros(4097, dtype=np.int64)
    histogram[900:1901] = 60
    assert count_sequences(histogram) <= 1.01 * 60 * (931 / 3 + 70 / 2)


def test_lengths_just_above_capacity_fractions_do_not_overflow():
    histogram = np.zeros(4097, dtype=np.int64)
    histogram[[2049, 2040, 1366, 1360, 1025, 1000]] = [
        5000,
        2000,
        9000,
        1000,
        8000,
        900,
    ]
    assert count_sequences(histogram) <= 10_000


def test_planning_iterations_are_bounded_for_skewed_lengths(monkeypatch):
    iterations = count()

    def best_configuration_spy(weights):
        assert next(iterations) < 2_000
        return best_configuration(weights)

    monkeypatch.setattr(packing_plan, "best_configuration", best_configuration_spy)
    histogram = np.zeros(4097, dtype=np.int64)
    histogram[[3000, 1400, 100]] = [10**10, 10**10, 1]
    assert count_sequences(histogram) == 15 * 10**9


@pytest.mark.parametrize("capacity", [1, 2, 7, 100, 257, 1000])
def test_plan_packs_all_pieces_and_respects_lower_bound(capacity):
    rng = np.random.default_rng(capacity)
    for n_lengths in range(8):
        histogram = np.zeros(capacity + 1, dtype=np.int64)
        histogram[rng.integers(1, capacity + 1, n_lengths)] = 7 ** rng.integers(
            0, 5, n_lengths
        )
        assert count_sequences(histogram) >= sequence_count_lower_bound(histogram)


def test_sequences_contain_each_piece_once_without_gaps(spark, documents):
    tokenizer = TokenizerFile.read(tokenizer_path("word_bpe_49k.json"))
    packed_df = pack(
        split_into_pieces(
            make_documents_df(spark, documents), tokenizer, 4096, end_id=1
        ),
        4096,
    )

    expected = Counter()
    for doc_id, text in documents:
        ids = [*library_encoder("word_bpe_49k.json")(text or ""), 1]
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece_ids = ids[start : start + 4096]
            expected[
                doc_id, piece_index, start, len(piece_ids), pack_token_ids(piece_ids)
            ] += 1
    assert collect_row_counts(packed_df.drop("sequence_id", "offset")) == expected

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(len(ids) <= 4 * 4096 for ids in sequences.values())
    next_offsets = Counter()
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == next_offsets[row.sequence_id]
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        next_offsets[row.sequence_id] += row.length


def test_rejects_piece_exceeding_capacity(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 11)], "doc_id bigint, piece int, length bigint"
    )
    with pytest.raises(ValueError, match="from 1 to 10 tokens"):
        pack(pieces_df, 10)
