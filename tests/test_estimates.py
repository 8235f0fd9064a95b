"""Tests that approximate reports stay within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from playmart.reports import estimates
from playmart.reports import queries as reports
from tests.samples import make_event, make_events_df
from tests.support import assert_same_rows, get_expected_rows


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, folders) -> str:
    return folders[request.param]


def test_listener_counts_are_within_tolerance(spark, folder):
    exact_counts = {
        row[:2]: row[2:] for row in get_expected_rows(folder, "exact_artist_listeners")
    }
    rows = reports.approx_artist_listeners(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact_counts)
    for row in rows:
        plays, listeners = exact_counts[row[:2]]
        assert row.plays == plays
        assert abs(row.listeners_estimate - listeners) <= max(1, 0.05 * listeners)


def test_session_quantiles_are_observed_durations_within_rank_error(spark, folder):
    durations_by_week = dict(get_expected_rows(folder, "weekly_session_spans"))
    rows = reports.approx_session_quantiles(spark, folder).collect()
    assert sorted(row.week_start for row in rows) == sorted(durations_by_week)
    for row in rows:
        durations = durations_by_week[row.week_start]
        assert (row.sessions, row.max_ms) == (len(durations), durations[-1])
        for quantile, duration in {
            0.5: row.p50_ms,
            0.9: row.p90_ms,
            0.99: row.p99_ms,
        }.items():
            ranks = range(
                bisect_left(durations, duration) + 1,
                bisect_right(durations, duration) + 1,
            )
            rank_error = min(abs(rank - quantile * len(durations)) for rank in ranks)
            assert rank_error <= 0.001 * len(durations) + 1


def assert_hot_songs(
    rows: list, exact_counts: dict, min_share: float, max_error: float
) -> None:
    total = sum(exact_counts.values())
    reported_songs = {row[:2] for row in rows}
    assert len(reported_songs) == len(rows)
    assert reported_songs >= {
        song for song, count in exact_counts.items() if count >= min_share * total
    }
    for row in rows:
        assert (
            row.total_rows == total
            and exact_counts[row[:2]] >= (min_share - 2 * max_error) * total
        )
        assert abs(row.rows_estimate - exact_counts[row[:2]]) <= max_error * total


def test_hot_songs_has_no_false_negatives(spark, folder):
    exact_counts = {
        row[:2]: row[2] for row in get_expected_rows(folder, "exact_song_counts")
    }
    assert_hot_songs(
        reports.approx_hot_songs(spark, folder).collect(), exact_counts, 0.001, 0.0002
    )


def test_hot_songs_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    exact_counts = {
        ("1:", "a"): 900,
        ("1", ":a"): 500,
        ("", ""): 401,
        ("Ann", "rare"): 150,
    }
    exact_counts |= {("Ann", str(i)): 1 + i % 2 for i in range(4000)}
    plays = [
        make_event(artist=a, song=s)
        for (a, s), count in exact_counts.items()
        for _ in range(count)
    ]
    hot_songs_df = estimates.hot_songs(
        make_events_df(spark, plays).repartition(6), share=0.05, error=0.01
    )
    assert_hot_songs(hot_songs_df.collect(), exact_counts, 0.05, 0.01)


def test_similar_listeners_has_no_false_positives_and_high_recall(spark, folder):
    exact_pairs = {
        row[:2]: row for row in get_expected_rows(folder, "exact_similar_listeners")
    }
    rows = reports.approx_similar_listeners(spark, folder).collect()
    assert_same_rows(rows, [exact_pairs[pair] for pair in {row[:2] for row in rows}])
    assert len(exact_pairs) - len(rows) <= max(1, 0.03 * len(exact_pairs))
