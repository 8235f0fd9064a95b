"""Test that the models beat simple baselines on held-out data without data leakage."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.models import fitting, forecast, lapse, recommendations, segments
from playmart.models import queries as models
from playmart.sources.snapshot import Snapshot
from tests.samples import make_event, make_events_df
from tests.support import assert_same_rows, get_expected_rows

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


@pytest.fixture(params=["large", "awkward", "empty"])
def kind(request) -> str:
    """Only the large snapshot has enough training data; the others must still yield valid output."""
    return request.param


@pytest.fixture
def folder(folders, kind) -> str:
    return folders[kind]


@pytest.fixture
def plays(folder) -> list[tuple]:
    """Return ``(userid, sessionid, ts, artist, song)`` tuples sorted by user, session and time."""
    return sorted(row[:5] for row in get_expected_rows(folder, "distinct_plays"))


def latest(plays: list[tuple]) -> int:
    return max((play[2] for play in plays), default=0)


def area_under_curve(positives: list[float], negatives: list[float]) -> float:
    sorted_negatives = np.sort(negatives)
    left, right = (
        np.searchsorted(sorted_negatives, positives, side) for side in ("left", "right")
    )
    return (left + right).mean() / 2 / len(sorted_negatives)


def test_flow_rank_is_stationary_distribution_of_random_walk(spark, folder, plays):
    transitions = Counter(
        (play[3], next_play[3])
        for play, next_play in zip(plays, plays[1:])
        if play[:2] == next_play[:2] and play[3] != next_play[3]
    )
    rows = {row.artist: row for row in models.artist_flow_rank(spark, folder).collect()}
    assert rows.keys() == {play[3] for play in plays}
    in_weights = Counter()
    out_weights = Counter()
    contributions = Counter()
    for (source, target), weight in transitions.items():
        in_weights[target] += weight
        out_weights[source] += weight
        contributions[target] += (
            0.85 * rows[source].score * weight / rows[source].out_weight
        )
    teleport_mass = 1 - sum(contributions.values())
    for artist, row in rows.items():
        assert (row.in_weight, row.out_weight) == (
            in_weights[artist],
            out_weights[artist],
        )
        assert row.score == pytest.approx(
            contributions[artist] + teleport_mass / len(rows), rel=1e-6
        )


def test_recommendations_are_unseen_and_beat_popularity_baseline(
    spark, folder, kind, plays
):
    cutoff = latest(plays) - 14 * DAY_MS
    train = defaultdict(set)
    holdout = defaultdict(set)
    for userid, _, ts, artist, _ in plays:
        (train if ts <= cutoff else holdout)[userid].add(artist)
    listener_counts = Counter(
        artist for artists in train.values() for artist in artists
    )
    popular = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )

    recs_by_user = defaultdict(list)
    for row in sorted(models.recommend_artists(spark, folder).collect()):
        recs_by_user[row.userid].append(row)
    assert recs_by_user.keys() <= train.keys()
    hits = baseline_hits = 0
    for userid, played in train.items():
        eligible = [artist for artist in popular if artist not in played]
        positions, artists, scores = (
            [row[i] for row in recs_by_user[userid]] for i in (1, 2, 3)
        )
        assert positions == list(range(1, min(10, len(eligible)) + 1))
        assert len(set(artists) & set(eligible)) == len(artists)
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
        hits += len(holdout[userid] & set(artists))
        baseline_hits += len(holdout[userid] & set(eligible[:10]))
    assert kind != "large" or hits > 1.1 * baseline_hits


def test_artists_from_similar_users_rank_above_popular_artists(spark):
    histories = ["ABC", *["ABCD"] * 20, *["WXYZ"] * 40]
    plays = [
        make_event(userid=user, artist=artist)
        for user, artists in enumerate(histories)
        for artist in artists
    ]
    recs_by_user = defaultdict(str)
    for row in sorted(
        recommendations.recommend(make_events_df(spark, plays), 2, tastes=2).collect()
    ):
        recs_by_user[row.userid] += row.artist
    assert (recs_by_user[0], recs_by_user[1], recs_by_user[60]) == ("DW", "WX", "AB")


def test_fit_raises_when_not_converged(spark, folders, monkeypatch):
    monkeypatch.setattr(fitting, "MAX_ITERATIONS", 1)
    for fit in (segments.listening_time_segments, lapse.lapse_scores):
        with pytest.raises(RuntimeError, match="has not converged"):
            fit(Snapshot(spark, folders["realistic"]).events)


def test_lapse_scores_rank_lapsed_above_retained_test_users(spark, folder, kind, plays):
    cutoff = latest(plays) - 28 * DAY_MS
    active_after = {play[0] for play in plays if play[2] > cutoff}
    active_before = {play[0] for play in plays if play[2] <= cutoff}
    rows = models.predict_listener_lapse(spark, folder).collect()
    expected = [
        (user, "train" if user % 5 else "test", user not in active_after)
        for user in active_before
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.lapse_score <= 1 for row in rows)
    if kind == "large":
        lapsed_scores, retained_scores = (
            [
                row.lapse_score
                for row in rows
                if row.split == "test" and row.lapsed == outcome
            ]
            for outcome in (True, False)
        )
        assert area_under_curve(lapsed_scores, retained_scores) > 0.7


def test_future_events_of_test_users_do_not_leak_into_lapse_scores(spark, folders):
    events_df = Snapshot(spark, folders["realistic"]).events.filter(
        "page = 'NextSong' AND song != ''"
    )
    last_ts = (
        events_df.filter("userid IS NOT NULL AND artist IS NOT NULL")
        .agg(F.max("ts"))
        .first()[0]
    )
    filtered_df = events_df.filter(
        f"userid % 5 != 0 OR ts <= {last_ts - 28 * DAY_MS} OR ts = {last_ts}"
    )
    with_future, without_future = (
        dict(lapse.lapse_scores(df).select("userid", "lapse_score").collect())
        for df in (events_df, filtered_df)
    )
    assert with_future == pytest.approx(without_future, abs=1e-6)


def best_k_means_cost(points: np.ndarray, runs: int = 10) -> float:
    costs = []
    for seed in range(runs):
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), 5, replace=False
        )
        for _ in range(60):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_segment_cost_is_close_to_reference_k_means(spark, folder, kind, plays):
    counts = defaultdict(lambda: np.zeros(6))
    for userid, _, ts, _, _ in plays:
        counts[userid][ts % DAY_MS // (4 * HOUR_MS)] += 1
    rows = models.listener_segments(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in rows], Counter(play[0] for play in plays).items()
    )

    profiles = np.array([counts[row.userid] / row.plays for row in rows])
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(min(5, len(set(map(tuple, profiles))))))
    for row, profile in zip(rows, profiles):
        centroid = profiles[labels == row.segment].mean(axis=0)
        assert row.distance == pytest.approx(
            np.linalg.norm(profile - centroid), abs=1e-9
        )
    if kind == "large":
        assert sum(row.distance**2 for row in rows) <= 1.1 * best_k_means_cost(profiles)


def test_empty_k_means_cluster_is_reseeded(spark, monkeypatch):
    monkeypatch.setattr(segments, "_fit", lambda profiles, count: [[0.0] * 6])
    plays = [make_event(userid=user, ts=user % 6 * 4 * HOUR_MS) for user in range(12)]
    rows = sorted(
        segments.listening_time_segments(make_events_df(spark, plays)).collect()
    )
    labels = [row.segment for row in rows]
    assert set(labels) == set(range(5)) and labels[:6] == labels[6:]


def test_forecast_beats_mean_baseline(spark, folder, kind, plays):
    plays_per_hour = Counter(play[2] // HOUR_MS for play in plays)
    start_hour = (latest(plays) // DAY_MS - 6) * 24
    rows = models.forecast_hourly_plays(spark, folder).orderBy("hour_start").collect()
    actual = np.array(
        [plays_per_hour[start_hour + offset] for offset in range(168 if plays else 0)]
    )
    predicted = np.array([row.forecast_plays for row in rows])
    assert [row.actual_plays for row in rows] == list(actual)
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if kind == "large":
        mean = (len(plays) - actual.sum()) / (
            start_hour - min(plays_per_hour) // 24 * 24
        )
        assert abs(predicted - actual).mean() <= 0.8 * abs(mean - actual).mean()


def test_forecast_follows_seasonality_and_ignores_holdout_week(spark):
    history = [
        make_event(ts=day * DAY_MS + 9 * HOUR_MS + i)
        for day in range(28)
        for i in range(4)
    ]
    holdout_spike = [make_event(ts=34 * DAY_MS + i) for i in range(50)]
    rows = forecast.hourly_forecast(
        make_events_df(spark, history + holdout_spike)
    ).collect()
    assert {
        (row.hour_start.hour == 9, round(row.forecast_plays, 9)) for row in rows
    } == {
        (True, 4),
        (False, 0),
    }


def test_forecast_does_not_clip_spikes(spark):
    def forecast_excess_plays(spike_size: int) -> float:
        baseline = [make_event(ts=hour * HOUR_MS) for hour in range(35 * 24)]
        spike = [make_event(ts=27 * DAY_MS + 1 + i) for i in range(spike_size)]
        forecast_df = forecast.hourly_forecast(make_events_df(spark, baseline + spike))
        return forecast_df.agg(F.sum("forecast_plays")).first()[0] - 168

    assert (
        500
        < forecast_excess_plays(2000)
        == pytest.approx(2 * forecast_excess_plays(1000))
    )


def test_cooccurring_songs_have_similar_embeddings(spark, folder, kind, plays):
    counts = Counter(play[3:] for play in plays)
    rows = models.song_embeddings(spark, folder).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*s, n) for s, n in counts.items() if n >= 5]
    )
    vectors = {row[:2]: np.array(row.vector) for row in rows}
    assert all(
        len(v) == 32 and abs(np.linalg.norm(v) - 1) < 1e-4 for v in vectors.values()
    )
    if kind != "large":
        return

    sessions = defaultdict(set)
    for play in plays:
        if play[3:] in vectors:
            sessions[play[:2]].add(play[3:])
    pair_counts = Counter(
        pair for songs in sessions.values() for pair in combinations(sorted(songs), 2)
    )
    rng, songs = random.Random(9), sorted(vectors)
    negative_pairs = {
        tuple(sorted(rng.sample(songs, 2))) for _ in range(20_000)
    } - pair_counts.keys()
    positive_pairs = [pair for pair, count in pair_counts.items() if count >= 3]
    pos_scores, neg_scores = (
        [vectors[a] @ vectors[b] for a, b in pairs]
        for pairs in (positive_pairs, negative_pairs)
    )
    assert area_under_curve(pos_scores, neg_scores) > 0.8
