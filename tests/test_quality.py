"""Test that each data quality check detects the issue it targets."""

from __future__ import annotations

from datetime import date

from playmart.plans import builds
from playmart.plans.star import StarSchema
from playmart.quality import log_checks, star_checks
from playmart.warehouse.tables import SONGPLAYS, STAR_TABLES
from tests.samples import make_event, make_events_df, song, make_songs_df
from tests.support import assert_same_rows

DAY_MS = 86_400_000


def test_missing_and_exactly_doubled_daily_volumes_alert_even_in_first_week(spark):
    rows_per_day = dict.fromkeys(range(28), 4) | {
        2: 0,
        3: 8,
        15: 0,
        22: 8,
        25: 2,
        26: 5,
    }
    events = [
        make_event(ts=day * DAY_MS)
        for day, count in rows_per_day.items()
        for _ in range(count)
    ]
    volumes = (
        log_checks.daily_volumes(make_events_df(spark, events))
        .orderBy("event_date")
        .collect()
    )
    alerts = {day: row.alert for day, row in enumerate(volumes) if row.alert}
    # Day 10 is flagged as low because its only baseline is the doubled day 3.
    assert alerts == {
        2: "missing",
        3: "high",
        10: "low",
        15: "missing",
        22: "high",
        25: "low",
    }


def test_retry_is_double_counted_only_if_both_plays_become_facts(spark):
    overrides = [{}, {"song": "Unlisted"}, {"level": None}]
    events = [
        make_event(sessionid=i, ts=900, **override)
        for i, override in enumerate(overrides)
    ]
    events += [
        make_event(sessionid=0, ts=1100),
        make_event(sessionid=1, ts=1100, song="Unlisted"),
    ]
    events += [
        make_event(sessionid=2, ts=1100),
        make_event(sessionid=3, ts=100),
        make_event(sessionid=3, ts=200),
    ]
    retries_df = log_checks.retries(
        make_events_df(spark, events), make_songs_df(spark, [song()])
    )
    assert retries_df.collect() == [(date(1970, 1, 1), 8, 4, 1)]


def test_sequence_gaps_are_detected_per_user_within_a_session(spark):
    user_positions = [(None, 0), (1, 1), (1, 2), (2, 0), (2, 2), (None, 3)]
    events = [
        make_event(userid=user, iteminsession=str(position), ts=i)
        for i, (user, position) in enumerate(user_positions)
    ]
    gaps_df = log_checks.numbering_gaps(make_events_df(spark, events))
    assert gaps_df.collect() == [(date(1970, 1, 1), 2, 1, 1, 0)]


def test_sequence_gaps_are_counted_despite_duplicate_and_invalid_positions(spark):
    positions_by_session = {
        1: ["0", "1", "1", "2"],
        2: ["1", "4", "04"],
        3: ["-1", "", "1.0", "x", None],
    }
    events = [
        make_event(sessionid=session, iteminsession=position, ts=0)
        for session, positions in positions_by_session.items()
        for position in positions
    ]
    gaps_df = log_checks.numbering_gaps(make_events_df(spark, events))
    assert gaps_df.collect() == [(date(1970, 1, 1), 3, 1, 3, 5)]


def test_value_drift_reports_every_new_page(spark):
    staged_df = make_events_df(spark, [make_event()] * 3 + [make_event(page=None)])
    incoming_df = make_events_df(
        spark, [make_event(page=page) for page in ("Play", "Skip", None, None)]
    )
    assert_same_rows(
        log_checks.detect_value_drift(staged_df, incoming_df, ["page", "status"]),
        [
            ("page", "NextSong", 3, 0, False, -0.75, 0.75),
            ("page", None, 1, 2, False, 0.25, 0.75),
            ("page", "Play", 0, 1, True, 0.25, 0.75),
            ("page", "Skip", 0, 1, True, 0.25, 0.75),
            ("status", "200", 4, 4, False, 0.0, 0.0),
        ],
    )


def test_skipped_and_repeated_builds_differ_from_a_rebuild(spark, warehouse):
    # The two records produce duplicate artist rows, which must be counted separately.
    catalogue_df = make_songs_df(
        spark, [song(artist_latitude="1.1"), song(artist_latitude="1.2")]
    )
    star = StarSchema(make_events_df(spark, [make_event()]), catalogue_df)
    warehouse.create(*STAR_TABLES)
    builds.build_tables(warehouse, star, STAR_TABLES[:3])
    builds.build_table(warehouse, star, SONGPLAYS)
    actual = star_checks.compare_with_rebuild(warehouse, star).collect()
    assert {row.table_name: row[1:] for row in actual} == {
        "songplays": (2, 0, 1),
        "users": (1, 0, 0),
        "songs": (1, 0, 0),
        "artists": (0, 2, 0),
        "time": (0, 1, 0),
    }
