"""Tests that incremental loads are idempotent and match a full rebuild."""

from __future__ import annotations

import re
from unittest import mock

import pytest

from playmart.operators import joins
from playmart.plans import builds, incremental, staging, summaries, upserts
from playmart.plans.plays import select_plays
from playmart.plans.star import StarSchema
from playmart.plans.withdrawal import EVENT_DERIVED_TABLES, withdraw_files
from playmart.reports.estimates import listeners_by_period
from playmart.session import create_small_dataframe
from playmart.sources import records
from playmart.sources.snapshot import Snapshot
from playmart.warehouse.tables import (
    ALL_TABLES,
    ARTISTS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAR_TABLES,
    USERS,
)
from tests.samples import (
    LOG_PATHS,
    MONDAY_MS,
    make_event,
    make_events_df,
    make_lines_df,
    make_log_line,
    song,
    make_song_line,
    make_songs_df,
)
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    assert_valid_ids,
    get_final_plan,
    collect_sorted_rows,
    stopping_before_commit,
)

DAY_MS = 86_400_000


@pytest.fixture(params=["small tables", "large tables"])
def any_size(request) -> None:
    if request.param == "large tables":
        request.getfixturevalue("large_tables")


@pytest.fixture
def snapshot(spark, folders) -> Snapshot:
    return Snapshot(spark, folders["awkward"])


def test_merge_skips_duplicate_facts_and_preserves_ids(spark, warehouse, any_size):
    songs_df = make_songs_df(spark, [song()])
    first_batch = [
        make_event(),
        make_event(ts=-1),
        make_event(ts=MONDAY_MS + DAY_MS, location="Town"),
    ]
    second_batch = [
        make_event(ts=MONDAY_MS + 999),
        make_event(ts=1),
        make_event(location=""),
        make_event(ts=DAY_MS),
    ]
    warehouse.create(SONGPLAYS)
    incremental.merge_facts(warehouse, make_events_df(spark, first_batch), songs_df)
    existing_facts = warehouse.read(SONGPLAYS).collect()
    commits = (
        incremental.merge_facts(warehouse, make_events_df(spark, events), songs_df)
        for events in (second_batch, second_batch, [])
    )
    assert [commit.stored_rows for commit in commits] == [2, 0, 0]
    assert set(existing_facts) < set(warehouse.read(SONGPLAYS).collect())
    assert_valid_ids(warehouse.read(SONGPLAYS), "songplay_id")


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_late_event_merge_prunes_unaffected_days_and_shuffles_only_digests(
    spark, warehouse, large_tables, monkeypatch, max_broadcast_rows
):
    def merge_days(*days: int):
        events_df = make_events_df(spark, [make_event(ts=day * DAY_MS) for day in days])
        return incremental.merge_facts(
            warehouse, events_df, make_songs_df(spark, [song()])
        )

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    warehouse.create(SONGPLAYS)
    load_ids = [merge_days(day).load_id for day in (0, 50, 100)]
    with mock.patch.object(warehouse, "append") as mock_append:
        mock_append.side_effect = lambda table, rows, mark: (
            str(rows.inputFiles()),
            get_final_plan(rows),
        )
        files_read, plan = merge_days(0, 100, 101)
    assert [load_id in files_read for load_id in load_ids] == [True, False, True]
    shuffle_input_plan = plan[: plan.index("epoch_day")].rsplit("Exchange", 1)[1]
    assert re.search(r"Project \[struct\(.* AS _digest#\d+\]", shuffle_input_plan)


def test_backfill_inserts_previously_unmatched_plays_once(spark, warehouse, any_size):
    events_df = make_events_df(spark, [make_event(), make_event(song="Red", ts=0)])
    existing_songs_df = make_songs_df(spark, [song()])
    new_songs_df = make_songs_df(
        spark, [song(song_id="S2", title="Red"), song(song_id="S3")]
    )
    warehouse.create(SONGPLAYS)
    builds.build_table(warehouse, StarSchema(events_df, existing_songs_df), SONGPLAYS)
    for _ in range(2):
        incremental.backfill_facts(
            warehouse, events_df, existing_songs_df, new_songs_df
        )
    assert_same_rows(warehouse.read(SONGPLAYS).select("song_id"), [("S1",), ("S2",)])


def test_incremental_loads_match_full_rebuild_after_crash(spark, warehouse, any_size):
    reissue = make_song_line(artist_latitude=1.1, song_id="S2")
    late_song = make_song_line(artist_latitude=1.2, title="Red")
    deliveries = {
        1: (
            [make_log_line(), make_log_line(song="Red", ts=0)],
            [make_song_line(artist_latitude=1.1)],
        ),
        2: (
            [make_log_line(), make_log_line(level="paid", ts=DAY_MS)],
            [reissue, late_song],
        ),
    }

    def apply_delivery(delivery_id: int) -> None:
        log_lines_df, song_lines_df = (
            make_lines_df(spark, lines) for lines in deliveries[delivery_id]
        )
        incremental.apply_delivery(
            warehouse, delivery_id, log_lines_df, song_lines_df, LOG_PATHS
        )

    warehouse.create(*ALL_TABLES)
    apply_delivery(1)
    with stopping_before_commit(ARTISTS), pytest.raises(SimulatedCrash):
        apply_delivery(2)
    apply_delivery(2)
    rebuilt = builds.read_staged_star(warehouse)
    assert rebuilt.events.count() == 4 and warehouse.read(SONGPLAYS).count() == 5
    for table in STAR_TABLES:
        assert_same_rows(
            warehouse.read(table).select(*table.data_columns), rebuilt.rows(table)
        )


def test_withdraw_files_resumes_after_crash_and_preserves_ids(spark, warehouse):
    lines_by_file = {
        "good.json": [make_log_line(), make_log_line(ts=0)],
        "faulty.json": [make_log_line(), make_log_line(userid=2, ts=DAY_MS)],
    }
    warehouse.create(*ALL_TABLES)
    staging.load_songs(
        warehouse, make_lines_df(spark, [make_song_line()]), statistics=False
    )
    for path, lines in lines_by_file.items():
        staging.load_events(
            warehouse, make_lines_df(spark, lines, path), LOG_PATHS, statistics=False
        )
    builds.build_tables(
        warehouse,
        builds.read_staged_star(warehouse, true_weekday=True),
        EVENT_DERIVED_TABLES,
    )
    expected_facts = warehouse.read(SONGPLAYS).filter("user_id = '1'").collect()

    faulty_files_df = create_small_dataframe(
        spark, [("faulty.json",)], "file_path string"
    )
    with stopping_before_commit(USERS), pytest.raises(SimulatedCrash):
        withdraw_files(warehouse, faulty_files_df)
    assert withdraw_files(warehouse, faulty_files_df) == dict.fromkeys(
        EVENT_DERIVED_TABLES, 1
    )
    assert_same_rows(warehouse.read(SONGPLAYS), expected_facts)
    final_states = [
        warehouse.state(table) for table in (STAGING_EVENTS, *EVENT_DERIVED_TABLES)
    ]
    assert [state.stored_rows for state in final_states] == [2, 2, 1, 2]
    withdraw_files(warehouse, faulty_files_df)
    assert [
        warehouse.state(table) for table in (STAGING_EVENTS, *EVENT_DERIVED_TABLES)
    ] == final_states


def test_upserts_are_idempotent(warehouse, snapshot):
    events_df = records.delivered_events(snapshot.log_lines, snapshot.log_paths)
    songs_df = records.parse_valid_songs(snapshot.song_lines)
    cases = (
        (upserts.CURRENT_USERS, upserts.upsert_users, events_df, "stale"),
        (upserts.CURRENT_SONGS, upserts.upsert_songs, songs_df, "confirmed"),
    )
    for table, upsert, incoming_df, noop_action in cases:
        warehouse.create(table)
        inserted_rows = upsert(warehouse, incoming_df).drop("action").collect()
        assert {row.action for row in upsert(warehouse, incoming_df).collect()} == {
            noop_action
        }
        assert_same_rows(warehouse.read(table), inserted_rows)


def test_daily_summary_rewrites_only_affected_dates(spark, warehouse):
    staged_df = make_events_df(spark, [make_event(ts=day * DAY_MS) for day in range(3)])
    incoming_df = make_events_df(
        spark, [make_event(ts=0), make_event(ts=2 * DAY_MS + 1), make_event(ts=-1)]
    )
    warehouse.create(summaries.DAILY_PLAYS)
    warehouse.append(
        summaries.DAILY_PLAYS, summaries.daily_plays(select_plays(staged_df))
    )
    unaffected_files = warehouse.read_days(summaries.DAILY_PLAYS, [1]).inputFiles()
    for _ in range(2):
        summaries.refresh_daily_plays(warehouse, staged_df, incoming_df)
        summary = warehouse.read(summaries.DAILY_PLAYS).orderBy("play_date").collect()
        assert [day.plays for day in summary] == [1, 1, 1, 2]
    assert (
        warehouse.read_days(summaries.DAILY_PLAYS, [1]).inputFiles() == unaffected_files
    )


def test_incremental_summaries_match_full_rebuild(spark, warehouse):
    def collect_summaries() -> list[list[tuple]]:
        summary_dfs = [warehouse.read(table) for table in summaries.SUMMARY_TABLES]
        estimates_df = listeners_by_period(warehouse.read(summaries.ARTIST_DAYS))
        return [
            collect_sorted_rows(df.drop("listener_sketch"))
            for df in (*summary_dfs, estimates_df)
        ]

    def apply_delivery(
        delivery_id: int, log_lines: list[str], song_lines: list[bytes]
    ) -> None:
        line_dfs = make_lines_df(spark, log_lines), make_lines_df(spark, song_lines)
        incremental.apply_delivery(warehouse, delivery_id, *line_dfs, LOG_PATHS)

    def rebuild_summaries() -> None:
        for table in summaries.SUMMARY_TABLES:
            summaries.store_summary(
                warehouse, builds.read_staged_star(warehouse), table
            )

    warehouse.create(*ALL_TABLES)
    apply_delivery(
        1, [make_log_line(ts=day * DAY_MS) for day in (0, 1, 30)], [make_song_line()]
    )
    rebuild_summaries()
    unaffected_files = warehouse.read_days(summaries.ARTIST_DAYS, [30]).inputFiles()
    for _ in range(2):
        apply_delivery(
            2,
            [make_log_line(ts=0), make_log_line(ts=5, userid=2)],
            [make_song_line(year=2005)],
        )
    assert (
        warehouse.read_days(summaries.ARTIST_DAYS, [30]).inputFiles()
        == unaffected_files
    )
    incremental_results = collect_summaries()
    rebuild_summaries()
    assert (
        incremental_results == collect_summaries()
        and ("Ann", "all", 4, 2) in incremental_results[-1]
    )
