"""Tests for user data erasure. All names and malformed lines are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playmart.commands import TABLES
from playmart.plans import builds, staging, summaries
from playmart.plans.erasure import collect_erasure_metrics, erase_users
from playmart.quality.deliveries import quarantine_errors
from playmart.session import create_small_dataframe
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import (
    ALL_TABLES,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_TABLES,
    TIME,
)
from tests.samples import (
    LOG_PATHS,
    make_event,
    make_events_df,
    make_lines_df,
    make_log_line,
    make_song_line,
)
from tests.support import SimulatedCrash, assert_same_rows, stopping_before_commit

DAY_MS = 86_400_000
ERASED_USER_ID = 987_654_321


def make_erasure_requests(spark, *user_ids):
    return create_small_dataframe(spark, zip(user_ids), "userid bigint")


def find_files_with_erased_user(warehouse: Warehouse) -> list[Path]:
    files = Path(warehouse.location).rglob("*.parquet")
    return [
        path
        for path in files
        if str(ERASED_USER_ID) in str(pq.ParquetFile(path).read().to_pylist())
    ]


def test_erasure_resumes_after_crash_and_removes_user_from_all_files(spark, warehouse):
    log_lines = [
        make_log_line(ts=0),
        make_log_line(ts=2 * DAY_MS, lastname="x" * 101),
        make_log_line(ts=5_000, userid=""),
        make_log_line(ts=None),
        make_log_line(userid=ERASED_USER_ID, ts=500),
        make_log_line(userid=ERASED_USER_ID, ts=5_500),
        make_log_line(
            userid=ERASED_USER_ID, ts=DAY_MS, lastname="x" * 101, location="x" * 101
        ),
        make_log_line(userid=str(ERASED_USER_ID))[:-2],
    ]
    log_lines_df = make_lines_df(spark, log_lines)
    song_lines_df = make_lines_df(spark, [make_song_line()])
    warehouse.create(*ALL_TABLES)
    staging.load_delivery(warehouse, log_lines_df, song_lines_df, LOG_PATHS)
    quarantine_errors(warehouse, log_lines_df, song_lines_df, LOG_PATHS)
    builds.build_tables(warehouse, builds.read_staged_star(warehouse))
    for table in summaries.SUMMARY_TABLES:
        summaries.store_summary(warehouse, builds.read_staged_star(warehouse), table)
    unaffected_facts = warehouse.read(SONGPLAYS).filter("user_id = '1'").collect()
    unaffected_files = warehouse.read_days(summaries.DAILY_PLAYS, [2]).inputFiles()
    assert find_files_with_erased_user(warehouse)

    requests_df = make_erasure_requests(
        spark, ERASED_USER_ID, ERASED_USER_ID, 404, None
    )
    tables = list(TABLES.values())
    with stopping_before_commit(TIME), pytest.raises(SimulatedCrash):
        erase_users(warehouse, requests_df, tables)
    assert erase_users(warehouse, requests_df, tables) == []

    assert find_files_with_erased_user(warehouse) == []
    assert collect_erasure_metrics(warehouse) == {
        "staging_events": 3,
        "songplays": 2,
        "users": 1,
        "songs": 1,
        "artists": 1,
        "time": 3,
        "songplays_rejected": 1,
        "users_rejected": 1,
        "daily_plays": 2,
        "daily_listeners": 2,
        "daily_sessions": 2,
    }
    assert warehouse.rejected(STAGING_EVENTS).count() == 1
    assert [day.plays for day in warehouse.read(summaries.ARTIST_DAYS).collect()] == [
        1,
        1,
    ]
    assert_same_rows(warehouse.read(SONGPLAYS), unaffected_facts)
    assert (
        warehouse.read_days(summaries.DAILY_PLAYS, [2]).inputFiles() == unaffected_files
    )

    final_states = [
        warehouse.state(table) for table in filter(warehouse.exists, tables)
    ]
    erase_users(warehouse, requests_df, tables)
    assert [
        warehouse.state(table) for table in filter(warehouse.exists, tables)
    ] == final_states


def test_erasure_reports_superseded_files_from_prior_run_and_skips_unaffected_loads(
    spark, warehouse
):
    warehouse.create(*STAGING_TABLES)
    unaffected_commit = warehouse.append(
        STAGING_EVENTS, make_events_df(spark, [make_event()])
    )
    warehouse.append(
        STAGING_EVENTS, make_events_df(spark, [make_event(userid=ERASED_USER_ID)])
    )

    reopened = Warehouse(spark, warehouse.location)
    (superseded,) = erase_users(
        reopened, make_erasure_requests(spark, ERASED_USER_ID), ALL_TABLES
    )
    assert reopened.state(STAGING_EVENTS).load_ids == {unaffected_commit.load_id}
    assert [
        path.is_relative_to(superseded)
        for path in find_files_with_erased_user(reopened)
    ] == [True]
