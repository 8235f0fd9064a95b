"""Test the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from playmart.matching import gaps
from playmart.plans.star import StarSchema
from playmart.reports import sessions
from playmart.sources import records
from playmart.sources.snapshot import Snapshot
from playmart.warehouse.tables import SONGPLAYS, TIME, USERS
from tests.support import get_final_plan, settings


@pytest.fixture
def snapshot(spark, folders, large_tables):
    full_plan_conf = {
        "spark.sql.maxMetadataStringLength": 10_000,
        "spark.sql.debug.maxToStringFields": 99,
    }
    with settings(spark, full_plan_conf):
        yield Snapshot(spark, folders["awkward"])


def get_plan_before_first_shuffle(plan: str, table: str) -> str:
    """Return the plan text between the table's scan and the nearest exchange above it."""
    return plan[: plan.index(f"{table}.parquet")].rsplit("Exchange", 1)[1]


@pytest.mark.parametrize(
    ("table", "columns"),
    [
        (SONGPLAYS, "artist level location page sessionid song ts useragent userid"),
        (USERS, "firstname gender lastname level page userid"),
        (TIME, "page ts"),
    ],
)
def test_build_pushes_down_page_filter_and_prunes_columns(snapshot, table, columns):
    plan = get_final_plan(StarSchema.of(snapshot).candidates(table))
    (scan,) = (line for line in plan.splitlines() if "staging_events.parquet" in line)
    assert "EqualTo(page,NextSong)" in scan
    assert re.findall(r"(\w+):", scan.split("ReadSchema: ")[1]) == columns.split()


def test_plays_are_aggregated_before_catalogue_join(snapshot):
    plan = get_final_plan(gaps.unlisted_spellings(snapshot.events, snapshot.catalogue))
    assert "partial_count" in get_plan_before_first_shuffle(plan, "staging_events")


@pytest.mark.parametrize(
    "report", [sessions.summarize_sessions, sessions.top_next_songs]
)
def test_events_are_deduplicated_before_first_shuffle(snapshot, report):
    plan = get_final_plan(report(snapshot.events))
    assert "HashAggregate" in get_plan_before_first_shuffle(plan, "staging_events")


def test_line_validation_does_not_reparse_json(snapshot):
    parse_plan, validation_plan = (
        get_final_plan(reader(snapshot.log_lines, snapshot.log_paths))
        for reader in (records.event_records, records.delivered_events)
    )
    assert validation_plan.count("from_json") == parse_plan.count("from_json") > 0
