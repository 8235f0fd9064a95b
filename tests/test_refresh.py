"""Test the refresh job end to end: reruns, interruptions and injected failures."""

from __future__ import annotations

from pathlib import Path

import pytest
from playmart.plans import builds, refresh
from playmart.plans.star import StarSchema
from playmart.warehouse.statistics import get_column_statistics
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import (
    ALL_TABLES,
    STAR_TABLES,
)
from tests import samples
from tests.samples import make_event, song

# Stored and rejected row counts for the seven tables after a refresh from ``sources``.
EXPECTED_ROW_COUNTS = [(4, 1), (2, 0), (2, 1), (2, 0), (2, 0), (1, 0), (2, 0)]


def sizes(warehouse: Warehouse) -> list[tuple[int, int]]:
    states = map(warehouse.state, ALL_TABLES)
    return [(state.stored_rows, state.rejected_rows) for state in states]


def list_stored_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.location).rglob("*"))


@pytest.mark.parametrize(
    ("keep_going", "later"),
    [(False, ("skipped", None, 0)), (True, ("committed", 0, 1))],
)
def test_strict_build_failure_preserves_earlier_commits(
    spark, warehouse, keep_going, later
):
    events_df = samples.make_events_df(spark, [make_event()])
    catalogue_df = samples.make_songs_df(spark, [song(), song(year=None)])
    warehouse.create(*STAR_TABLES)
    outcomes = builds.build_strictly(
        warehouse, StarSchema(events_df, catalogue_df), keep_going
    )
    expected = [
        ("committed", 0, 1),
        ("committed", 0, 1),
        ("failed", 1, 0),
        later,
        later,
    ]
    assert [outcome[1:] for outcome in outcomes] == expected
