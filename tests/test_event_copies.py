"""Tests that event deduplication and sharding share a single shuffle."""

from __future__ import annotations

from playmart.plans import staging
from playmart.warehouse.tables import STAGING_EVENTS
from tests.samples import make_event, make_events_df
from tests.support import assert_same_rows, sharded_writes, shuffles

EVENTS = [make_event()] * 5 + [
    make_event(gender=""),
    make_event(sessionid=2),
    make_event(sessionid=2),
]
EXPECTED_DEDUPLICATED = [(0, 5), (15, 1), (18, 2)]


def test_deduplication_uses_single_shuffle(spark, warehouse):
    warehouse.create(STAGING_EVENTS)
    warehouse.append(STAGING_EVENTS, make_events_df(spark, EVENTS))
    with sharded_writes() as plans:
        staging.deduplicate_staged_events(warehouse, statistics=False)
    assert not any("REBALANCE" in shuffle for shuffle in shuffles(plans[0]))
    deduplicated_df = warehouse.read(STAGING_EVENTS)
    assert_same_rows(
        deduplicated_df.select("staging_events_id", "copies"), EXPECTED_DEDUPLICATED
    )


def test_deduplication_keeps_first_occurrences_in_skewed_hour(spark):
    deduplicated_df = staging.deduplicate_events(
        make_events_df(spark, EVENTS), shards=4, crowd=3
    )
    assert_same_rows(
        deduplicated_df.select("staging_events_id", "copies"), EXPECTED_DEDUPLICATED
    )
