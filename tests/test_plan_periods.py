"""Test assigning facts to their users' subscription plan periods."""

from __future__ import annotations

from playmart.plans.star import StarSchema
from playmart.reports.subscriptions import facts_in_plan_periods
from tests.samples import make_event, make_events_df, song, make_songs_df
from tests.support import assert_same_rows, get_final_plan


def test_facts_are_not_recomputed_for_final_join(spark):
    events_df = make_events_df(
        spark, [make_event(ts=0), make_event(ts=5_000, level="paid")]
    )
    actual_df = facts_in_plan_periods(
        StarSchema(events_df, make_songs_df(spark, [song()])).facts, events_df
    )
    assert "Join [artist" not in get_final_plan(actual_df)
    assert_same_rows(
        actual_df.select("plan_version", "plan"), [(1, "free"), (2, "paid")]
    )
