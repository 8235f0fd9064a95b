"""Tests for the month, plan and gender cube, including its shuffles and sorts."""

from __future__ import annotations

from datetime import date

from playmart.operators import sizing
from playmart.plans.star import StarSchema
from playmart.reports.charts import month_plan_gender_cube
from playmart.warehouse.tables import USERS
from tests.samples import make_event, make_events_df, song, make_songs_df
from tests.support import assert_same_rows, get_final_plan, shuffles


def test_subtotal_task_count_scales_with_input_size(spark, large_tables, monkeypatch):
    plays = [
        make_event(userid=i % 2, gender=(None, "F")[i % 2], sessionid=i)
        for i in range(40)
    ]
    star = StarSchema(make_events_df(spark, plays), make_songs_df(spark, [song()]))
    monkeypatch.setattr(
        sizing, "HELD_BYTES", sizing.estimate_size_bytes(star.events) // 50
    )
    cube_df = month_plan_gender_cube(star.facts, star.rows(USERS))

    plan = get_final_plan(cube_df)
    member_shuffles = [shuffle for shuffle in shuffles(plan) if "member" in shuffle]
    assert (
        f", {sizing.estimate_task_count(star.facts)}), REPARTITION_BY_NUM"
        in member_shuffles[0]
    )
    assert (
        not any("rolled_up" in shuffle for shuffle in member_shuffles)
        and "Sort" not in plan
    )

    month = date(2024, 12, 1)
    month_plan_groups = [
        (0, month, "free"),
        (2, month, None),
        (4, None, "free"),
        (6, None, None),
    ]
    gender_totals = [(0, "F", 20, 1, 1), (0, None, 20, 1, 1), (1, None, 40, 2, 1)]
    expected = [
        (mask + bit, *keys, *totals)
        for mask, *keys in month_plan_groups
        for bit, *totals in gender_totals
    ]
    assert_same_rows(cube_df, expected)
