"""Tests for the shuffles and memory usage of the fact table build."""

from __future__ import annotations

import pytest

from playmart.operators import sizing
from playmart.plans.builds import build_table, describe_user_shards
from playmart.plans.star import StarSchema
from playmart.warehouse import rules
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import SONGPLAYS
from tests.samples import make_event, make_events_df, song, make_songs_df
from tests.support import (
    assert_same_rows,
    assert_valid_ids,
    get_final_plan,
    sharded_writes,
)


@pytest.fixture
def star(spark) -> StarSchema:
    """Build a star schema from 200 plays of one song, each logged twice."""
    plays = [make_event(userid=i % 20, sessionid=i) for i in range(200)]
    return StarSchema(make_events_df(spark, plays * 2), make_songs_df(spark, [song()]))


@pytest.mark.parametrize(("shards", "spread_again"), [(4, False), (64, True)])
def test_write_reuses_deduplication_shuffle_when_shard_count_is_low(
    spark, tmp_path, star, shards, spread_again
):
    warehouse = Warehouse(spark, str(tmp_path), shards)
    warehouse.create(SONGPLAYS)
    with sharded_writes() as plans:
        for _ in range(2):
            build_table(warehouse, star, SONGPLAYS)
    assert ["REBALANCE" in plan for plan in plans] == [spread_again] * 2
    assert_valid_ids(warehouse.read(SONGPLAYS), "songplay_id")
    user_shards_df = describe_user_shards(warehouse.read(SONGPLAYS))
    assert (
        user_shards_df.select("shards_holding", "in_order", "facts").collect()
        == [(1, True, 20)] * 20
    )


def test_finds_rejected_facts_without_joining_valid_pairs(spark, large_tables):
    user_overrides = [{}, {"userid": None}, {"level": None}, {"location": "x" * 101}]
    plays = [
        make_event(song=title, **user)
        for title in ("Blue", "Red", "None")
        for user in user_overrides
    ]
    songs = [
        song(),
        song(title="Red", song_id="S2"),
        song(title="Red", artist_id="A" * 101),
    ]
    star = StarSchema(make_events_df(spark, plays * 2), make_songs_df(spark, songs * 2))
    expected = rules.refused(SONGPLAYS, star.candidates(SONGPLAYS)).collect()
    rejected_df = star.refused(SONGPLAYS)
    assert "getbit" in get_final_plan(rejected_df) and len(expected) == 10
    assert_same_rows(rejected_df, expected)


def test_hot_song_avoids_sort_and_task_count_scales_with_input_size(
    star, large_tables, monkeypatch
):
    assert "Sort" not in get_final_plan(star.candidates(SONGPLAYS))
    monkeypatch.setattr(
        sizing, "HELD_BYTES", sizing.estimate_size_bytes(star.events) // 50
    )
    partition_ids = (
        star.candidates(SONGPLAYS).selectExpr("spark_partition_id()").collect()
    )
    assert len(partition_ids) == 200 and len(set(partition_ids)) > 40


def test_skewed_user_is_split_across_tasks_of_bounded_size(
    spark, warehouse, monkeypatch
):
    plays = [
        make_event(userid=i if i % 4 == 0 else 1, sessionid=i) for i in range(4000)
    ]
    star = StarSchema(make_events_df(spark, plays), make_songs_df(spark, [song()]))
    monkeypatch.setattr(
        sizing, "HELD_BYTES", sizing.estimate_size_bytes(star.events) // 12
    )
    warehouse.create(SONGPLAYS)
    build_table(warehouse, star, SONGPLAYS)
    rows_per_file_df = (
        warehouse.read(SONGPLAYS)
        .select("_metadata.file_name")
        .groupBy("file_name")
        .count()
    )
    row_counts = [count for _, count in rows_per_file_df.collect()]
    assert sum(row_counts) == 4000 and max(
        row_counts
    ) < 1.5 * 4000 / sizing.estimate_task_count(star.events)
    user_shards_df = describe_user_shards(warehouse.read(SONGPLAYS))
    assert user_shards_df.select("shards_holding", "in_order").distinct().collect() == [
        (1, True)
    ]
