"""Test joining historical plays to late-arriving songs."""

from __future__ import annotations

from playmart.plans import incremental
from playmart.plans.star import StarSchema
from playmart.warehouse.tables import SONGPLAYS
from tests.samples import make_event, make_events_df, song, make_songs_df
from tests.support import get_final_plan, sharded_writes


def make_known_and_delivered_stars(spark) -> tuple[StarSchema, StarSchema]:
    existing = StarSchema(
        make_events_df(spark, [make_event(), make_event(song="Red")]),
        make_songs_df(spark, [song()]),
    )
    new_songs_df = make_songs_df(spark, [song(song_id="S2", title="Red")])
    return existing, StarSchema(make_events_df(spark, []), new_songs_df)


def test_incremental_update_prefilters_historical_plays_to_new_songs(
    spark, large_tables
):
    facts_df = incremental._build_incremental_facts(
        *make_known_and_delivered_stars(spark)
    )
    assert "getbit" in get_final_plan(facts_df)
    assert [fact.song_id for fact in facts_df.collect()] == ["S2"]


def test_backfill_prefilters_plays_to_new_songs(spark, warehouse, large_tables):
    existing, incoming = make_known_and_delivered_stars(spark)
    warehouse.create(SONGPLAYS)
    with sharded_writes() as plans:
        incremental.backfill_facts(
            warehouse, existing.events, existing.catalogue, incoming.catalogue
        )
    assert "getbit" in plans[0] and "SortMergeJoin" not in plans[0]
    assert [fact.song_id for fact in warehouse.read(SONGPLAYS).collect()] == ["S2"]
