"""Tests for the denormalized table of facts joined to their dimensions."""

from __future__ import annotations

from playmart.plans.star import StarSchema
from playmart.reports.charts import wide_facts
from playmart.warehouse.tables import ARTISTS, SONGPLAYS, SONGS, USERS
from tests.samples import make_event, make_events_df, song, make_songs_df
from tests.support import assert_same_rows, get_final_plan


def test_single_join_adds_song_and_artist_columns_even_for_rejected_songs(
    spark, large_tables
):
    songs_df = make_songs_df(spark, [song(), song(song_id="S2", year=None)])
    star = StarSchema(make_events_df(spark, [make_event()]), songs_df)
    wide_df = wide_facts(*map(star.rows, (SONGPLAYS, USERS, SONGS, ARTISTS)))
    assert get_final_plan(wide_df).count("LeftOuter") == 2
    song_details_df = wide_df.select("song_id", "title", "artist_name")
    assert_same_rows(song_details_df, [("S1", "Blue", "Ann"), ("S2", None, "Ann")])
