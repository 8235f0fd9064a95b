"""Test reports on small datasets with hand-computed expected results."""

from __future__ import annotations

from decimal import Decimal

from playmart.plans.builds import build_tables
from playmart.plans.star import StarSchema
from playmart.reports import analyst_sql, audience, subscriptions
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import SONGPLAYS, SONGS, TIME
from tests.samples import make_event, make_events_df, song, make_songs_df
from tests.support import assert_same_rows


def make_star_with_ambiguous_play(spark) -> StarSchema:
    """Build a star schema with one play matching two songs (100s, 200s) and one matching a 210s song."""
    catalogue = [
        song(duration=Decimal(100)),
        song(song_id="S2", artist_id="A2"),
        song(song_id="S3", artist_id="A3", title="Red", duration=Decimal(210)),
    ]
    events = [
        make_event(level="paid", ts=0),
        make_event(level="paid", ts=5_000, song="Red"),
    ]
    return StarSchema(make_events_df(spark, events), make_songs_df(spark, catalogue))


def test_royalty_shares_split_ambiguous_play_across_matches(spark):
    shares_df = subscriptions.royalty_shares(make_star_with_ambiguous_play(spark).facts)
    assert_same_rows(
        shares_df.select("artist_id", "paid_plays", "pro_rata_share"),
        [("A1", 0.5, 0.25), ("A2", 0.5, 0.25), ("A3", 1.0, 0.5)],
    )


def test_monthly_hours_do_not_double_count_ambiguous_play(spark):
    tables = (SONGPLAYS, SONGS, TIME)
    warehouse = Warehouse.temporary(spark, *tables, in_catalog=True)
    build_tables(warehouse, make_star_with_ambiguous_play(spark), tables)
    assert_same_rows(
        analyst_sql.monthly_hours(warehouse), [(1970, 1, "paid", 2, 3, 0.1)]
    )


def test_account_sharing_is_flagged_only_for_overlapping_playback(spark):
    # Play start times in seconds, keyed by (user, session). Every song lasts 200 seconds.
    start_times = {
        (1, 1): [3_590, 3_790],
        (1, 2): [3_610],
        (2, 1): [0, 200],
        (2, 2): [210, 410],
        (3, 1): [0, 900],
        (3, 2): [300, 500],
    }
    events = [
        make_event(userid=user, sessionid=session, ts=second * 1_000)
        for (user, session), seconds in start_times.items()
        for second in seconds
    ]
    assert audience.simultaneous_use(make_events_df(spark, events)).collect() == [
        (1, 3, 1, 2)
    ]
