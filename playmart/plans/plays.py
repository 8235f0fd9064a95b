"""Extract signed-in users' plays from the event log, including songs missing from the catalogue."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from playmart.functions.numbers import length_ms
from playmart.operators.sequences import with_next_row
from playmart.plans.star import SONG_MATCH_KEY, filter_play_events

SESSION_KEY = ["userid", "sessionid"]
PLAY_KEY = [*SESSION_KEY, "ts", *SONG_MATCH_KEY]


def _filter_complete_plays(events: DataFrame) -> DataFrame:
    return filter_play_events(events).filter(reduce(and_, map(isnotnull, PLAY_KEY)))


def select_plays(events: DataFrame) -> DataFrame:
    """Return plays without deduplicating, to avoid a shuffle when duplicates do not matter."""
    return _filter_complete_plays(events).select(*PLAY_KEY)


def plays(events: DataFrame) -> DataFrame:
    """Return distinct ``(userid, sessionid, ts, artist, song)`` plays with no null fields."""
    return select_plays(events).distinct()


def plays_with_length(events: DataFrame) -> DataFrame:
    """Return distinct plays with ``length_ms``, the maximum valid length per play, or null."""
    max_length = F.max(length_ms(col("length"))).alias("length_ms")
    return _filter_complete_plays(events).groupBy(*PLAY_KEY).agg(max_length)


def with_next_play(distinct_plays: DataFrame) -> DataFrame:
    """Add ``next_artist`` and ``next_song`` from the session's next play, or nulls if none."""
    return with_next_row(distinct_plays, SESSION_KEY, SONG_MATCH_KEY).selectExpr(
        *PLAY_KEY, "next.artist AS next_artist", "next.song AS next_song"
    )


def get_latest_play_ts(events: DataFrame) -> int:
    """Return the timestamp of the latest play, or 0 if there are no plays."""
    return select_plays(events).agg(F.max("ts")).first()[0] or 0
