"""Transformations that derive the five star schema tables from the two staging tables.

Each ``*_candidates`` function returns the distinct rows for its table before validation.
``StarSchema`` returns the rows that pass validation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    dayofmonth,
    expr,
    hour,
    month,
    weekofyear,
    xxhash64,
    year,
)

from playmart.functions.basics import integer_divide
from playmart.functions.times import HOUR_MS, SECOND_MS, day_of_week, from_epoch_seconds
from playmart.operators.joins import lookup_join, bloom_semi_join
from playmart.operators.sizing import estimate_task_count
from playmart.sources.snapshot import Snapshot
from playmart.warehouse import rules
from playmart.warehouse.layout import repartition_by_shard
from playmart.warehouse.tables import ARTISTS, SONGPLAYS, SONGS, TIME, USERS, Table

IS_PLAY = "page = 'NextSong'"
SONG_MATCH_KEY = ["artist", "song"]


def filter_play_events(events: DataFrame) -> DataFrame:
    """Return the events that start a song."""
    return events.filter(IS_PLAY)


def with_log_column_names(catalogue: DataFrame) -> DataFrame:
    """Rename the catalogue's artist name and title columns to match the event log."""
    return catalogue.withColumnsRenamed({"artist_name": "artist", "title": "song"})


def _plays_with_epoch_second(events: DataFrame) -> DataFrame:
    """Return play events with an epoch ``second`` column, truncated toward zero."""
    return filter_play_events(events).withColumn(
        "second", integer_divide("ts", SECOND_MS)
    )


def _join_catalogue(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Join plays to the catalogue, deduplicating it first so duplicate records do not fan out."""
    song_lookup = (
        with_log_column_names(catalogue)
        .select(*SONG_MATCH_KEY, "song_id", "artist_id")
        .distinct()
    )
    return lookup_join(plays, song_lookup, SONG_MATCH_KEY)


def _with_fact_columns(plays: DataFrame) -> DataFrame:
    return plays.withColumns(
        {
            "start_time": from_epoch_seconds("second"),
            "user_id": col("userid").cast("string"),
            "session_id": col("sessionid").cast("string"),
            "user_agent": col("useragent"),
        }
    )


def songplay_candidates(
    events: DataFrame, catalogue: DataFrame, shards: int = 1
) -> DataFrame:
    """Join each play to every catalogue song with exactly the same artist name and title.

    Timestamps and ids stay numeric through the shuffles and are cast last. For deduplication, rows
    are partitioned by session and hour into fixed-size tasks aligned with the fact table's
    ``shards``.
    """
    plays = _plays_with_epoch_second(events).select(
        *SONG_MATCH_KEY,
        "second",
        "userid",
        "level",
        "sessionid",
        "location",
        "useragent",
    )
    matched = _join_catalogue(plays, catalogue).drop(*SONG_MATCH_KEY)
    partition_key = xxhash64(
        "userid", "sessionid", integer_divide("second", HOUR_MS // SECOND_MS)
    )
    shard_key = expr("string(userid)")
    partitioned = repartition_by_shard(
        matched,
        shard_key,
        shards,
        partition_key,
        estimate_task_count(events),
        source=plays,
    )
    return _with_fact_columns(partitioned.distinct()).select(*SONGPLAYS.data_columns)


def selective_songplay_candidates(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute ``songplay_candidates`` when few plays match ``songs``.

    A Bloom filter drops non-matching plays during the scan.
    """
    return songplay_candidates(
        bloom_semi_join(events, with_log_column_names(songs), SONG_MATCH_KEY), songs
    )


def find_rejected_songplays(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the candidates that fail the fact table's validation rules.

    Each rule applies to either the play or the song, so valid plays are not joined to valid songs.
    """
    checks = rules.build_checks(SONGPLAYS, songplay_candidates(events, catalogue))
    song_columns = ("song_id", "artist_id")
    is_invalid_song = reduce(
        or_, (check.broken for check in checks if check.column in song_columns)
    )
    is_invalid_play = reduce(
        or_, (check.broken for check in checks if check.column not in song_columns)
    )
    plays = _with_fact_columns(_plays_with_epoch_second(events))
    return songplay_candidates(plays.filter(is_invalid_play), catalogue).union(
        selective_songplay_candidates(
            plays.filter(~is_invalid_play), catalogue.filter(is_invalid_song)
        )
    )


def facts_with_duplicates(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each valid fact row once per source event, including that event's columns."""
    candidates = _with_fact_columns(
        _join_catalogue(_plays_with_epoch_second(events), catalogue)
    )
    return rules.filter_valid_rows(SONGPLAYS, candidates)


def get_fact_source_events(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the events that produce valid fact rows, once per fact row produced."""
    return facts_with_duplicates(events, catalogue).select(*events.columns)


def user_candidates(events: DataFrame) -> DataFrame:
    """Return the distinct user attributes and subscription levels from signed-in users' plays."""
    return (
        filter_play_events(events)
        .filter("userid IS NOT NULL")
        .select("userid", "firstname", "lastname", "gender", "level")
        .distinct()
        .withColumn("userid", col("userid").cast("string"))
        .toDF(*USERS.columns)
    )


def song_candidates(catalogue: DataFrame) -> DataFrame:
    """Return the distinct song records with a non-null ``song_id``."""
    return catalogue.filter("song_id IS NOT NULL").select(*SONGS.columns).distinct()


def artist_candidates(catalogue: DataFrame) -> DataFrame:
    """Return the distinct artist records with a non-null ``artist_id``.

    Coordinates are compared as strings and only rounded on write, so stored rows can be duplicates.
    """
    attribute_exprs = [
        f"artist_{name} AS {name}" for name in ARTISTS.columns if name != "artist_id"
    ]
    return (
        catalogue.filter("artist_id IS NOT NULL")
        .selectExpr("artist_id", *attribute_exprs)
        .distinct()
    )


def time_candidates(events: DataFrame, true_weekday: bool = False) -> DataFrame:
    """Return the calendar fields for each distinct second in which a song started.

    Existing consumers expect the ISO week number in ``weekday`` as well as in ``week``.
    With ``true_weekday`` it is the day of the week instead (0 = Sunday).
    """
    seconds = _plays_with_epoch_second(events).select("second").distinct()
    date_parts = {
        "hour": hour,
        "day": dayofmonth,
        "week": weekofyear,
        "month": month,
        "year": year,
        "weekday": day_of_week if true_weekday else weekofyear,
    }
    return seconds.select(from_epoch_seconds("second").alias("start_time")).withColumns(
        {
            name: extract("start_time").try_cast("smallint")
            for name, extract in date_parts.items()
        }
    )


@dataclass
class StarSchema:
    """A star schema derived on demand from the two staging tables, without being persisted."""

    events: DataFrame
    catalogue: DataFrame
    true_weekday: bool = False

    @classmethod
    def of(cls, snapshot: Snapshot) -> StarSchema:
        return cls(snapshot.events, snapshot.catalogue)

    def including(self, other: StarSchema) -> StarSchema:
        """Return a star schema over the union of this instance's and ``other``'s staged data."""
        events = self.events.unionByName(other.events, allowMissingColumns=True)
        catalogue = self.catalogue.unionByName(
            other.catalogue, allowMissingColumns=True
        )
        return StarSchema(events, catalogue, self.true_weekday)

    def candidates(self, table: Table, shards: int = 1) -> DataFrame:
        """Return the distinct, unvalidated rows for ``table``. Facts are partitioned by shard."""
        builders = {
            SONGPLAYS: lambda: songplay_candidates(self.events, self.catalogue, shards),
            USERS: lambda: user_candidates(self.events),
            SONGS: lambda: song_candidates(self.catalogue),
            ARTISTS: lambda: artist_candidates(self.catalogue),
            TIME: lambda: time_candidates(self.events, self.true_weekday),
        }
        return builders[table]()

    def rows(self, table: Table) -> DataFrame:
        """Return the rows that a build would write to ``table``, without generated ids."""
        return rules.filter_valid_rows(table, self.candidates(table))

    def refused(self, table: Table) -> DataFrame:
        """Return the candidates that a build would reject."""
        if table == SONGPLAYS:
            return find_rejected_songplays(self.events, self.catalogue)
        return rules.refused(table, self.candidates(table))

    @cached_property
    def facts(self) -> DataFrame:
        return self.rows(SONGPLAYS)
