"""Find plays that the exact join on artist name and title drops or duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, when

from playmart.operators.joins import skew_join
from playmart.plans.star import (
    SONG_MATCH_KEY,
    with_log_column_names,
    filter_play_events,
)


def played_spellings(events: DataFrame) -> DataFrame:
    """Count play events per non-null ``(artist, song)`` pair as ``event_rows``."""
    valid_plays = filter_play_events(events).filter(
        "artist IS NOT NULL AND song IS NOT NULL"
    )
    return valid_plays.groupBy(*SONG_MATCH_KEY).agg(count("*").alias("event_rows"))


def _catalogue_spellings(catalogue: DataFrame) -> DataFrame:
    return with_log_column_names(catalogue).select(*SONG_MATCH_KEY).distinct()


def with_listed_flag(spellings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add a ``listed`` flag indicating whether the spelling has an exact catalogue match."""
    catalogue_keys = _catalogue_spellings(catalogue).withColumn("listed", lit(True))
    return spellings.join(catalogue_keys, SONG_MATCH_KEY, "left").fillna(
        False, "listed"
    )


def unlisted_spellings(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return played ``(artist, song)`` pairs that have no exact catalogue match."""
    # Avoid an anti join: Spark would push it below the aggregation, causing skew on popular songs.
    return (
        with_listed_flag(played_spellings(events), catalogue)
        .filter("NOT listed")
        .drop("listed")
    )


def lost_plays(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Summarise unmatched plays per ``(artist, song)``, with the reason they yield no fact rows."""
    unmatched = (
        skew_join(
            filter_play_events(events),
            _catalogue_spellings(catalogue),
            SONG_MATCH_KEY,
            "left_anti",
        )
        .groupBy(*SONG_MATCH_KEY)
        .agg(
            count("*").alias("event_rows"),
            count_distinct("userid").alias("listeners"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    artists = catalogue.selectExpr("artist_name AS artist", "true AS listed").distinct()
    reason = (
        when(isnull("artist") | isnull("song"), "null_key")
        .when(col("listed"), "unknown_title")
        .otherwise("unknown_artist")
    )
    return skew_join(unmatched, artists, ["artist"], "left").select(
        *SONG_MATCH_KEY,
        reason.alias("reason"),
        "event_rows",
        "listeners",
        "first_ts",
        "last_ts",
    )


def ambiguous_spellings(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return every ``(song_id, artist_id)`` pair for join keys that map to more than one."""
    versions = (
        with_log_column_names(catalogue)
        .filter("artist IS NOT NULL AND song IS NOT NULL")
        .groupBy(*SONG_MATCH_KEY, "song_id", "artist_id")
        .agg(count("*").alias("catalog_rows"))
    )
    ambiguous_keys = (
        versions.groupBy(*SONG_MATCH_KEY)
        .agg(count("*").alias("versions"))
        .filter("versions > 1")
        .join(played_spellings(events), SONG_MATCH_KEY, "left")
    )
    return skew_join(versions, ambiguous_keys, SONG_MATCH_KEY).selectExpr(
        "artist AS artist_name",
        "song AS title",
        "song_id",
        "artist_id",
        "versions",
        "catalog_rows",
        "zeroifnull(event_rows) AS event_rows",
    )
