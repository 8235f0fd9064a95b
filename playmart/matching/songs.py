"""Match plays to catalogue songs by normalised name, edit distance or duration."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    get,
    last,
    least,
    lit,
    some,
    struct,
    when,
)

from playmart import scratch
from playmart.functions.basics import typed_null
from playmart.functions.numbers import parse_length_seconds
from playmart.functions.text import normal_form
from playmart.matching.gaps import (
    played_spellings,
    unlisted_spellings,
    with_listed_flag,
)
from playmart.operators.joins import null_safe_anti_join, skew_join
from playmart.operators.ranking import least_per_group
from playmart.operators.typos import edit_distance_join
from playmart.plans.star import (
    SONG_MATCH_KEY,
    with_log_column_names,
    filter_play_events,
    songplay_candidates,
)
from playmart.warehouse import rules
from playmart.warehouse.tables import SONGPLAYS

_NORMALIZED_KEYS = ["normal_artist", "normal_song"]
_ID_COLUMNS = ["song_id", "artist_id"]
_HAS_ARTIST_AND_SONG = "artist IS NOT NULL AND song IS NOT NULL"

# In whole seconds: a bound above any catalogue duration, and a sentinel for null or invalid lengths.
_DURATION_UPPER_BOUND = 10**9
_MISSING_LENGTH_SENTINEL = -_DURATION_UPPER_BOUND


def _with_normalized_names(spellings: DataFrame) -> DataFrame:
    normalized_cols = {
        key: normal_form(col(name))
        for key, name in zip(_NORMALIZED_KEYS, SONG_MATCH_KEY)
    }
    return spellings.withColumns(normalized_cols).filter(
        "normal_artist != '' AND normal_song != ''"
    )


def _match_by_normalized_name(unlisted: DataFrame, catalogue: DataFrame) -> DataFrame:
    records = (
        with_log_column_names(catalogue)
        .select(*SONG_MATCH_KEY, *_ID_COLUMNS)
        .distinct()
    )
    songs = (
        _with_normalized_names(records)
        .groupBy(*_NORMALIZED_KEYS)
        .agg(
            F.min(struct(*_ID_COLUMNS)).alias("ids"),
            count_distinct("song_id").alias("candidates"),
        )
    )
    matched = skew_join(_with_normalized_names(unlisted), songs, _NORMALIZED_KEYS)
    return matched.select(*SONG_MATCH_KEY, "ids.*", "candidates", "event_rows")


def _match_by_closest_title(unlisted: DataFrame, catalogue: DataFrame) -> DataFrame:
    titles = (
        catalogue.filter("artist_name != '' AND title != ''")
        .groupBy(col("artist_name").alias("artist"), "title")
        .agg(F.min(struct(*_ID_COLUMNS)).alias("ids"))
    )
    candidates = edit_distance_join(
        unlisted.filter("song != ''"), titles, ["artist"], "song", "title"
    )
    best_matches = least_per_group(
        candidates, [*SONG_MATCH_KEY, "event_rows"], ["distance", "title", "ids"]
    )
    return best_matches.select(
        *SONG_MATCH_KEY, "title", "ids.*", "distance", "event_rows"
    )


def match_normalized(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match spellings that differ from the catalogue only in case, whitespace or Unicode form."""
    return _match_by_normalized_name(
        unlisted_spellings(events, catalogue), catalogue
    ).drop("artist_id")


def match_fuzzy(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Suggest the same artist's closest title, within two edits, for each unmatched spelling."""
    return _match_by_closest_title(
        unlisted_spellings(events, catalogue), catalogue
    ).drop("artist_id")


def match_coverage(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count plays with a non-null artist and song by their strictest matching strategy, if any."""
    played = scratch.materialize(with_listed_flag(played_spellings(events), catalogue))
    unlisted = played.filter("NOT listed").drop("listed")
    matches_by_priority = {
        "exact": played.filter("listed"),
        "normal_form": _match_by_normalized_name(unlisted, catalogue),
        "typo": _match_by_closest_title(unlisted, catalogue),
        "none": unlisted,
    }
    ranked_matches = (
        spellings.select(*SONG_MATCH_KEY, "event_rows", lit(rank).alias("rank"))
        for rank, spellings in enumerate(matches_by_priority.values())
    )
    return (
        reduce(DataFrame.union, ranked_matches)
        .groupBy(*SONG_MATCH_KEY, "event_rows")
        .agg(F.min("rank").alias("rank"))
        .groupBy(get(lit(list(matches_by_priority)), "rank").alias("match_kind"))
        .agg(count("*").alias("spellings"), F.sum("event_rows").alias("event_rows"))
        .withColumn(
            "share", col("event_rows") / F.sum("event_rows").over(Window.partitionBy())
        )
    )


def _build_alias_catalogue(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Map each misspelling to one song, preferring a normalised match over a fuzzy match."""
    unlisted = scratch.materialize(unlisted_spellings(events, catalogue))
    ranked_matches = (
        matcher(unlisted, catalogue).select(
            *SONG_MATCH_KEY, lit(rank).alias("rank"), *_ID_COLUMNS
        )
        for rank, matcher in enumerate(
            (_match_by_normalized_name, _match_by_closest_title)
        )
    )
    return least_per_group(
        reduce(DataFrame.union, ranked_matches), SONG_MATCH_KEY, ["rank", *_ID_COLUMNS]
    )


def recovered_facts(
    events: DataFrame, catalogue: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return the additional fact rows that normalised and fuzzy matching would produce."""
    aliases = scratch.materialize(_build_alias_catalogue(events, catalogue))
    candidates = scratch.materialize(
        rules.filter_valid_rows(SONGPLAYS, songplay_candidates(events, aliases))
    )
    return null_safe_anti_join(candidates, facts, SONGPLAYS.data_columns)


def _find_nearest_durations(lookup_keys: DataFrame, records: DataFrame) -> DataFrame:
    """Find the nearest records at or ``below``, and ``above``, each ``(artist, song, second)``.

    Both inputs are first aggregated to one row per whole second. This bounds each window partition
    regardless of its play and record counts, and avoids a many-to-many join of plays and records.
    """
    candidates = records.filter("duration IS NOT NULL").selectExpr(
        *SONG_MATCH_KEY,
        "bigint(duration) AS second",
        "struct(song_id, artist_id, duration) AS offer",
    )
    lookups = lookup_keys.distinct().withColumn("asked", lit(True))
    duration_bins = (
        candidates.unionByName(lookups, allowMissingColumns=True)
        .groupBy(*SONG_MATCH_KEY, "second")
        .agg(F.min("offer").alias("offer"), some("asked").alias("asked"))
    )
    key_window = Window.partitionBy(*SONG_MATCH_KEY)
    asc_window = key_window.orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    desc_window = key_window.orderBy(desc("second")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    nearest = last("offer", ignorenulls=True)
    return (
        duration_bins.withColumns(
            {"below": nearest.over(asc_window), "above": nearest.over(desc_window)}
        )
        .filter("asked")
        .drop("offer", "asked")
    )


def _duration_diff_struct(record: Column) -> Column:
    """Build a struct of duration difference then ids, or null if either duration is missing."""
    duration_diff = F.abs(col("length") - record["duration"])
    ids = (record[name].alias(name) for name in ("song_id", "artist_id"))
    return when(duration_diff.isNotNull(), struct(duration_diff.alias("gap"), *ids))


def match_by_duration(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match each play to the song with the same artist and title that is closest in duration."""
    records = with_log_column_names(catalogue).filter(_HAS_ARTIST_AND_SONG)
    capped_length = least(
        coalesce("length", lit(_MISSING_LENGTH_SENTINEL)), lit(_DURATION_UPPER_BOUND)
    )
    plays = (
        filter_play_events(events)
        .filter(_HAS_ARTIST_AND_SONG)
        .select(
            "staging_events_id",
            *SONG_MATCH_KEY,
            parse_length_seconds(col("length")).alias("length"),
        )
        .withColumn("second", capped_length.cast("bigint"))
    )
    spellings = records.groupBy(*SONG_MATCH_KEY).agg(
        F.min(struct(typed_null("double").alias("gap"), "song_id", "artist_id")).alias(
            "fallback"
        ),
        count_distinct("song_id").alias("candidates"),
    )
    nearest = _find_nearest_durations(plays.select(*SONG_MATCH_KEY, "second"), records)
    best_match = least(
        _duration_diff_struct(col("below")), _duration_diff_struct(col("above"))
    )
    return (
        skew_join(
            plays, nearest.join(spellings, SONG_MATCH_KEY), [*SONG_MATCH_KEY, "second"]
        )
        .withColumn("chosen", coalesce(best_match, "fallback"))
        .select(
            "staging_events_id",
            "chosen.song_id",
            "chosen.artist_id",
            col("chosen.gap").alias("gap_seconds"),
            "candidates",
        )
    )
