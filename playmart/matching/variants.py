"""Group recording names from the catalogue and the log into variants.

A *mention* is a catalogue record or a spelling in the log. A *variant* groups mentions with similar
durations and the same name, ignoring case, accents, punctuation, featured artists and reissue
notes. Qualifiers such as "(Live)" or "(Edit)" identify different recordings and are preserved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lag,
    lit,
    md5,
    nullif,
    regexp_replace,
    rint,
    some,
    struct,
    to_json,
    when,
)

from playmart import scratch
from playmart.functions.aggregates import last_by
from playmart.functions.numbers import parse_length_seconds
from playmart.functions.text import bare_words
from playmart.operators.joins import skew_join
from playmart.plans.star import (
    SONG_MATCH_KEY,
    with_log_column_names,
    filter_play_events,
)

DURATION_TOLERANCE_SECONDS = 3

_FEATURED_ARTIST_PATTERN = r"\s[(\[]?(?:feat\.?|ft\.|featuring)\s.*"
_REISSUE_PATTERN = (
    r"\s[(\[][^()\[\]]*\b(?:remaster(?:ed)?|reissue|deluxe)\b[^()\[\]]*[)\]]"
)


def _catalogue_mentions(catalogue: DataFrame) -> DataFrame:
    return (
        with_log_column_names(catalogue)
        .groupBy(*SONG_MATCH_KEY, "song_id")
        .agg(
            avg("duration").cast("double").alias("seconds"),
            count("*").alias("source_rows"),
        )
    )


def _played_mentions(events: DataFrame) -> DataFrame:
    """Return each played ``(artist, song)`` pair with its most frequently reported length."""
    return (
        filter_play_events(events)
        .groupBy(*SONG_MATCH_KEY, "length")
        .count()
        .withColumn("seconds", parse_length_seconds(col("length")))
        .groupBy(*SONG_MATCH_KEY)
        .agg(
            last_by("seconds", "count", where=isnotnull("seconds")).alias("seconds"),
            F.sum("count").alias("source_rows"),
        )
    )


def _normalize_name(col_name: str, *strip_patterns: str) -> Column:
    return bare_words(regexp_replace(col_name, f"(?is){'|'.join(strip_patterns)}", ""))


def _with_variants(mentions: DataFrame) -> DataFrame:
    """Split each name's mentions into variants wherever a duration gap exceeds the tolerance.

    Mentions without a duration are assigned to the variant with the name's most frequent duration.
    Pre-aggregation limits each window to one row per whole second, regardless of mention count.
    """
    second = col("second")
    binned = mentions.withColumn("second", greatest(rint("seconds"), lit(0.0)))
    name_window = Window.partitionBy("lead", "work")
    is_new_variant = (
        second - lag(second, 1, 0.0).over(name_window.orderBy(second))
        > DURATION_TOLERANCE_SECONDS
    )
    default_start = F.max(when(second > 0, struct("weight", "shortest"))).over(
        name_window
    )["shortest"]
    duration_groups = (
        binned.groupBy("lead", "work", "second")
        .agg(F.sum("source_rows").alias("weight"))
        .withColumn("shortest", when(is_new_variant, second))
        .withColumn("shortest", F.max("shortest").over(name_window.orderBy(second)))
        .withColumn(
            "shortest", when(second > 0, col("shortest")).otherwise(default_start)
        )
    )
    variant = md5(to_json(struct("lead", "work", "shortest"))).alias("variant")
    return skew_join(binned, duration_groups, ["lead", "work", "second"]).select(
        *mentions.columns, variant
    )


def build_mentions(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build mentions with duration, ``variant``, and normalised artist/title (``lead``/``work``)."""
    mentions = (
        _catalogue_mentions(catalogue)
        .unionByName(_played_mentions(events), allowMissingColumns=True)
        .filter("trim(artist) != '' AND trim(song) != ''")
        .withColumn("lead", _normalize_name("artist", _FEATURED_ARTIST_PATTERN))
        .withColumn(
            "work", _normalize_name("song", _REISSUE_PATTERN, _FEATURED_ARTIST_PATTERN)
        )
        # Punctuation-only names normalise to an empty string, so fall back to the original.
        .withColumn("lead", coalesce(nullif("lead", lit("")), "artist"))
        .withColumn("work", coalesce(nullif("work", lit("")), "song"))
    )
    return _with_variants(scratch.materialize(mentions))


def summarize_mentions(mentions: DataFrame, *keys: str) -> DataFrame:
    """Aggregate catalogue presence, row counts and typical durations by name and ``keys``."""
    is_listed = isnotnull("song_id")

    def get_typical_duration(condition: Column) -> Column:
        return last_by("seconds", "source_rows", where=condition & (col("seconds") > 0))

    return (
        mentions.groupBy(*keys, "lead", "work")
        .agg(
            some(is_listed).alias("listed"),
            F.sum("source_rows").alias("weight"),
            get_typical_duration(is_listed).alias("listed_seconds"),
            get_typical_duration(~is_listed).alias("played_seconds"),
        )
        .withColumn("seconds", coalesce("listed_seconds", "played_seconds"))
    )
