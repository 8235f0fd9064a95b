"""Session-level reports. A session is identified by ``(userid, sessionid)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnotnull,
    least,
    struct,
    try_add,
    try_divide,
    when,
)

from playmart import scratch
from playmart.functions.aggregates import first_by, last_by, total
from playmart.functions.digests import row_digest
from playmart.functions.times import HOUR_MS, period_number, utc_date
from playmart.operators.cooccurrence import top_cooccurring_items
from playmart.operators.joins import skew_join
from playmart.operators.ranking import with_global_row_number, top_per_group
from playmart.operators.sequences import with_next_timestamp
from playmart.plans.plays import (
    SESSION_KEY,
    select_plays,
    plays,
    plays_with_length,
    with_next_play,
)
from playmart.plans.star import IS_PLAY, SONG_MATCH_KEY
from playmart.warehouse.tables import STAGING_EVENTS


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Deduplicate events and return each session's duration, counts and entry and exit pages."""
    required_columns = [*SESSION_KEY, "ts", "page", "artist"]
    # The other columns are only needed to deduplicate. Hashing them cuts the shuffle to a third.
    other_columns_digest = row_digest(
        *(name for name in STAGING_EVENTS.data_columns if name not in required_columns)
    )
    page_stats = (
        events.filter("userid IS NOT NULL")
        .withColumn("others", other_columns_digest)
        .select(*required_columns, "others.*")
        .distinct()
        .groupBy(*SESSION_KEY, "page")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("events"),
            count_distinct("artist").alias("artists"),
        )
    )
    is_play = expr(IS_PLAY)
    has_page = isnotnull("page")
    return page_stats.groupBy(*SESSION_KEY).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        (F.max("last_ts") - F.min("first_ts")).alias("span_ms"),
        F.sum("events").alias("event_count"),
        total("events", where=is_play).alias("play_count"),
        total("artists", where=is_play).alias("artists"),
        first_by("page", "first_ts", where=has_page).alias("entry_page"),
        last_by("page", "last_ts", where=has_page).alias("exit_page"),
    )


def skip_rates(events: DataFrame) -> DataFrame:
    """Compute each song's skip rate: how often the session's next play starts before halfway."""
    timed_plays = with_next_timestamp(plays_with_length(events), SESSION_KEY)
    return (
        timed_plays.withColumn(
            "skipped", col("next_ts") - col("ts") < col("length_ms") / 2
        )
        .groupBy(*SONG_MATCH_KEY)
        .agg(
            count("*").alias("plays"),
            count("skipped").alias("judged"),
            count_if("skipped").alias("skips"),
        )
        .withColumn("skip_rate", try_divide("skips", "judged"))
    )


def top_next_songs(events: DataFrame, length: int = 3) -> DataFrame:
    """Return the songs most often played directly after each song, excluding the song itself."""
    next_song_key = ["next_artist", "next_song"]
    transition_counts = (
        with_next_play(plays(events))
        .filter("artist != next_artist OR song != next_song")
        .groupBy(*SONG_MATCH_KEY, *next_song_key)
        .agg(count("*").alias("transitions"))
    )
    totals = transition_counts.groupBy(*SONG_MATCH_KEY).agg(
        F.sum("transitions").alias("total")
    )
    top_transitions = top_per_group(
        transition_counts, SONG_MATCH_KEY, [desc("transitions"), *next_song_key], length
    )
    return top_transitions.join(totals, SONG_MATCH_KEY).selectExpr(
        *SONG_MATCH_KEY,
        "position",
        *next_song_key,
        "transitions",
        "transitions / total AS share",
    )


def companion_artists(
    events: DataFrame, length: int = 10, min_sessions: int = 2
) -> DataFrame:
    """Return each artist's top co-occurring artists, ranked by number of shared sessions.

    Artists in fewer than ``min_sessions`` sessions are filtered out first. The rest are paired
    using numeric IDs assigned in name order.
    """
    session_artists = scratch.materialize(
        select_plays(events).select(*SESSION_KEY, "artist").distinct()
    )
    frequent_artists = (
        session_artists.groupBy("artist").count().filter(col("count") >= min_sessions)
    )
    indexed_artists = with_global_row_number(frequent_artists, ["artist"], "item")
    basket_items = skew_join(session_artists, indexed_artists, ["artist"]).select(
        struct(*SESSION_KEY), "item"
    )
    top_pairs = top_cooccurring_items(
        scratch.materialize(basket_items.toDF("basket", "item")), length, min_sessions
    )
    for side in ("first", "second"):
        top_pairs = skew_join(
            top_pairs,
            indexed_artists.toDF(side, f"{side}_artist", f"{side}_sessions"),
            [side],
        )
    return top_pairs.selectExpr(
        "first_artist AS artist",
        "position",
        "second_artist AS other_artist",
        "shared AS shared_sessions",
        "shared / sqrt(double(first_sessions) * second_sessions) AS cosine",
    )


def daily_peak_plays(events: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent plays and the time it was first reached.

    A play ends after the song's length or when the session's next play starts, whichever is first.
    Starts (+1) and ends (-1) are summed per millisecond, and a running sum is computed for each
    hour in parallel. Each hour's peak is then offset by the plays still active from earlier hours.
    """
    timed_plays = with_next_timestamp(
        plays_with_length(events).filter("length_ms IS NOT NULL"), SESSION_KEY
    )
    concurrency_deltas = (
        timed_plays.withColumn("end_ts", least(try_add("ts", "length_ms"), "next_ts"))
        .selectExpr("stack(2, ts, 1, end_ts, -1) AS (at, step)")
        .filter("at IS NOT NULL")
        .groupBy("at")
        .agg(F.sum("step").alias("change"), (F.max("step") > 0).alias("has_start"))
        .withColumn("hour", period_number("at", HOUR_MS))
        .withColumn(
            "rise", F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
        )
    )
    has_start = col("has_start")
    hourly_peaks = concurrency_deltas.groupBy("hour").agg(
        F.sum("change").alias("change"),
        F.max(when(has_start, col("rise"))).alias("peak_rise"),
        first_by("at", -col("rise"), where=has_start).alias("peak_at"),
    )
    active_at_hour_start = F.sum("change").over(Window.orderBy("hour")) - col("change")
    return (
        hourly_peaks.withColumn("peak", active_at_hour_start + col("peak_rise"))
        .filter("peak IS NOT NULL")
        .groupBy(utc_date("peak_at").alias("play_date"))
        .agg(
            F.max("peak").alias("peak_plays"),
            first_by("peak_at", -col("peak")).alias("peak_ts"),
        )
    )
