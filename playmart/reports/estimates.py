"""Approximate reports that use bounded-size sketches at a small cost in accuracy."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    regexp_replace,
)

from playmart.functions.times import utc_date, week_start
from playmart.operators.similar_sets import find_similar_sets
from playmart.plans.plays import SESSION_KEY, select_plays
from playmart.plans.star import SONG_MATCH_KEY, filter_play_events

_QUANTILE_ACCURACY = 2_000
# Merge sketches in two stages so that no single task merges the sketches of every scan task.
_SKETCH_SLICES = 128
# Encode artist and title as one string; the length prefix makes the encoding reversible.
_SONG_KEY = "concat(length(artist), ':', artist, song)"


def listeners_by_period(artist_days: DataFrame) -> DataFrame:
    """Roll up daily artist summaries into monthly ('2024-11') and all-time ('all') metrics."""
    month = regexp_replace(col("play_date").cast("string"), "-[0-9]+$", "")
    return (
        artist_days.withColumn("period", explode(array(month, lit("all"))))
        .groupBy("artist", "period")
        .agg(
            F.sum("plays").alias("plays"),
            hll_sketch_estimate(hll_union_agg("listener_sketch")).alias(
                "listeners_estimate"
            ),
        )
    )


def session_length_quantiles(events: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the maximum session duration by start week."""
    sessions = (
        events.filter("userid IS NOT NULL")
        .groupBy(*SESSION_KEY)
        .agg(F.min("ts").alias("first_ts"), (F.max("ts") - F.min("ts")).alias("span"))
    )
    quantiles = percentile_approx("span", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return sessions.groupBy(week_start(utc_date("first_ts")).alias("week_start")).agg(
        count("*").alias("sessions"),
        quantiles[0].alias("p50_ms"),
        quantiles[1].alias("p90_ms"),
        quantiles[2].alias("p99_ms"),
        F.max("span").alias("max_ms"),
    )


def hot_songs(
    events: DataFrame, share: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Find heavy hitters: songs that account for at least ``share`` of all play events.

    Each task emits one frequent-items sketch instead of a count per song. Counts are accurate to
    within ``error`` times the total, so songs up to ``2 * error`` below ``share`` may also appear.
    """
    # A sketch that tracks m items has an error of at most 3.5 / m of the total count.
    max_items = math.ceil(3.5 / error)
    partial_sketches = (
        filter_play_events(events)
        .filter("artist IS NOT NULL AND song IS NOT NULL")
        .selectExpr(
            f"{_SONG_KEY} AS item", f"spark_partition_id() % {_SKETCH_SLICES} AS slice"
        )
        .groupBy("slice")
        .agg(
            expr(f"approx_top_k_accumulate(item, {max_items}) AS sketch"),
            count("*").alias("size"),
        )
    )
    merge_expr = f"approx_top_k_combine(sketch, {max_items})"
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_estimate({merge_expr}, {max_items}) AS top"),
            F.sum("size").alias("total_rows"),
        )
        .selectExpr("inline(top)", "total_rows")
        .filter(col("count") >= (share - error) * col("total_rows"))
        .withColumn("artist_length", expr("int(substring_index(item, ':', 1))"))
        .withColumn("names", expr("substr(item, instr(item, ':') + 1)"))
        .selectExpr(
            "left(names, artist_length) AS artist",
            "substr(names, artist_length + 1) AS song",
            "count AS rows_estimate",
            "total_rows",
        )
    )


def similar_listeners(
    events: DataFrame, threshold: float = 0.5, min_songs: int = 10
) -> DataFrame:
    """Find user pairs by Jaccard similarity of their played songs. Recall is about 99% or higher."""
    user_songs = select_plays(events).select("userid", *SONG_MATCH_KEY).distinct()
    set_members = user_songs.selectExpr("userid AS owner", f"{_SONG_KEY} AS element")
    pairs = find_similar_sets(set_members, threshold, min_songs)
    return pairs.toDF("userid_a", "userid_b", "shared_songs", "jaccard")
