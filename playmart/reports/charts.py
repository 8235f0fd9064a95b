"""Reports on the fact table and its dimensions.

A dimension can have multiple rows per key, so each is deduplicated before joining to the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from playmart import scratch
from playmart.functions.aggregates import total
from playmart.functions.basics import integer_divide
from playmart.functions.times import day_of_week, month_start, week_start
from playmart.operators.joins import lookup_join, skew_join
from playmart.operators.ranking import least_per_group, top_per_group
from playmart.operators.sizing import estimate_task_count


def _count_plays_and_listeners(facts: DataFrame, *keys: Column | str) -> DataFrame:
    return facts.groupBy(*keys).agg(
        count("*").alias("plays"), count_distinct("user_id").alias("listeners")
    )


def _min_per_key(dimension: DataFrame, key: str, column: str) -> DataFrame:
    return dimension.groupBy(key).agg(F.min(column).alias(column))


def _join_dimension(
    df: DataFrame, dimension: DataFrame, join_keys: list[str]
) -> DataFrame:
    attributes = [name for name in dimension.columns if name not in join_keys]
    return lookup_join(df, dimension, join_keys, "left").select(
        *df.columns, *attributes
    )


def wide_facts(
    facts: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Denormalize the facts with user, song, artist and time attributes, keeping one row per fact.

    The time dimension is derived from ``start_time`` and covers every fact, so its columns are
    computed inline to avoid a fourth join. Song and artist attributes are first joined per played
    song, so the facts are shuffled once for both dimensions, before those attributes are added.
    """
    songs = songs.withColumnRenamed("year", "release_year")
    artists = artists.withColumnsRenamed(
        {"name": "artist_name", "location": "artist_location"}
    )
    user_key = ["user_id", "level"]
    song_key = ["song_id", "artist_id"]
    artist_key = ["artist_id"]
    users = least_per_group(users, user_key, ["first_name", "last_name", "gender"])
    songs = least_per_group(songs, song_key, ["title", "release_year", "duration"])
    artists = least_per_group(artists, artist_key, ["artist_name", "artist_location"])

    facts = scratch.materialize(facts)
    played_songs = _join_dimension(
        _join_dimension(facts.select(*song_key).distinct(), songs, song_key),
        artists,
        artist_key,
    )
    wide = _join_dimension(facts, scratch.materialize(users), user_key)
    wide = _join_dimension(wide, scratch.materialize(played_songs), song_key)
    return wide.selectExpr(
        "*",
        "smallint(hour(start_time)) AS hour",
        "smallint(weekofyear(start_time)) AS week",
    )


def _get_previous_ranks(weekly_counts: DataFrame, chart: DataFrame) -> DataFrame:
    """Return each charted song's rank in the previous week by counting the songs at or above it."""
    sort_key = struct(-col("plays"), -col("listeners"), "song_id")
    weekly_counts = weekly_counts.withColumn("standing", sort_key)
    previous_keys = chart.selectExpr("week_start - 7 AS week_start", "song_id")
    charted = weekly_counts.join(
        broadcast(previous_keys), ["week_start", "song_id"]
    ).selectExpr("week_start", "standing AS charted")
    return (
        weekly_counts.join(broadcast(charted), "week_start")
        .filter("standing <= charted")
        .select(date_add("week_start", 7).alias("week_start"), "charted.song_id")
        .groupBy("week_start", "song_id")
        .agg(count("*").alias("previous_position"))
    )


def weekly_chart(facts: DataFrame, songs: DataFrame, length: int = 20) -> DataFrame:
    """Return each week's most played songs, with their overall rank in the previous week.

    The full ranking is never computed. Each broadcast has at most ``length`` rows per week.
    """
    week = week_start("start_time").alias("week_start")
    weekly_counts = scratch.materialize(
        _count_plays_and_listeners(facts, week, "song_id")
    )
    order_by = [desc("plays"), desc("listeners"), "song_id"]
    chart = top_per_group(weekly_counts, ["week_start"], order_by, length)
    charted_songs = songs.join(
        broadcast(chart.select("song_id")), "song_id", "left_semi"
    )
    with_titles = chart.join(
        _min_per_key(charted_songs, "song_id", "title"), "song_id", "left"
    )
    previous_ranks = _get_previous_ranks(weekly_counts, chart)
    return with_titles.join(previous_ranks, ["week_start", "song_id"], "left").select(
        "week_start",
        "position",
        "song_id",
        "title",
        "plays",
        "listeners",
        "previous_position",
    )


def top_artists_per_location(
    facts: DataFrame, artists: DataFrame, length: int = 5
) -> DataFrame:
    """Return the most played artists in each listener location, with their share of its plays."""
    with_location = facts.filter("location IS NOT NULL")
    counts = scratch.materialize(
        _count_plays_and_listeners(with_location, "location", "artist_id")
    )
    totals = counts.groupBy("location").agg(F.sum("plays").alias("total"))
    top_artists = top_per_group(
        counts, ["location"], [desc("plays"), "artist_id"], length
    )
    names = _min_per_key(artists, "artist_id", "name")
    return skew_join(
        top_artists.join(totals, "location"), names, ["artist_id"], "left"
    ).selectExpr(
        "location",
        "position",
        "artist_id",
        "name",
        "plays",
        "listeners",
        "plays / total AS share",
    )


def weekday_hour_profile(facts: DataFrame) -> DataFrame:
    """Count plays and listeners by plan, day of the week (0 is Sunday) and hour."""
    day = day_of_week("start_time").alias("day_of_week")
    hour = F.hour("start_time").alias("hour")
    hourly_counts = _count_plays_and_listeners(facts, "level", day, hour)
    plan_total = F.sum("plays").over(Window.partitionBy("level"))
    return hourly_counts.withColumn("share", col("plays") / plan_total)


def month_plan_gender_cube(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Build a cube of plays, distinct listeners and distinct songs by month, plan and gender.

    ``rolled_up`` is a bitmask of the rolled-up attributes: 4 for month, 2 for plan, 1 for gender.
    The facts are pre-aggregated by listener and by song within each cell, and only those rows are
    replicated for the subtotals. The partition count scales with the input size.
    """
    attribute_bits = {"month_start": 4, "level": 2, "gender": 1}
    member_key = ["is_listener", "member"]
    genders = scratch.materialize(_min_per_key(users, "user_id", "gender"))
    cells = (
        lookup_join(facts, genders, ["user_id"], "left")
        .withColumn("month_start", month_start("start_time"))
        .selectExpr(
            *attribute_bits,
            "stack(2, true, user_id, false, song_id) AS (is_listener, member)",
        )
        .groupBy(*attribute_bits, *member_key)
        .count()
    )
    masked_attributes = {
        name: when(col("rolled_up").bitwiseAND(bit) == 0, col(name))
        for name, bit in attribute_bits.items()
    }
    # Unlike grouping sets, explode preserves the partitioning by member, avoiding another shuffle.
    return (
        cells.repartition(estimate_task_count(facts), *member_key)
        .withColumn("rolled_up", explode(lit(list(range(2 ** len(attribute_bits))))))
        .withColumns(masked_attributes)
        .groupBy("rolled_up", *attribute_bits, *member_key)
        .agg(F.sum("count").alias("plays"))
        .groupBy("rolled_up", *attribute_bits)
        .agg(
            total("plays", where=col("is_listener")).alias("plays"),
            count_if("is_listener").alias("listeners"),
            count_if(~col("is_listener")).alias("songs"),
        )
    )


def reach_by_decade(facts: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the number and share of songs played per release decade. Decade 0 means unknown."""
    decade = integer_divide(greatest(F.max("year"), lit(0)), 10) * 10
    song_decades = songs.groupBy("song_id").agg(decade.cast("int").alias("decade"))
    return (
        song_decades.join(facts.groupBy("song_id").count(), "song_id", "left")
        .groupBy("decade")
        .agg(
            count("*").alias("songs"),
            count("count").alias("played_songs"),
            total("count").alias("plays"),
        )
        .withColumn("reach", col("played_songs") / col("songs"))
    )
