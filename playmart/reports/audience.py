"""Reports on listeners: activity, growth, retention and habits.

A user's rows are aggregated to one per day or week before being collected or sorted, so group size
is bounded by the date range rather than by the user's play count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    try_add,
    unix_date,
    when,
)

from playmart import scratch
from playmart.functions.aggregates import first_by, total
from playmart.functions.basics import integer_divide
from playmart.functions.times import HOUR_MS, period_number, utc_date, week_start
from playmart.operators.sequences import with_next_timestamp
from playmart.plans.plays import SESSION_KEY, select_plays, plays_with_length

_ACTIVITY_WINDOWS = (1, 7, 28)


def rolling_listeners(events: DataFrame) -> DataFrame:
    """Return exact rolling 1-, 7- and 28-day distinct listener counts and new listeners per date.

    Each active day covers its user only until their next active day, so no user is double-counted
    and the distinct counts reduce to sums.
    """
    max_days = max(_ACTIVITY_WINDOWS)
    user_window = Window.partitionBy("userid").orderBy("day")
    intervals = (
        select_plays(events)
        .select("userid", utc_date("ts").alias("day"))
        .distinct()
        .withColumn(
            "days", least(datediff(lead("day").over(user_window), "day"), lit(max_days))
        )
        .withColumn("is_first", lag("day").over(user_window).isNull())
        .groupBy("day", "days", "is_first")
        .count()
    )
    age = col("age")
    listener_counts = (
        total("count", where=age < days).alias(f"listeners_{days}d")
        for days in _ACTIVITY_WINDOWS
    )
    new_listeners = total("count", where=col("is_first") & (age == 0))
    return (
        intervals.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("day", age).alias("play_date"))
        .agg(*listener_counts, new_listeners.alias("new_listeners"))
        .filter("listeners_1d > 0")
        .withColumn("stickiness", col("listeners_1d") / col(f"listeners_{max_days}d"))
    )


def _get_active_weeks(events: DataFrame) -> DataFrame:
    return (
        select_plays(events)
        .select("userid", week_start(utc_date("ts")).alias("week"))
        .distinct()
    )


def weekly_growth(events: DataFrame) -> DataFrame:
    """Compute week-over-week growth accounting for listeners.

    A listener is new, retained from the previous week, or returned after inactivity. ``lost``
    counts the previous week's listeners with no plays this week. Weeks without plays are omitted.
    """
    previous_week = lag("week").over(Window.partitionBy("userid").orderBy("week"))
    weekly_counts = (
        _get_active_weeks(events)
        .withColumn("days_away", datediff("week", previous_week))
        .groupBy("week", "days_away")
        .count()
        .selectExpr(
            "*", "stack(2, week, true, week + 7, false) AS (week_start, is_own)"
        )
    )
    is_current_week = col("is_own")
    gap_days = col("days_away")
    return (
        weekly_counts.groupBy("week_start")
        .agg(
            total("count", where=is_current_week).alias("listeners"),
            total("count", where=is_current_week & gap_days.isNull()).alias(
                "new_listeners"
            ),
            total("count", where=is_current_week & (gap_days == 7)).alias("retained"),
            total("count", where=is_current_week & (gap_days > 7)).alias("returned"),
            total("count", where=~is_current_week).alias("listeners_before"),
        )
        .filter("listeners > 0")
        .withColumn("lost", col("listeners_before") - col("retained"))
        .drop("listeners_before")
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of listeners grouped by the week of their first play."""
    user_weeks = (
        _get_active_weeks(events)
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("userid")))
        .withColumn(
            "weeks_since",
            integer_divide(datediff("week", "cohort_week"), 7).cast("int"),
        )
    )
    return (
        user_weeks.groupBy("cohort_week", "weeks_since")
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .select("cohort_week", "weeks_since", "cohort_size", "active_users")
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def _longest_streak(days: Column) -> Column:
    """Return the length of the longest consecutive run in an ascending array of unique integers."""

    def make_state(last_day: Column, length: Column, longest: Column) -> Column:
        return struct(
            last_day.alias("until"), length.alias("length"), longest.alias("longest")
        )

    def update_state(acc: Column, day: Column) -> Column:
        length = when(day == acc["until"] + 1, acc["length"] + 1).otherwise(1)
        return make_state(day, length, greatest(acc["longest"], length))

    zero = lit(0).cast("bigint")
    return aggregate(days, make_state(lit(None).cast("int"), zero, zero), update_state)[
        "longest"
    ]


def listening_profiles(facts: DataFrame) -> DataFrame:
    """Summarize each user's play volume, variety, top artist and longest daily streak.

    Grouping sets produce one row for each of a user's sessions, songs, artists and days in a single
    pass, with the other three columns null. Counting non-null values then gives distinct counts.
    """
    group_cols = ["session_id", "song_id", "artist_id", "day"]
    group_stats = (
        facts.withColumn("day", unix_date(col("start_time").cast("date")))
        .groupingSets(
            [["user_id", name] for name in group_cols], "user_id", *group_cols
        )
        .agg(
            count("*").alias("plays"),
            count_if(col("level") == "paid").alias("paid"),
            F.min("start_time").alias("first_play"),
            F.max("start_time").alias("last_play"),
        )
    )
    top_artist = first_by("artist_id", -col("plays"), where=isnotnull("artist_id"))
    return group_stats.groupBy("user_id").agg(
        total("plays", where=isnotnull("day")).alias("plays"),
        count("session_id").alias("sessions"),
        count("song_id").alias("songs"),
        count("artist_id").alias("artists"),
        F.min("first_play").alias("first_play"),
        F.max("last_play").alias("last_play"),
        count("day").alias("active_days"),
        _longest_streak(sort_array(collect_list("day"))).alias("longest_streak"),
        (F.sum("paid") / F.sum("plays")).alias("paid_share"),
        top_artist.alias("top_artist_id"),
    )


def simultaneous_use(events: DataFrame) -> DataFrame:
    """Find possible shared accounts: users who start a song while playing in another session.

    A play ends after the song's duration or at the session's next play, whichever comes first. A
    session's last song may have been abandoned, so only its start counts, and switching players is
    not an overlap. The sweep line over start and end times is partitioned by hour; each hour then
    adds the active plays carried over from earlier hours.
    """
    play_starts = (
        plays_with_length(events)
        .groupBy(*SESSION_KEY, "ts")
        .agg(F.max("length_ms").alias("ms"))
    )
    end_ts = when(isnotnull("next_ts"), least(try_add("ts", "ms"), "next_ts"))
    hour_window = Window.partitionBy("userid", "hour").orderBy("at")
    concurrency_levels = scratch.materialize(
        with_next_timestamp(play_starts, SESSION_KEY)
        .withColumn("end_ts", coalesce(end_ts, try_add("ts", lit(1))))
        .selectExpr("userid", "stack(2, ts, 1, end_ts, -1) AS (at, step)")
        .filter("at IS NOT NULL")
        .groupBy("userid", "at")
        .agg(F.sum("step").alias("change"), count_if(col("step") > 0).alias("starts"))
        .withColumn("hour", period_number("at", HOUR_MS))
        .withColumn("rise", F.sum("change").over(hour_window))
        .groupBy("userid", "hour", "rise")
        .agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    )
    carryover = F.sum("change").over(
        Window.partitionBy("userid").orderBy("hour")
    ) - col("change")
    hourly_deltas = concurrency_levels.groupBy("userid", "hour").agg(
        F.sum("change").alias("change")
    )
    active_sessions = col("carried") + col("rise")
    return (
        concurrency_levels.filter("starts > 0")
        .join(
            hourly_deltas.select("userid", "hour", carryover.alias("carried")),
            ["userid", "hour"],
        )
        .groupBy("userid")
        .agg(
            F.sum("starts").alias("song_starts"),
            total("starts", where=active_sessions > 1).alias("overlapping_starts"),
            F.max(active_sessions).alias("peak_sessions"),
        )
        .filter("overlapping_starts > 0")
    )
