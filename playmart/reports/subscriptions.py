"""Subscription reports: plan history, the free-to-paid upgrade funnel and royalty allocation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    size,
    struct,
    when,
)

from playmart import scratch
from playmart.functions.times import (
    HOUR_MS,
    month_start,
    units_since_epoch,
    utc_date,
    week_start,
)
from playmart.operators.joins import skew_join
from playmart.operators.sequences import as_of_join, collapse_into_periods
from playmart.plans.star import filter_play_events


def level_history(events: DataFrame) -> DataFrame:
    """Build each user's plan history (SCD Type 2). Timestamp ties take the maximum ``level``."""
    user_levels = (
        events.filter("userid IS NOT NULL AND level IS NOT NULL")
        .groupBy("userid", "ts")
        .agg(F.max("level").alias("level"))
    )
    return collapse_into_periods(user_levels, ["userid"], "level").selectExpr(
        "userid",
        "int(period) AS version",
        "level",
        "from_ts AS valid_from_ts",
        "to_ts AS valid_to_ts",
        "to_ts IS NULL AS is_current",
    )


def facts_in_plan_periods(facts: DataFrame, events: DataFrame) -> DataFrame:
    """Join each fact to the ``level_history`` period in effect at the time of the play.

    ``(user_id, plan_version)`` is unique in the history, so joins on that key do not fan out.
    Fact timestamps have second precision, so the as-of join uses the end of that second.
    """
    periods = level_history(events).selectExpr(
        "string(userid) AS user_id", "valid_from_ts AS ts", "version", "level"
    )
    # The join scans its input twice, so materialize the facts to avoid recomputing them.
    facts = scratch.materialize(facts)
    facts_with_ts = facts.withColumn(
        "ts", units_since_epoch("MILLISECOND", "start_time") + 999
    )
    return as_of_join(facts_with_ts, periods, ["user_id"]).selectExpr(
        *facts.columns,
        "change.version AS plan_version",
        "change.level AS plan",
        "change.ts AS plan_since_ts",
    )


def _advance_funnel_step(previous_step: DataFrame, visits: DataFrame) -> DataFrame:
    """Advance ``reached_ts`` to each user's first visit at or after it; drop users with none."""
    return (
        skew_join(visits.select("userid", "ts"), previous_step, ["userid"])
        .filter("ts >= reached_ts")
        .groupBy("userid", "entered_ts", "last_paid_ts")
        .agg(F.min("ts").alias("reached_ts"))
    )


def weekly_upgrade_funnel(events: DataFrame) -> DataFrame:
    """Compute the upgrade funnel (offer, confirmation, paid play) by week of first free play.

    Plays make up most of the log, so they are aggregated to one row per user before any shuffle.
    The last paid play is enough to determine whether a user played on the paid plan after
    confirming.
    """
    signed_in_events = events.filter("userid IS NOT NULL")
    free_listeners = scratch.materialize(
        filter_play_events(signed_in_events)
        .groupBy("userid")
        .agg(
            F.min(when(col("level") == "free", col("ts"))).alias("entered_ts"),
            F.max(when(col("level") == "paid", col("ts"))).alias("last_paid_ts"),
        )
        .filter("entered_ts IS NOT NULL")
    ).withColumn("reached_ts", col("entered_ts"))
    offer_viewers = _advance_funnel_step(
        free_listeners, signed_in_events.filter("page = 'Upgrade'")
    )
    confirmed_users = _advance_funnel_step(
        offer_viewers, signed_in_events.filter("page = 'ConfirmUpgrade'")
    )
    funnel_steps = (
        users.withColumn("step", lit(step_number))
        for step_number, users in enumerate(
            (free_listeners, offer_viewers, confirmed_users), start=1
        )
    )
    step = col("step")
    reached_ts = col("reached_ts")
    hours_since_entry = (reached_ts - col("entered_ts")) / HOUR_MS
    return (
        reduce(DataFrame.unionByName, funnel_steps)
        .groupBy(week_start(utc_date("entered_ts")).alias("entry_week"))
        .agg(
            count_if(step == 1).alias("free_listeners"),
            count_if(step == 2).alias("saw_offer"),
            count_if(step == 3).alias("confirmed"),
            count_if((step == 3) & (col("last_paid_ts") >= reached_ts)).alias(
                "played_paid"
            ),
            avg(when(step == 3, hours_since_entry)).alias("mean_hours_to_confirm"),
        )
    )


def royalty_shares(facts: DataFrame) -> DataFrame:
    """Compute each artist's pro rata and user-centric share of monthly subscription fees.

    The pro rata model weights every paid play equally. The user-centric model splits each paying
    listener's fee across their own plays, so a very active account cannot dominate the payout. A
    play that matches multiple songs has one fact per song, and its weight is split equally.
    """
    month = month_start("start_time").alias("month_start")
    user_artist_plays = scratch.materialize(
        facts.filter("level = 'paid'")
        .groupBy("user_id", "session_id", "start_time")
        .agg(collect_set(struct("song_id", "artist_id")).alias("versions"))
        .withColumn("artist_id", explode("versions.artist_id"))
        .groupBy(month, "user_id", "artist_id")
        .agg(F.sum(1 / size("versions")).alias("plays"))
    )
    user_totals = user_artist_plays.groupBy("month_start", "user_id").agg(
        F.sum("plays").alias("own_plays")
    )
    monthly_totals = user_totals.groupBy("month_start").agg(
        F.sum("own_plays").alias("all_plays"), count("*").alias("all_fees")
    )
    artist_totals = (
        skew_join(user_artist_plays, user_totals, ["month_start", "user_id"])
        .groupBy("month_start", "artist_id")
        .agg(
            F.sum("plays").alias("paid_plays"),
            count("*").alias("paying_listeners"),
            F.sum(col("plays") / col("own_plays")).alias("fees"),
        )
    )
    # The monthly totals have one row per month, so they are safe to broadcast.
    return artist_totals.join(broadcast(monthly_totals), "month_start").selectExpr(
        "month_start",
        "artist_id",
        "paid_plays",
        "paying_listeners",
        "paid_plays / all_plays AS pro_rata_share",
        "fees / all_fees AS user_centric_share",
    )
