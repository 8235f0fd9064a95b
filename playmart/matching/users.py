"""Attribute anonymous events to their most likely users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnull, some, try_subtract

from playmart.operators.joins import skew_join
from playmart.operators.sequences import with_nearest


def with_likely_users(events: DataFrame) -> DataFrame:
    """Add ``likely_userid`` and ``gap_ms`` to the anonymous rows in ``events``.

    Both come from the nearest signed-in event in the same session, with no time limit. Ties are
    broken by earliest timestamp, then lowest user id. The gap is negative for an earlier event.
    """
    session_timestamps = events.groupBy("sessionid", "ts").agg(
        F.min("userid").alias("userid"), some(isnull("userid")).alias("anonymous")
    )
    attributions = (
        with_nearest(session_timestamps, ["sessionid"], "userid")
        .filter("anonymous")
        .select(
            "sessionid",
            "ts",
            col("nearest.userid").alias("likely_userid"),
            try_subtract("nearest.ts", "ts").alias("gap_ms"),
        )
    )
    anonymous = events.filter("userid IS NULL").join(
        attributions, ["sessionid", "ts"], "left"
    )
    return anonymous.unionByName(
        events.filter("userid IS NOT NULL"), allowMissingColumns=True
    )


def attribute_anonymous(events: DataFrame) -> DataFrame:
    """Return each anonymous event with its likely user and its session's distinct user count."""
    user_counts = events.groupBy("sessionid").agg(
        count_distinct("userid").alias("session_users")
    )
    anonymous = with_likely_users(events).filter("userid IS NULL")
    return skew_join(anonymous, user_counts, ["sessionid"]).select(
        "staging_events_id",
        "sessionid",
        "ts",
        "page",
        "session_users",
        "likely_userid",
        "gap_ms",
    )
