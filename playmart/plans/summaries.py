"""Optional summary tables: two daily aggregates, plus the current users and songs.

The initial build uses all staged data. Later updates are incremental and idempotent: a delivery
rewrites only the dates for which it contains plays.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, hll_sketch_agg, unix_date

from playmart import scratch
from playmart.concurrency import run_concurrently
from playmart.functions.digests import row_digest
from playmart.functions.times import (
    DAY_MS,
    HOUR_MS,
    period_number,
    utc_date,
    week_start,
)
from playmart.operators.sizing import estimate_task_count
from playmart.plans import upserts
from playmart.plans.plays import SESSION_KEY, select_plays
from playmart.plans.star import SONG_MATCH_KEY, StarSchema
from playmart.plans.upserts import CURRENT_SONGS, CURRENT_USERS
from playmart.warehouse.layout import Segment
from playmart.warehouse.state import Commit
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import SONGS, Field, Table

DAILY_PLAYS = Table(
    "daily_plays",
    (
        Field("play_date", "date", required=True),
        Field("plays", "bigint"),
        Field("listeners", "bigint"),
        Field("sessions", "bigint"),
    ),
    partition_by="play_date",
    time_key="play_date",
)

ARTIST_DAYS = Table(
    "artist_days",
    (
        Field("artist", required=True),
        Field("play_date", "date", required=True),
        Field("plays", "bigint"),
        Field("listener_sketch", "binary"),
        Field("week_start", "date", required=True),
    ),
    partition_by="week_start",
    time_key="play_date",
)

DAILY_SUMMARY_TABLES = (DAILY_PLAYS, ARTIST_DAYS)
SUMMARY_TABLES = (CURRENT_USERS, CURRENT_SONGS, *DAILY_SUMMARY_TABLES)

# 2^13 registers: a sketch of at most 8 KB with a standard error of about 1.2%.
_LISTENER_SKETCH_BITS = 13


def daily_plays(plays: DataFrame) -> DataFrame:
    """Count distinct plays, listeners and sessions per UTC date. ``plays`` may contain duplicates.

    Deduplication partitions by session and hour, using a 128-bit digest of the artist and title.
    """
    hour = period_number("ts", HOUR_MS).alias("hour")
    plays_per_session = (
        plays.select(
            *SESSION_KEY, "ts", hour, row_digest(*SONG_MATCH_KEY).alias("spelling")
        )
        .select(*SESSION_KEY, "ts", "hour", "spelling.*")
        .repartition(estimate_task_count(plays), *SESSION_KEY, "hour")
        .distinct()
        .groupBy(utc_date("ts").alias("play_date"), *SESSION_KEY)
        .count()
    )
    return plays_per_session.groupBy("play_date").agg(
        F.sum("count").alias("plays"),
        count_distinct("userid").alias("listeners"),
        count("*").alias("sessions"),
    )


def aggregate_artist_days(plays: DataFrame) -> DataFrame:
    """Count distinct plays and build a HyperLogLog sketch of listeners per artist and day."""
    return (
        plays.distinct()
        .groupBy("artist", utc_date("ts").alias("play_date"))
        .agg(
            count("*").alias("plays"),
            hll_sketch_agg("userid", _LISTENER_SKETCH_BITS).alias("listener_sketch"),
        )
        .withColumn("week_start", week_start("play_date"))
    )


def store_summary(warehouse: Warehouse, staged: StarSchema, table: Table) -> Commit:
    """Rebuild one of the ``SUMMARY_TABLES`` from all staged data, creating it if needed."""
    builders = {
        CURRENT_USERS: lambda: upserts.latest_states(
            upserts.extract_user_states(staged.events)
        ),
        CURRENT_SONGS: lambda: upserts.deduplicate_songs(staged.rows(SONGS)),
        DAILY_PLAYS: lambda: daily_plays(select_plays(staged.events)),
        ARTIST_DAYS: lambda: aggregate_artist_days(select_plays(staged.events)),
    }
    warehouse.create(table)
    return warehouse.replace(table, builders[table]())


def _collect_play_days(plays: DataFrame) -> list[int]:
    return [
        day for (day,) in plays.select(period_number("ts", DAY_MS)).distinct().collect()
    ]


def _filter_plays_by_days(events: DataFrame, days: list[int]) -> DataFrame:
    start_ts = min(days, default=0) * DAY_MS
    end_ts = (max(days, default=0) + 1) * DAY_MS
    # The range predicate is pushed down to the Parquet scan; ``isin`` then selects the exact days.
    in_range = select_plays(events).filter(col("ts").between(start_ts, end_ts - 1))
    return in_range.filter(period_number("ts", DAY_MS).isin(days))


def _recompute_days(
    warehouse: Warehouse, table: Table, days: list[int], plays: DataFrame
) -> Commit:
    """Overwrite ``days`` in one of the ``DAILY_SUMMARY_TABLES``, given all their ``plays``."""
    is_affected = partial(Segment.spans_any, days=days)
    if table == DAILY_PLAYS:
        return warehouse.replace(table, daily_plays(plays), is_affected)
    unchanged_rows = warehouse.read(table, is_affected).filter(
        ~unix_date("play_date").isin(days)
    )
    return warehouse.replace(
        table, aggregate_artist_days(plays).unionByName(unchanged_rows), is_affected
    )


def _recompute_after_delivery(
    warehouse: Warehouse, table: Table, staged: DataFrame, delivered: DataFrame
) -> Commit:
    new_plays = scratch.materialize(select_plays(delivered))
    days = _collect_play_days(new_plays)
    return _recompute_days(
        warehouse,
        table,
        days,
        _filter_plays_by_days(staged, days).unionByName(new_plays),
    )


def recompute_after_removal(
    warehouse: Warehouse, table: Table, remaining: DataFrame, removed: DataFrame
) -> None:
    """Recompute the dates that have plays in ``removed``, using the ``remaining`` events."""
    if days := _collect_play_days(select_plays(removed)):
        _recompute_days(warehouse, table, days, _filter_plays_by_days(remaining, days))


def refresh_daily_plays(
    warehouse: Warehouse, staged: DataFrame, delivered: DataFrame
) -> Commit:
    """Recompute ``DAILY_PLAYS`` for only the dates that have plays in ``delivered``."""
    return _recompute_after_delivery(warehouse, DAILY_PLAYS, staged, delivered)


def refresh_artist_days(
    warehouse: Warehouse, staged: DataFrame, delivered: DataFrame
) -> Commit:
    """Recompute ``ARTIST_DAYS`` for only the dates that have plays in ``delivered``.

    Other dates in the same weekly partitions are preserved.
    """
    return _recompute_after_delivery(warehouse, ARTIST_DAYS, staged, delivered)


def update_summaries(
    warehouse: Warehouse, existing: StarSchema, delivered: StarSchema
) -> None:
    """Apply a staged delivery to each of the ``SUMMARY_TABLES`` that exists in the warehouse."""
    updates = {
        CURRENT_USERS: partial(upserts.upsert_users, warehouse, delivered.events),
        CURRENT_SONGS: partial(upserts.upsert_songs, warehouse, delivered.catalogue),
        DAILY_PLAYS: partial(
            refresh_daily_plays, warehouse, existing.events, delivered.events
        ),
        ARTIST_DAYS: partial(
            refresh_artist_days, warehouse, existing.events, delivered.events
        ),
    }
    applicable_updates = [
        update for table, update in updates.items() if warehouse.exists(table)
    ]
    with scratch.scope(warehouse.spark):
        run_concurrently(warehouse.spark, *applicable_updates)
