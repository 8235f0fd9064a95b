"""Tables with one current row per key (SCD Type 1), and the jobs that upsert deliveries into them.

Each job makes a single commit and is idempotent: reapplying a delivery changes no stored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from playmart import scratch
from playmart.operators.ranking import greatest_per_group
from playmart.plans.star import filter_play_events
from playmart.warehouse import rules
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import SONGS, Field, Table

CURRENT_USERS = Table(
    "current_users",
    (
        Field("user_id", required=True),
        Field("first_name"),
        Field("last_name"),
        Field("gender"),
        Field("level"),
        Field("state_ts", "bigint", required=True),
    ),
)

CURRENT_SONGS = Table("current_songs", SONGS.fields)

# The event columns that map, in order, to the columns of ``CURRENT_USERS``.
USER_STATE_COLUMNS = ["userid", "firstname", "lastname", "gender", "level", "ts"]

# Ordering columns for deduplication: the greatest row is kept for each user or song.
_USER_PRECEDENCE = ["state_ts", "level", "first_name", "last_name", "gender"]
_SONG_PRECEDENCE = ["year", "duration", "title", "artist_id"]
_ARRIVAL_ORDER = ["delivered_at", "file_path", "line_no"]


def _upsert(
    warehouse: Warehouse,
    table: Table,
    incoming: DataFrame,
    update_condition: Column,
    skip_action: str,
) -> DataFrame:
    """Upsert one incoming row per key into a table keyed by its first column.

    ``update_condition`` is a predicate on the ``old`` and ``new`` structs. Matched rows that fail it
    stay unchanged and are labelled ``skip_action``. Returns the table with each row's ``action``.
    """
    key, *value_columns = table.columns
    action = (
        when(isnull("new"), "untouched")
        .when(isnull("old"), "inserted")
        .when(update_condition, "updated")
        .otherwise(skip_action)
    )
    merged_values = when(
        col("action").isin("inserted", "updated"), col("new")
    ).otherwise(col("old"))
    source = scratch.materialize(incoming).select(
        key, struct(*value_columns).alias("new")
    )
    merged = (
        warehouse.read(table)
        .select(key, struct(*value_columns).alias("old"))
        .join(source, key, "full")
        .withColumn("action", action)
        .withColumn("kept", merged_values)
        .select(key, "kept.*", "action")
    )
    warehouse.replace(table, merged)
    return merged


def extract_user_states(events: DataFrame) -> DataFrame:
    """Extract the user attributes and subscription level from each play by a signed-in user."""
    return (
        filter_play_events(events)
        .filter("userid IS NOT NULL")
        .withColumn("userid", col("userid").cast("string"))
        .select(*USER_STATE_COLUMNS)
        .toDF(*CURRENT_USERS.columns)
    )


def latest_states(states: DataFrame) -> DataFrame:
    """Return each user's latest state. Ties are broken by column values, not by input order."""
    # Collapse repeated states with a hash aggregate first, leaving far fewer rows to sort.
    group_columns = [name for name in CURRENT_USERS.columns if name != "state_ts"]
    last_seen = states.groupBy(*group_columns).agg(F.max("state_ts").alias("state_ts"))
    latest = greatest_per_group(last_seen, ["user_id"], _USER_PRECEDENCE)
    return latest.select(*CURRENT_USERS.columns)


def upsert_users(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Upsert current users from new events, skipping states that are not newer as 'stale'."""
    incoming = latest_states(extract_user_states(events))
    is_newer = col("new.state_ts") > col("old.state_ts")
    return _upsert(warehouse, CURRENT_USERS, incoming, is_newer, "stale")


def deduplicate_songs(songs: DataFrame) -> DataFrame:
    """Keep one row per ``song_id``, preferring the latest year, then the longest duration."""
    return greatest_per_group(songs, ["song_id"], _SONG_PRECEDENCE)


def upsert_songs(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Upsert the last valid record delivered for each song, labelling unchanged ones 'confirmed'."""
    valid_records = rules.filter_valid_rows(CURRENT_SONGS, records)
    incoming = greatest_per_group(
        valid_records, ["song_id"], _ARRIVAL_ORDER + _SONG_PRECEDENCE
    )
    return _upsert(
        warehouse, CURRENT_SONGS, incoming, col("new") != col("old"), "confirmed"
    )
