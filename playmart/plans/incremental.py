"""Jobs that incrementally merge a new delivery into the stored star schema.

Each table is updated in a single commit, and reapplying the same delivery is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from playmart import scratch
from playmart.concurrency import run_concurrently
from playmart.operators.joins import (
    anti_join_by_digest,
    null_safe_anti_join,
    bloom_semi_join,
    skew_join,
)
from playmart.plans.staging import load_delivery
from playmart.plans.star import (
    SONG_MATCH_KEY,
    StarSchema,
    with_log_column_names,
    selective_songplay_candidates,
    songplay_candidates,
)
from playmart.plans.summaries import update_summaries
from playmart.warehouse.layout import epoch_day_column
from playmart.warehouse.state import Commit, IdempotencyKey
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    USERS,
    Table,
)

# The catalogue columns that fact rows depend on.
_SONG_VERSION_KEY = ["artist_name", "title", "song_id", "artist_id"]


def _filter_new_rows(
    warehouse: Warehouse, table: Table, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    df = scratch.materialize(df)
    rows_per_day = dict(df.groupBy(epoch_day_column(table)).count().collect())
    days = [day for day in rows_per_day if day is not None]
    existing_df = (
        warehouse.read_days(table, days) if table.time_key else warehouse.read(table)
    )
    return anti_join_by_digest(df, sum(rows_per_day.values()), existing_df, key_columns)


def append_new_rows(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    key_columns: Sequence[str] | None = None,
    mark: IdempotencyKey | None = None,
) -> Commit:
    """Append rows not yet in the table, matching on ``key_columns`` (default: all data columns).

    ``df`` must already be deduplicated. Only the days it covers are read from the table, and
    existing rows are never shuffled.
    """
    key_columns = key_columns or table.data_columns
    state = warehouse.state(table)
    if not state.stored_rows or state.commit_covering(mark):
        return warehouse.append(table, df, mark=mark)
    with scratch.scope(warehouse.spark):
        return warehouse.append(
            table, _filter_new_rows(warehouse, table, df, key_columns), mark=mark
        )


def merge_facts(
    warehouse: Warehouse,
    events: DataFrame,
    catalogue: DataFrame,
    mark: IdempotencyKey | None = None,
) -> Commit:
    """Insert the missing fact rows for ``events``, regardless of how late they arrive."""
    return append_new_rows(
        warehouse, SONGPLAYS, songplay_candidates(events, catalogue), mark=mark
    )


def backfill_facts(
    warehouse: Warehouse,
    events: DataFrame,
    existing_songs: DataFrame,
    new_songs: DataFrame,
) -> Commit:
    """Backfill facts for past ``events`` whose song is in ``new_songs`` but not ``existing_songs``.

    The catalogues are anti-joined first, so events are joined only to the few new match keys.
    """
    existing_keys = (
        with_log_column_names(existing_songs).select(*SONG_MATCH_KEY).distinct()
    )
    added_songs = scratch.materialize(
        skew_join(
            with_log_column_names(new_songs), existing_keys, SONG_MATCH_KEY, "left_anti"
        )
    )
    return merge_facts(
        warehouse, bloom_semi_join(events, added_songs, SONG_MATCH_KEY), added_songs
    )


def _build_incremental_facts(
    existing_star: StarSchema, incoming_star: StarSchema
) -> DataFrame:
    """Build facts by joining new events to all songs and existing events to new song versions."""
    existing_versions, incoming_versions = (
        star.catalogue.select(*_SONG_VERSION_KEY).distinct()
        for star in (existing_star, incoming_star)
    )
    new_versions = scratch.materialize(
        null_safe_anti_join(incoming_versions, existing_versions, _SONG_VERSION_KEY)
    )
    new_event_facts = songplay_candidates(
        incoming_star.events, existing_versions.union(new_versions)
    )
    return new_event_facts.union(
        selective_songplay_candidates(existing_star.events, new_versions)
    ).distinct()


def extend_star(
    warehouse: Warehouse,
    existing_star: StarSchema,
    incoming_star: StarSchema,
    mark: IdempotencyKey,
) -> dict[Table, Commit]:
    """Extend the tables of ``existing_star`` to match a rebuild that includes ``incoming_star``."""

    def extend_table(table: Table) -> Commit:
        if table in (USERS, SONGS, TIME):
            return append_new_rows(
                warehouse, table, incoming_star.candidates(table), mark=mark
            )
        if table == SONGPLAYS:
            return append_new_rows(
                warehouse,
                table,
                _build_incremental_facts(existing_star, incoming_star),
                mark=mark,
            )
        # Artists are deduplicated on unrounded coordinates, which are only available in staging.
        new_artists = null_safe_anti_join(
            incoming_star.candidates(table),
            existing_star.candidates(table),
            ARTISTS.columns,
        )
        return warehouse.append(table, new_artists, mark=mark)

    with scratch.scope(warehouse.spark):
        commits = run_concurrently(
            warehouse.spark, *(partial(extend_table, table) for table in STAR_TABLES)
        )
    return dict(zip(STAR_TABLES, commits))


def apply_delivery(
    warehouse: Warehouse,
    delivery_number: int,
    log_lines: DataFrame,
    song_lines: DataFrame,
    log_paths: Sequence[str],
    true_weekday: bool = False,
) -> dict[Table, Commit]:
    """Stage a delivery and apply it to all five star schema tables and any summaries.

    Deliveries are applied in ``delivery_number`` order. A rerun with the same number, whether after
    an interruption or by mistake, skips the tables that have already committed the delivery.
    """
    mark = IdempotencyKey("delivery", delivery_number)
    staging_commits = load_delivery(
        warehouse, log_lines, song_lines, log_paths, mark=mark
    )

    def read_existing(table: Table) -> DataFrame:
        return warehouse.read(
            table, lambda segment: segment.load_id != staging_commits[table].load_id
        )

    def read_incoming(table: Table) -> DataFrame:
        return warehouse.read_load(table, staging_commits[table].load_id)

    existing_star = StarSchema(
        read_existing(STAGING_EVENTS), read_existing(STAGING_SONGS), true_weekday
    )
    incoming_star = StarSchema(
        read_incoming(STAGING_EVENTS), read_incoming(STAGING_SONGS), true_weekday
    )
    star_commits = extend_star(warehouse, existing_star, incoming_star, mark)
    update_summaries(warehouse, existing_star, incoming_star)
    return staging_commits | star_commits
