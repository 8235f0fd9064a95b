"""Entry points that run each warehouse job on a snapshot folder in its own temporary warehouse."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart import scratch
from playmart.concurrency import run_concurrently
from playmart.operators.ranking import with_global_row_number
from playmart.operators.sizing import estimate_task_count
from playmart.plans import (
    builds,
    erasure,
    incremental,
    refresh,
    staging,
    summaries,
    upserts,
    withdrawal,
)
from playmart.plans.star import StarSchema
from playmart.session import create_small_dataframe
from playmart.sources import records
from playmart.sources.snapshot import Snapshot
from playmart.warehouse.state import Commit, IdempotencyKey
from playmart.warehouse.statistics import (
    get_column_statistics,
    describe_published_statistics,
    refresh_all_statistics,
)
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import (
    ALL_TABLES,
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    TIME,
    USERS,
    Table,
)

_SOURCE_PREFIXES = ("song_data", "log_data")
_MAX_LISTED_FILES = 3


def _copy_staging(snapshot: Snapshot, warehouse: Warehouse, statistics: bool) -> None:
    warehouse.create(*STAGING_TABLES)
    run_concurrently(
        snapshot.spark,
        partial(staging.copy_events, warehouse, snapshot.events, statistics=statistics),
        partial(
            staging.stage,
            warehouse,
            STAGING_SONGS,
            snapshot.catalogue,
            statistics=statistics,
        ),
    )


def build_and_stage(snapshot: Snapshot, *tables: Table) -> Warehouse:
    """Build ``tables`` from the snapshot in a temporary warehouse and stage the delivery there."""
    warehouse = Warehouse.temporary(snapshot.spark, *tables, *STAGING_TABLES)
    delivery = (snapshot.log_lines, snapshot.song_lines, snapshot.log_paths)
    run_concurrently(
        snapshot.spark,
        partial(builds.build_tables, warehouse, StarSchema.of(snapshot), tables),
        partial(staging.load_delivery, warehouse, *delivery, statistics=False),
    )
    return warehouse


def _build_and_read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    warehouse = Warehouse.temporary(spark, table)
    builds.build_table(warehouse, StarSchema.of(Snapshot(spark, folder)), table)
    return warehouse.read(table)


def _read_with_new_flag(
    warehouse: Warehouse, table: Table, commit: Commit
) -> DataFrame:
    """Read the table with an ``is_new`` column that flags the rows written by ``commit``."""
    df = warehouse.read(table, with_load_id=True)
    return df.withColumn("is_new", col("load_id") == commit.load_id).drop("load_id")


def staging_column_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Load both staging tables and return their statistics, one row per column."""
    warehouse = Warehouse.temporary(spark)
    _copy_staging(Snapshot(spark, folder), warehouse, statistics=True)
    event_stats, song_stats = (
        get_column_statistics(warehouse, table) for table in STAGING_TABLES
    )
    return event_stats.unionByName(song_stats)


def publish_warehouse_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Register all seven tables in the catalog and return its stats before and after a load."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.temporary(spark, *STAR_TABLES, in_catalog=True)
    run_concurrently(
        spark,
        partial(_copy_staging, snapshot, warehouse, statistics=False),
        partial(builds.build_tables, warehouse, StarSchema.of(snapshot)),
    )
    refresh_all_statistics(warehouse, ALL_TABLES)
    initial_stats = describe_published_statistics(warehouse, ALL_TABLES).selectExpr(
        "'built' AS stage", "*"
    )
    staging.load_delivery(
        warehouse, snapshot.log_lines, snapshot.song_lines, snapshot.log_paths
    )
    return initial_stats.union(
        describe_published_statistics(warehouse, ALL_TABLES).selectExpr("'loaded'", "*")
    )


def staging_events_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the staged events and return the remaining rows with their ``copies`` count."""
    warehouse = Warehouse.temporary(spark, STAGING_EVENTS)
    staging.copy_events(warehouse, Snapshot(spark, folder).events, statistics=False)
    staging.deduplicate_staged_events(warehouse, statistics=False)
    deduplicated_df = warehouse.read(STAGING_EVENTS)
    return deduplicated_df.select(
        STAGING_EVENTS.identity, *STAGING_EVENTS.data_columns, "copies"
    )


def build_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the fact table: plays joined to the catalogue on artist name and title."""
    return _build_and_read_table(spark, folder, SONGPLAYS)


def build_users(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the users dimension."""
    return _build_and_read_table(spark, folder, USERS)


def build_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the songs dimension."""
    return _build_and_read_table(spark, folder, SONGS)


def build_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the artists dimension, with coordinates in whole degrees."""
    return _build_and_read_table(spark, folder, ARTISTS)


def build_time(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the time dimension, whose ``weekday`` column holds the week number."""
    return _build_and_read_table(spark, folder, TIME)


def time_with_day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time dimension with the actual day of the week in ``weekday``."""
    snapshot = Snapshot(spark, folder)
    return StarSchema(snapshot.events, snapshot.catalogue, true_weekday=True).rows(TIME)


def build_star(spark: SparkSession, folder: str) -> DataFrame:
    """Build all five star schema tables from the staged data and return per-table metrics."""
    warehouse = Warehouse.temporary(spark, *STAR_TABLES)
    builds.build_tables(warehouse, StarSchema.of(Snapshot(spark, folder)))
    return builds.describe_tables(warehouse, STAR_TABLES)


def build_star_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Run the strict star schema build in both stop-on-error and continue-on-error modes."""
    star = StarSchema.of(Snapshot(spark, folder))

    def run_build(on_error: str) -> list[tuple]:
        warehouse = Warehouse.temporary(spark, *STAR_TABLES)
        results = builds.build_strictly(
            warehouse, star, keep_going=on_error == "continue"
        )
        return [(on_error, *result) for result in results]

    stop_results, continue_results = run_concurrently(
        spark, partial(run_build, "stop"), partial(run_build, "continue")
    )
    return create_small_dataframe(
        spark,
        stop_results + continue_results,
        "on_error string, table_name string, status string, bad_rows bigint, stored_rows bigint",
    )


def songplays_second_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the facts to the same table twice and return each row with its run number."""
    star = StarSchema.of(Snapshot(spark, folder))
    warehouse = Warehouse.temporary(spark, SONGPLAYS)
    builds.build_table(warehouse, star, SONGPLAYS)
    second_commit = builds.build_table(warehouse, star, SONGPLAYS)
    return _read_with_new_flag(warehouse, SONGPLAYS, second_commit).selectExpr(
        SONGPLAYS.identity, "if(is_new, 2, 1) AS run_no", *SONGPLAYS.data_columns
    )


def songplays_user_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write the facts in 16 shards by user and report the resulting file layout for each user."""
    return builds.describe_user_shards(_build_and_read_table(spark, folder, SONGPLAYS))


def songplays_dense_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the facts with deterministic, sequential ids from 0, ordered by their data columns."""
    facts_df = StarSchema.of(Snapshot(spark, folder)).facts
    return with_global_row_number(
        facts_df,
        SONGPLAYS.data_columns,
        SONGPLAYS.identity,
        estimate_task_count(facts_df),
    )


def songplays_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivery, merge it into the fact table and label rows as existing or inserted."""
    snapshot = Snapshot(spark, folder)
    warehouse = build_and_stage(snapshot, SONGPLAYS)
    incoming_star = builds.read_staged_star(warehouse)
    catalogue = StarSchema.of(snapshot).including(incoming_star).catalogue
    merge_commit = incremental.merge_facts(warehouse, incoming_star.events, catalogue)
    return _read_with_new_flag(warehouse, SONGPLAYS, merge_commit).selectExpr(
        *SONGPLAYS.columns, "if(is_new, 'inserted', 'existing') AS origin"
    )


def late_song_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill facts for staged plays of late-arriving songs and return the inserted rows."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.temporary(spark, SONGPLAYS)
    builds.build_table(warehouse, StarSchema.of(snapshot), SONGPLAYS)
    new_songs = records.parse_valid_songs(snapshot.song_lines)
    backfill_commit = incremental.backfill_facts(
        warehouse, snapshot.events, snapshot.catalogue, new_songs
    )
    return warehouse.read_load(SONGPLAYS, backfill_commit.load_id)


def star_incremental_update(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the delivery to every star schema table and return inserted and total row counts."""
    snapshot = Snapshot(spark, folder)
    warehouse = build_and_stage(snapshot, *STAR_TABLES)
    incoming_star = builds.read_staged_star(warehouse)
    commits = incremental.extend_star(
        warehouse, StarSchema.of(snapshot), incoming_star, IdempotencyKey("delivery", 1)
    )
    return create_small_dataframe(
        spark,
        (
            (table.name, commit.stored_rows, warehouse.state(table).stored_rows)
            for table, commit in commits.items()
        ),
        "table_name string, inserted_rows bigint, stored_rows bigint",
    )


def withdraw_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build from staged and incoming events, then withdraw every log file with a rejected line."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.temporary(spark, *withdrawal.EVENT_DERIVED_TABLES)
    _copy_staging(snapshot, warehouse, statistics=False)
    staging.load_events(
        warehouse, snapshot.log_lines, snapshot.log_paths, statistics=False
    )
    builds.build_tables(
        warehouse, builds.read_staged_star(warehouse), withdrawal.EVENT_DERIVED_TABLES
    )

    states_before = {
        table: warehouse.state(table)
        for table in (STAGING_EVENTS, *withdrawal.EVENT_DERIVED_TABLES)
    }
    invalid_files = warehouse.rejected(STAGING_EVENTS).select("file_path")
    supported_counts = withdrawal.withdraw_files(warehouse, invalid_files)
    return create_small_dataframe(
        spark,
        (
            (
                table.name,
                state_before.stored_rows,
                warehouse.state(table).stored_rows,
                supported_counts.get(table),
            )
            for table, state_before in states_before.items()
        ),
        "table_name string, rows_before bigint, rows_after bigint, still_supported bigint",
    )


def erase_users(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema and daily summary, then return counts before and after user erasure."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.temporary(spark, *ALL_TABLES)
    run_concurrently(
        spark,
        partial(_copy_staging, snapshot, warehouse, statistics=False),
        partial(builds.build_tables, warehouse, StarSchema.of(snapshot)),
        partial(
            summaries.store_summary,
            warehouse,
            StarSchema.of(snapshot),
            summaries.DAILY_PLAYS,
        ),
    )
    metrics_before = erasure.collect_erasure_metrics(warehouse)
    erasure.erase_users(
        warehouse, snapshot.erasure_requests, (*STAR_TABLES, summaries.DAILY_PLAYS)
    )
    metrics_after = erasure.collect_erasure_metrics(warehouse)
    return create_small_dataframe(
        spark,
        (
            (metric, metrics_before[metric], metrics_after[metric])
            for metric in metrics_before
        ),
        "item string, count_before bigint, count_after bigint",
    )


def users_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build the current users table, upsert the incoming events and return each user's outcome."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.temporary(spark)
    summaries.store_summary(warehouse, StarSchema.of(snapshot), upserts.CURRENT_USERS)
    incoming_events = records.delivered_events(snapshot.log_lines, snapshot.log_paths)
    return upserts.upsert_users(warehouse, incoming_events)


def songs_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build the current songs table, upsert the incoming songs and return each song's outcome."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.temporary(spark, STAGING_SONGS)
    run_concurrently(
        spark,
        partial(
            summaries.store_summary,
            warehouse,
            StarSchema.of(snapshot),
            upserts.CURRENT_SONGS,
        ),
        partial(staging.load_songs, warehouse, snapshot.song_lines, statistics=False),
    )
    return upserts.upsert_songs(warehouse, warehouse.read(STAGING_SONGS))


def daily_plays_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily summary, refresh it with the incoming events and flag the rewritten dates."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.temporary(spark)
    summaries.store_summary(warehouse, StarSchema.of(snapshot), summaries.DAILY_PLAYS)
    incoming_events = records.delivered_events(snapshot.log_lines, snapshot.log_paths)
    refresh_commit = summaries.refresh_daily_plays(
        warehouse, snapshot.events, incoming_events
    )
    summary_df = _read_with_new_flag(warehouse, summaries.DAILY_PLAYS, refresh_commit)
    return summary_df.withColumnRenamed("is_new", "refreshed")
