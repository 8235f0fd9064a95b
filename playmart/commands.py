"""CLI command handlers. Each takes the warehouse and its config and returns a result DataFrame."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from playmart.concurrency import run_concurrently
from playmart.config import Config, ConfigError
from playmart.plans import builds, erasure, incremental, staging, summaries, withdrawal
from playmart.plans import refresh as full_refresh
from playmart.quality import accounting, deliveries, star_checks
from playmart.report_index import run_report
from playmart.session import clone_session, create_small_dataframe
from playmart.sources import files
from playmart.sources.descriptor import read_descriptor
from playmart.streaming import jobs, spells, traffic
from playmart.streaming.runner import StreamJob, read_event_stream
from playmart.warehouse import maintenance
from playmart.warehouse.statistics import (
    get_column_statistics,
    describe_published_statistics,
    publish_statistics,
    refresh_all_statistics,
    statistics_table,
)
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import ALL_TABLES, STAGING_SONGS, STAGING_TABLES, Table

TABLES = {
    table.name: table
    for table in (
        *ALL_TABLES,
        staging.LOG_FILES,
        deliveries.LOAD_ERRORS,
        *summaries.SUMMARY_TABLES,
        traffic.HOURLY_TRAFFIC,
        traffic.COUNTED_EVENTS,
        jobs.STREAMED_USERS.table,
        spells.LISTENING_SPELLS.table,
        spells.COUNTED_PLAYS,
    )
}
_MERGE_FUNCTIONS = {
    merged_table.table: merged_table.merge
    for merged_table in (jobs.STREAMED_USERS, spells.LISTENING_SPELLS)
}
DELIVERY_CHECKS = ("errors", "files", "schema", "encoding")
STREAM_JOBS = ("log-files", "facts", "users", "traffic", "spells")


class BuildFailedError(RuntimeError):
    """Raised when a strict build fails to write at least one table."""


def _get_existing_tables(warehouse: Warehouse) -> list[Table]:
    return [table for table in TABLES.values() if warehouse.exists(table)]


def _read_log_lines(
    warehouse: Warehouse, config: Config
) -> tuple[DataFrame, list[str]]:
    sources = config.require_sources()
    json_paths = read_descriptor(warehouse.spark, sources.log_descriptor)
    return files.read_lines(warehouse.spark, sources.log), json_paths


def _read_song_lines(warehouse: Warehouse, config: Config) -> DataFrame:
    return files.read_lines(warehouse.spark, config.require_sources().songs)


def status(warehouse: Warehouse, config: Config) -> DataFrame:
    """Show each table's stored row, rejected row and load counts without scanning its data."""
    states = (
        (table.name, warehouse.state(table))
        for table in _get_existing_tables(warehouse)
    )
    return create_small_dataframe(
        warehouse.spark,
        (
            (name, state.stored_rows, state.rejected_rows, len(state.load_ids))
            for name, state in states
        ),
        "table_name string, stored_rows bigint, rejected_rows bigint, loads int",
    )


def list_files(warehouse: Warehouse, config: Config, limit: int) -> DataFrame:
    """List the first files of both sources to check that they are accessible."""
    sources = config.require_sources()
    song_files_df = files.list_files(warehouse.spark, sources.songs, limit)
    return song_files_df.unionByName(
        files.list_files(warehouse.spark, sources.log, limit)
    )


def inspect_delivery(warehouse: Warehouse, config: Config, check: str) -> DataFrame:
    """Run a data quality check on the delivered files without loading them."""
    if check == "encoding":
        return deliveries.report_encoding_repairs(_read_song_lines(warehouse, config))
    log_lines, json_paths = _read_log_lines(warehouse, config)
    if check == "files":
        return deliveries.build_delivery_report(log_lines, json_paths)
    if check == "schema":
        return deliveries.detect_schema_drift(log_lines, json_paths)
    return deliveries.quarantine_errors(
        warehouse, log_lines, _read_song_lines(warehouse, config), json_paths
    )


def reset(warehouse: Warehouse, config: Config) -> DataFrame:
    """Drop the staging and star-schema tables and recreate them empty."""
    full_refresh.reset(warehouse)
    return status(warehouse, config)


def load(
    warehouse: Warehouse, config: Config, strict: bool, whole_files: bool
) -> DataFrame:
    """Append the delivered log and catalogue files to the staging tables."""
    (log_lines, json_paths), song_lines = _read_log_lines(
        warehouse, config
    ), _read_song_lines(warehouse, config)
    if whole_files:
        staging.load_songs(warehouse, song_lines, strict=strict)
        return staging.load_valid_log_files(warehouse, log_lines, json_paths)
    staging.load_delivery(warehouse, log_lines, song_lines, json_paths, strict=strict)
    return status(warehouse, config)


def load_and_account(warehouse: Warehouse, config: Config) -> DataFrame:
    """Append the delivered files to staging and reconcile the line counts of each file."""
    return accounting.load_and_account(warehouse, config.require_sources())


def build(
    warehouse: Warehouse,
    config: Config,
    strict: bool,
    keep_going: bool,
    true_weekday: bool,
) -> DataFrame:
    """Append to the five star-schema tables from the staging tables."""
    star = builds.read_staged_star(warehouse, true_weekday)
    if not strict:
        builds.build_tables(warehouse, star)
        return status(warehouse, config)
    results = builds.build_strictly(warehouse, star, keep_going)
    if any(result.status == "failed" for result in results):
        raise BuildFailedError("; ".join(map(str, results)))
    return status(warehouse, config)


def refresh(
    warehouse: Warehouse, config: Config, resume: bool, strict: bool, true_weekday: bool
) -> DataFrame:
    """Run a full refresh (reset, load and build) as a single resumable job."""
    run_refresh = full_refresh.resume if resume else full_refresh.refresh
    sources = config.require_sources()
    run_refresh(
        warehouse, sources, strict=strict, true_weekday=true_weekday, one_by_one=strict
    )
    return status(warehouse, config)


def update(
    warehouse: Warehouse,
    config: Config,
    number: int,
    log_prefix: str | None,
    song_prefix: str | None,
    true_weekday: bool,
) -> DataFrame:
    """Stage a numbered delivery and incrementally update the star schema and summaries.

    If earlier deliveries share the same folders, the prefixes select this delivery's files.
    """
    spark = warehouse.spark
    sources = config.require_sources()
    log_source = files.Source(sources.log.folder, log_prefix or sources.log.prefix)
    song_source = files.Source(
        sources.songs.folder, song_prefix or sources.songs.prefix
    )
    json_paths = read_descriptor(spark, sources.log_descriptor)
    lines = files.read_lines(spark, log_source), files.read_lines(
        spark, song_source, may_be_empty=True
    )
    incremental.apply_delivery(warehouse, number, *lines, json_paths, true_weekday)
    return status(warehouse, config)


def withdraw(warehouse: Warehouse, config: Config, file_paths: list[str]) -> DataFrame:
    """Roll back log files from staging and the star schema, and rebuild existing summaries."""
    file_paths_df = create_small_dataframe(
        warehouse.spark, zip(file_paths), "file_path string"
    )
    withdrawal.withdraw_files(warehouse, file_paths_df)
    for table in filter(warehouse.exists, summaries.SUMMARY_TABLES):
        if table != summaries.CURRENT_SONGS:
            summaries.store_summary(
                warehouse, builds.read_staged_star(warehouse), table
            )
    return status(warehouse, config)


def erase(warehouse: Warehouse, config: Config, requests: str) -> DataFrame:
    """Erase users from all tables and list the superseded folders that still need deleting."""
    requests_df = warehouse.spark.read.parquet(requests)
    superseded_folders = erasure.erase_users(
        warehouse, requests_df, list(TABLES.values())
    )
    return create_small_dataframe(
        warehouse.spark, zip(superseded_folders), "folder_to_remove string"
    )


def summarize(warehouse: Warehouse, config: Config) -> DataFrame:
    """Build the current user, current song and daily summary tables that updates maintain."""
    store_summary = partial(
        summaries.store_summary, warehouse, builds.read_staged_star(warehouse)
    )
    run_concurrently(
        warehouse.spark,
        *(partial(store_summary, table) for table in summaries.SUMMARY_TABLES),
    )
    return status(warehouse, config)


def verify(warehouse: Warehouse, config: Config, true_weekday: bool) -> DataFrame:
    """Count the rows that differ between the stored star schema and a rebuild (read-only)."""
    rebuilt_star = builds.read_staged_star(warehouse, true_weekday)
    return star_checks.compare_with_rebuild(warehouse, rebuilt_star)


def _build_stream_job(
    warehouse: Warehouse, config: Config, job: str, files_per_batch: int | None
) -> StreamJob:
    spark = warehouse.spark
    if job == "log-files":
        sources = config.require_sources()
        json_paths = read_descriptor(spark, sources.log_descriptor)
        return jobs.load_log_files(warehouse, sources.log, json_paths, files_per_batch)
    if config.event_inbox is None:
        raise ConfigError("this job needs event_inbox in the [warehouse] section")
    events = read_event_stream(spark, config.event_inbox, files_per_batch)
    if job == "facts":
        return jobs.maintain_facts(warehouse, events, warehouse.read(STAGING_SONGS))
    job_factories = {
        "users": jobs.maintain_current_users,
        "traffic": traffic.maintain_hourly_traffic,
        "spells": spells.maintain_listening_spells,
    }
    return job_factories[job](warehouse, events)


def stream(
    warehouse: Warehouse,
    config: Config,
    job: str,
    checkpoint: str,
    every: str | None,
    files_per_batch: int | None,
) -> DataFrame:
    """Run a streaming job on all available data, or indefinitely with a trigger interval."""
    _build_stream_job(warehouse, config, job, files_per_batch).start(
        checkpoint, every
    ).awaitTermination()
    return status(warehouse, config)


def dedup(warehouse: Warehouse, config: Config) -> DataFrame:
    """Deduplicate events in the staging table."""
    staging.deduplicate_staged_events(warehouse)
    return status(warehouse, config)


def compact(warehouse: Warehouse, config: Config) -> DataFrame:
    """Compact the small loads of each table and its quarantine."""
    for table in _get_existing_tables(warehouse):
        maintenance.compact(warehouse, table, merge=_MERGE_FUNCTIONS.get(table))
        maintenance.compact_quarantine(warehouse, table)
    return status(warehouse, config)


def unused(warehouse: Warehouse, config: Config) -> DataFrame:
    """List the folders of dropped, replaced and incomplete loads without deleting them."""
    tables = (*TABLES.values(), *map(statistics_table, ALL_TABLES))
    folders = [
        (table.name, folder)
        for table in tables
        for folder in maintenance.list_unused_folders(warehouse, table)
    ]
    return create_small_dataframe(
        warehouse.spark, folders, "table_name string, folder string"
    )


def statistics(warehouse: Warehouse, config: Config) -> DataFrame:
    """Refresh and show the column statistics of the staging tables."""
    refresh_all_statistics(warehouse, STAGING_TABLES)
    stats_dfs = (get_column_statistics(warehouse, table) for table in STAGING_TABLES)
    return reduce(DataFrame.unionByName, stats_dfs).orderBy("table_name", "column_name")


def show(warehouse: Warehouse, config: Config, table: str) -> DataFrame:
    """Show a table's rows, merging any streaming updates on read."""
    df = warehouse.read(TABLES[table])
    merge = _MERGE_FUNCTIONS.get(TABLES[table])
    return merge(df) if merge else df


def rejected(warehouse: Warehouse, config: Config, table: str) -> DataFrame:
    """Show a table's quarantined rows with their rejection reasons."""
    return warehouse.rejected(TABLES[table])


def report(warehouse: Warehouse, config: Config, name: str) -> DataFrame:
    """Run a report, check or model on the stored tables."""
    return run_report(warehouse, name)


def _require_database(warehouse: Warehouse) -> None:
    if warehouse.catalog is None:
        raise ConfigError("SQL needs a database in the [warehouse] section")


def publish(warehouse: Warehouse, config: Config) -> DataFrame:
    """Register staging and star-schema tables in the catalog, with statistics for the optimizer."""
    _require_database(warehouse)
    warehouse.create(*ALL_TABLES)
    refresh_all_statistics(warehouse, ALL_TABLES)
    return describe_published_statistics(warehouse, ALL_TABLES)


def sql(warehouse: Warehouse, config: Config, statement: str) -> DataFrame:
    """Run a SQL query on the stored tables with cost-based optimization enabled."""
    _require_database(warehouse)
    # Creating an existing table only registers it in the catalog, which may be new in this session.
    for table in _get_existing_tables(warehouse):
        warehouse.create(table)
        publish_statistics(warehouse, table)
    cbo_session = clone_session(warehouse.spark, {"spark.sql.cbo.enabled": True})
    cbo_session.catalog.setCurrentDatabase(warehouse.catalog.database)
    return cbo_session.sql(statement)
