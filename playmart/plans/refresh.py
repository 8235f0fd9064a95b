"""Resumable full refresh, from source JSON files to the star schema.

Each table's commit records the run number that wrote it. After an interruption, pending work is
derived from the tables themselves, so it is always consistent with their state.
"""

from __future__ import annotations

import logging
from functools import partial

from playmart import scratch
from playmart.concurrency import run_concurrently
from playmart.config import Sources
from playmart.plans.builds import build_table, read_staged_star
from playmart.plans.staging import load_events, load_songs
from playmart.sources.descriptor import read_descriptor
from playmart.sources.files import read_lines
from playmart.warehouse.journal import Journal
from playmart.warehouse.state import IdempotencyKey
from playmart.warehouse.statistics import refresh_statistics, statistics_table
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import (
    ALL_TABLES,
    STAGING_EVENTS,
    STAGING_TABLES,
    STAR_TABLES,
    Table,
)

_WRITER = "refresh"

_log = logging.getLogger(__name__)


class NothingToResumeError(LookupError):
    """No refresh has been started in this warehouse."""


def _get_run_journal(warehouse: Warehouse) -> Journal:
    """Return the journal that counts the latest refresh's runs that got past the reset step."""
    return Journal(warehouse.spark, f"{warehouse.location}/_refresh")


def reset(warehouse: Warehouse) -> None:
    """Drop the seven tables if they exist and recreate them empty."""
    warehouse.drop(*ALL_TABLES, *map(statistics_table, ALL_TABLES))
    warehouse.create(*ALL_TABLES)


def get_committed_runs(warehouse: Warehouse) -> dict[Table, int]:
    """Map each table committed by the latest refresh to the run number that committed it."""
    commits = {
        table: warehouse.state(table).last_commits.get(_WRITER) for table in ALL_TABLES
    }
    return {table: commit.sequence for table, commit in commits.items() if commit}


def _begin_run(warehouse: Warehouse) -> tuple[IdempotencyKey, list[Table]]:
    """Reset the warehouse on the first run, then return the idempotency key and pending tables."""
    version, progress = _get_run_journal(warehouse).latest()
    if progress is None:
        raise NothingToResumeError(
            f"no refresh has been started in {warehouse.location}"
        )
    if progress["runs"] == 0:
        reset(warehouse)
    committed_runs = get_committed_runs(warehouse)
    pending_tables = [table for table in ALL_TABLES if table not in committed_runs]
    run_number = progress["runs"] + 1
    _log.info(
        "refresh, run %d: %d of %d tables are left",
        run_number,
        len(pending_tables),
        len(ALL_TABLES),
    )
    if pending_tables:
        _get_run_journal(warehouse).record(version, {"runs": run_number})
    return IdempotencyKey(_WRITER, run_number), pending_tables


def _load_table(
    warehouse: Warehouse,
    sources: Sources,
    table: Table,
    strict: bool,
    mark: IdempotencyKey,
) -> None:
    spark = warehouse.spark
    options = {"strict": strict, "mark": mark, "statistics": False}
    with scratch.scope(spark):
        if table == STAGING_EVENTS:
            log_paths = read_descriptor(spark, sources.log_descriptor)
            load_events(warehouse, read_lines(spark, sources.log), log_paths, **options)
        else:
            load_songs(warehouse, read_lines(spark, sources.songs), **options)


def refresh(warehouse: Warehouse, sources: Sources, **options) -> None:
    """Reset the warehouse, load both staging tables and build the star schema.

    ``options`` are passed to ``resume``, which can also complete the job if it is interrupted.
    """
    journal = _get_run_journal(warehouse)
    journal.record(journal.latest()[0], {"runs": 0})
    resume(warehouse, sources, **options)


def resume(
    warehouse: Warehouse,
    sources: Sources,
    *,
    strict: bool = False,
    true_weekday: bool = False,
    one_by_one: bool = False,
) -> None:
    """Resume the latest refresh, skipping committed tables. Write nothing if it is complete.

    Independent steps run concurrently. With ``one_by_one``, the star schema tables are built
    sequentially, stopping at the first failure.
    """
    mark, pending_tables = _begin_run(warehouse)
    tables_to_load = [table for table in STAGING_TABLES if table in pending_tables]
    run_concurrently(
        warehouse.spark,
        *(
            partial(_load_table, warehouse, sources, table, strict, mark)
            for table in tables_to_load
        ),
    )

    star = read_staged_star(warehouse, true_weekday)

    def build_sequentially(tables: list[Table]) -> None:
        for table in tables:
            build_table(warehouse, star, table, strict, mark)

    tables_to_build = [table for table in STAR_TABLES if table in pending_tables]
    build_groups = (
        [tables_to_build] if one_by_one else [[table] for table in tables_to_build]
    )
    run_concurrently(
        warehouse.spark,
        *(partial(build_sequentially, tables) for tables in build_groups),
        *(partial(refresh_statistics, warehouse, table) for table in STAGING_TABLES),
    )
