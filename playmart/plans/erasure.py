"""Erase users from an existing warehouse so that it matches a rebuild without their events.

Each table commits separately, with staging last. Until then, the affected timestamps and dates can
still be derived from staging, so an interrupted job can be completed by rerunning it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8, regexp_extract

from playmart import scratch
from playmart.concurrency import run_concurrently
from playmart.functions.aggregates import total
from playmart.plans import summaries
from playmart.plans.builds import read_staged_star
from playmart.plans.removal import (
    remove_rejected,
    remove_rows,
    filter_by_keys,
    exclude_by_keys,
)
from playmart.plans.star import StarSchema
from playmart.plans.withdrawal import withdraw_events
from playmart.warehouse import maintenance, rules
from playmart.warehouse.statistics import refresh_all_statistics, statistics_table
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import (
    SONGPLAYS,
    STAGING_EVENTS,
    STAR_TABLES,
    TIME,
    USERS,
    Table,
)

# Rejected lines may be truncated, so extract the user id with a regex instead of parsing JSON.
_USER_ID_PATTERN = r'(?i)"user_?id"\s*:\s*"?\s*([+-]?[0-9]+)'


def _extract_user_id(raw_column: str) -> Column:
    text = make_valid_utf8(col(raw_column).cast("string"))
    return regexp_extract(text, _USER_ID_PATTERN, 1).try_cast("bigint")


def _get_user_id_column(table: Table) -> Column | None:
    """Return the table's user id expression, or None if its rows do not identify a user."""
    for name in ("userid", "user_id"):
        if name in table.columns:
            return col(name).try_cast("bigint")
    return _extract_user_id("raw_line") if "raw_line" in table.columns else None


def _erase_from_table(warehouse: Warehouse, user_ids: DataFrame, table: Table) -> None:
    if (user_id_column := _get_user_id_column(table)) is not None:
        remove_rejected(warehouse, table, _extract_user_id(rules.RAW_RECORD), user_ids)
        remove_rows(warehouse, table, user_id_column, user_ids)


def erase_users(
    warehouse: Warehouse, requests_df: DataFrame, tables: Sequence[Table]
) -> list[str]:
    """Erase each ``userid`` in ``requests_df`` from staging and from any ``tables`` that exist.

    Deletes the users' stored and rejected rows and the time dimension rows only they reference,
    and recomputes daily summaries for the affected dates. Null, duplicate and unknown ids are
    ignored. No other job may run concurrently.

    Superseded files written by this run are deleted. Returns the superseded folders of earlier
    runs, which may contain erased rows until the storage owner deletes them.
    """
    derived_tables = [
        table for table in tables if table != STAGING_EVENTS and warehouse.exists(table)
    ]
    staged_star = read_staged_star(warehouse)
    user_id_column = col("userid")
    with scratch.scope(warehouse.spark):
        user_ids = scratch.materialize(
            requests_df.select(user_id_column.cast("bigint")).distinct()
        )
        erased_events = scratch.materialize(
            filter_by_keys(staged_star.events, user_id_column, user_ids)
        )
        remaining_events = exclude_by_keys(staged_star.events, user_id_column, user_ids)

        def apply_erasure(table: Table) -> None:
            if table == TIME:
                withdraw_events(
                    warehouse,
                    StarSchema(erased_events, staged_star.catalogue),
                    remaining_events,
                    TIME,
                )
            elif table in summaries.DAILY_SUMMARY_TABLES:
                summaries.recompute_after_removal(
                    warehouse, table, remaining_events, erased_events
                )
            else:
                _erase_from_table(warehouse, user_ids, table)

        run_concurrently(
            warehouse.spark,
            *(partial(apply_erasure, table) for table in derived_tables),
        )
        _erase_from_table(warehouse, user_ids, STAGING_EVENTS)

    processed_tables = [STAGING_EVENTS, *derived_tables]
    tables_with_stats = [
        table for table in processed_tables if warehouse.exists(statistics_table(table))
    ]
    refresh_all_statistics(warehouse, tables_with_stats)
    cleanup_tables = dict.fromkeys(
        (STAGING_EVENTS, *tables, *map(statistics_table, tables_with_stats))
    )
    for table in filter(warehouse.exists, cleanup_tables):
        warehouse.release_superseded(table)
    return [
        folder
        for table in cleanup_tables
        for folder in maintenance.list_unused_folders(warehouse, table)
    ]


def collect_erasure_metrics(warehouse: Warehouse) -> dict[str, int]:
    """Return erasure audit metrics: stored and rejected row counts and daily summary totals."""
    states = {table: warehouse.state(table) for table in (STAGING_EVENTS, *STAR_TABLES)}
    counts = {table.name: state.stored_rows for table, state in states.items()}
    for table in (SONGPLAYS, USERS):
        counts[f"{table.name}_rejected"] = states[table].rejected_rows
    sum_exprs = (
        total(name).alias(f"daily_{name}")
        for name in ("plays", "listeners", "sessions")
    )
    return (
        counts | warehouse.read(summaries.DAILY_PLAYS).agg(*sum_exprs).first().asDict()
    )
