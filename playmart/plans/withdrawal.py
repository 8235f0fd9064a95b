"""Remove log files from a built warehouse, so that it matches a rebuild without them.

Rows are deleted from the star schema tables first and from staging last. Staging identifies the
events to withdraw until that final step, so an interrupted run can be completed by rerunning it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playmart import scratch
from playmart.concurrency import run_concurrently
from playmart.functions.basics import integer_divide
from playmart.functions.digests import row_digest
from playmart.functions.times import SECOND_MS
from playmart.operators.joins import anti_join_by_digest
from playmart.plans.builds import read_staged_star
from playmart.plans.removal import remove_rows, filter_by_keys, exclude_by_keys
from playmart.plans.star import StarSchema
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import SONGPLAYS, STAGING_EVENTS, TIME, USERS, Table

EVENT_DERIVED_TABLES = (SONGPLAYS, USERS, TIME)


def withdraw_events(
    warehouse: Warehouse, withdrawn: StarSchema, remaining: DataFrame, table: Table
) -> int:
    """Delete the rows derived only from the ``withdrawn`` events.

    Returns how many of their rows are retained because ``remaining`` events also produce them.
    """
    derived_rows = scratch.materialize(withdrawn.rows(table))
    # Only events with the same user, or in the same second, can produce the same row.
    match_key = col("userid") if table == USERS else integer_divide("ts", SECOND_MS)
    related_events = filter_by_keys(
        remaining, match_key, withdrawn.events.select(match_key)
    )
    related_star = StarSchema(related_events, withdrawn.catalogue)
    derived_count = derived_rows.count()
    rows_to_delete = scratch.materialize(
        anti_join_by_digest(
            derived_rows, derived_count, related_star.rows(table), table.data_columns
        )
    )
    # Match time rows on ``start_time`` alone, since ``weekday`` depends on ``true_weekday``.
    delete_key = col("start_time") if table == TIME else row_digest(*table.data_columns)
    remove_rows(warehouse, table, delete_key, rows_to_delete.select(delete_key))
    return derived_count - rows_to_delete.count()


def withdraw_files(warehouse: Warehouse, files: DataFrame) -> dict[Table, int]:
    """Delete the events of each ``file_path`` in ``files``, and the rows derived only from them.

    Returns, per event-derived table, how many rows are retained because other events also produce
    them. Quarantined rows are kept as an audit trail of what was delivered.
    """
    staged = read_staged_star(warehouse)
    file_path = col("file_path")
    paths = files.select("file_path")
    with scratch.scope(warehouse.spark):
        withdrawn = scratch.materialize(filter_by_keys(staged.events, file_path, paths))
        remaining = exclude_by_keys(staged.events, file_path, paths)
        withdraw = partial(
            withdraw_events,
            warehouse,
            StarSchema(withdrawn, staged.catalogue),
            remaining,
        )
        retained_counts = run_concurrently(
            warehouse.spark,
            *(partial(withdraw, table) for table in EVENT_DERIVED_TABLES),
        )
        remove_rows(warehouse, STAGING_EVENTS, file_path, paths)
    return dict(zip(EVENT_DERIVED_TABLES, retained_counts))
