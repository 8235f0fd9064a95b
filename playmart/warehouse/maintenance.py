"""Table maintenance: compacting small loads and finding unreferenced folders."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from playmart import filesystem
from playmart.warehouse.layout import Segment
from playmart.warehouse.state import Commit
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import Table

SMALL_LOAD_ROWS = 50_000_000
MANY_LOADS = 32

Merge = Callable[[DataFrame], DataFrame]


def compact(
    warehouse: Warehouse,
    table: Table,
    small_load_rows: int = SMALL_LOAD_ROWS,
    min_loads: int = 2,
    merge: Merge | None = None,
) -> Commit | None:
    """Compact the table's small loads into one, preserving rows and ids unless ``merge`` is given.

    Large loads are skipped, so the cost scales with the data added since the last compaction.
    Each writer's latest load with an idempotency key is also skipped, because the writer rereads
    it on restart. Returns ``None`` if fewer than ``min_loads`` loads are eligible.
    """
    state = warehouse.state(table)
    rows_per_load: Counter[str] = Counter()
    for segment in state.segments:
        rows_per_load[segment.load_id] += segment.rows
    protected_load_ids = {commit.load_id for commit in state.last_commits.values()}
    small_load_ids = {
        load_id for load_id, count in rows_per_load.items() if count < small_load_rows
    } - protected_load_ids
    if len(small_load_ids) < min_loads:
        return None

    def should_compact(segment: Segment) -> bool:
        return segment.load_id in small_load_ids

    df = warehouse.read(table, should_compact)
    return warehouse.replace(table, merge(df) if merge else df, should_compact)


def compact_quarantine(warehouse: Warehouse, table: Table, min_loads: int = 2) -> None:
    """Compact small quarantine segments into one if there are at least ``min_loads`` of them."""
    small_segments = {
        segment
        for segment in warehouse.state(table).quarantine
        if segment.rows < SMALL_LOAD_ROWS
    }

    def should_compact(segment: Segment) -> bool:
        return segment in small_segments

    if len(small_segments) >= min_loads:
        warehouse.replace_rejected(
            table, warehouse.rejected(table, should_compact), should_compact
        )


def compact_if_fragmented(
    warehouse: Warehouse, table: Table, merge: Merge | None = None
) -> None:
    """Compact once many small loads have accumulated, to keep a stream's journal entries small."""
    compact(warehouse, table, min_loads=MANY_LOADS, merge=merge)
    compact_quarantine(warehouse, table, min_loads=MANY_LOADS)


def _find_unreferenced_folders(
    spark: SparkSession, parent: str, used: set[str]
) -> Iterator[str]:
    """Yield the topmost data folders under ``parent`` that contain none of the ``used`` paths."""
    for name in filesystem.list_names(spark, parent):
        folder = f"{parent}/{name}"
        if used_subfolders := {path for path in used if path.startswith(f"{folder}/")}:
            yield from _find_unreferenced_folders(spark, folder, used_subfolders)
        elif "=" in name and folder not in used:
            yield folder


def list_unused_folders(warehouse: Warehouse, table: Table) -> list[str]:
    """List the table's folders that are empty or hold dropped, replaced or uncommitted rows.

    Nothing is deleted: a reader may still be using an older snapshot, or a write may be in
    progress. Once neither is the case, the storage owner can safely remove them.
    """
    folder, used = warehouse.folder(table), set()
    if warehouse.exists(table):
        state = warehouse.state(table)
        used = {
            segment.path(table, folder)
            for segment in (*state.segments, *state.quarantine)
        }
    return list(_find_unreferenced_folders(warehouse.spark, folder, used))
