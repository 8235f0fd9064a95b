"""Merge-on-read tables. Updates are appended, so write cost scales with the size of the update."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from playmart.warehouse.maintenance import compact_if_fragmented
from playmart.warehouse.state import IdempotencyKey
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import Table


@dataclass(frozen=True)
class MergedTable:
    """A table reduced by ``merge`` on read. Pre-merging a subset must not change the result."""

    table: Table
    merge: Callable[[DataFrame], DataFrame]

    def upsert(
        self,
        warehouse: Warehouse,
        updates_df: DataFrame,
        idempotency_key: IdempotencyKey,
    ) -> None:
        """Append ``updates_df`` without reading the table, then compact if there are many loads."""
        warehouse.append(self.table, self.merge(updates_df), mark=idempotency_key)
        compact_if_fragmented(warehouse, self.table, self.merge)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the table with all updates applied."""
        return self.merge(warehouse.read(self.table))
