"""Validated, atomic writes to the warehouse's Parquet tables.

Spark's native Parquet append can fail partway and leave some of its files visible. To avoid this,
each change is written to a new folder, checked there, and committed with a single entry in the
table's journal. Readers see only committed folders, so a failed write leaves the table unchanged
and a DataFrame keeps the snapshot it was read from. Files are deleted only when their table is
dropped or they are explicitly released, and only by the run that wrote them.
"""

from __future__ import annotations

import logging
import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart import filesystem, scratch
from playmart.functions.basics import typed_null
from playmart.operators.sizing import HELD_BYTES, get_max_split_bytes
from playmart.session import clone_session
from playmart.warehouse import layout, rules
from playmart.warehouse.catalog import Catalog
from playmart.warehouse.journal import Journal
from playmart.warehouse.layout import Segment
from playmart.warehouse.state import (
    Commit,
    IdempotencyKey,
    SegmentFilter,
    TableState,
    row_count,
)
from playmart.warehouse.tables import Field, Table, to_schema_ddl

DEFAULT_SHARDS = 16

_log = logging.getLogger(__name__)


class MissingTableError(LookupError):
    """The table has not been created, or has been dropped."""


class RejectedRowsError(ValueError):
    """A strict write encountered invalid rows, which are available in ``rejected``."""

    def __init__(self, table: Table, rejected_count: int, rejected_df: DataFrame):
        super().__init__(
            f"{table.name} is unchanged: {rejected_count} rows break its rules"
        )
        self.bad_rows = rejected_count
        self.rejected = rejected_df


def _match_all_segments(segment: Segment) -> bool:
    return True


def _match_no_segments(segment: Segment) -> bool:
    return False


class Warehouse:
    """A collection of tables under one folder, each supporting one writer at a time.

    ``shards`` applies only to newly created tables. If ``database`` is set, every change is also
    synced to that database in the Spark catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        shards: int = DEFAULT_SHARDS,
        database: str | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.shards = shards
        self._journals: dict[str, Journal] = {}
        self._own_loads: defaultdict[Table, dict[str, set[Segment]]] = defaultdict(dict)
        self.catalog = Catalog(spark, database, self.location) if database else None
        if self.catalog:
            self.catalog.create_database()

    @classmethod
    def temporary(
        cls, spark: SparkSession, *tables: Table, in_catalog: bool = False
    ) -> Warehouse:
        """Create a warehouse with empty ``tables``, scoped to the application's lifetime."""
        database = f"playmart_{uuid.uuid4().hex}" if in_catalog else None
        warehouse = cls(
            spark, scratch.create_scoped_folder(spark, "warehouse"), database=database
        )
        warehouse.create(*tables)
        return warehouse

    def create(self, *tables: Table) -> None:
        """Create ``tables`` if they do not exist. Existing tables keep their rows."""
        for table in tables:
            version, entry = self._journal(table).latest()
            if entry is None:
                self._publish(table, version, TableState.empty(table, self.shards))
            else:
                self._show_in_catalog(table, TableState.from_entry(entry))

    def drop(self, *tables: Table) -> None:
        """Drop ``tables`` if they exist, including their rejected rows.

        Loads written by this instance are deleted. ``list_unused_folders`` reports the rest.
        """
        for table in tables:
            version, entry = self._journal(table).latest()
            if entry is not None:
                self._journal(table).record(version, None)
                _log.info("%s: dropped", table.name)
            if self.catalog:
                self.catalog.drop(table)
            self._release(table, in_use=set())

    def release_superseded(self, table: Table) -> None:
        """Delete files written by this instance that the table no longer references.

        DataFrames read from earlier snapshots may fail afterwards.
        """
        state = self.state(table)
        self._release(table, in_use={*state.segments, *state.quarantine})

    def exists(self, table: Table) -> bool:
        return self._journal(table).latest()[1] is not None

    def state(self, table: Table) -> TableState:
        return self._latest(table)[1]

    def folder(self, table: Table) -> str:
        return f"{self.location}/{table.name}"

    def read(
        self,
        table: Table,
        segment_filter: SegmentFilter = _match_all_segments,
        *,
        with_load_id: bool = False,
    ) -> DataFrame:
        """Read the table's committed rows, optionally restricted by ``segment_filter``."""
        segments = list(filter(segment_filter, self.state(table).segments))
        extra_fields = (layout.LOAD_ID,) if with_load_id else ()
        return self._scan(table, segments, table.stored_fields + extra_fields)

    def read_sharded(self, table: Table) -> DataFrame:
        """Read with a bucketed scan, so grouping or joining on the shard key needs no shuffle.

        A bucketed scan requires a database and assigns each shard to a single task. Falls back to
        a regular scan if there is no database or the largest shard would cause a straggler.
        """
        if not (self.catalog and table.shard_key):
            return self.read(table)
        state = self.state(table)
        shard_sizes = layout.get_shard_sizes(
            self.spark, table, self.folder(table), state.segments
        )
        bytes_per_core = (
            shard_sizes.total() / self.spark.sparkContext.defaultParallelism
        )
        if max(shard_sizes.values(), default=0) > 2 * max(
            bytes_per_core, get_max_split_bytes(self.spark)
        ):
            return self.read(table)
        self._show_in_catalog(table, state)
        return self.spark.table(self.catalog.name(table)).drop(layout.LOAD_ID.name)

    def read_located(
        self, table: Table, segment_filter: SegmentFilter = _match_all_segments
    ) -> DataFrame:
        """Read rows with their ``load_id``, file name (``_file``) and index in the file (``_row``).

        Input splits are small enough for the in-memory sort needed to write the rows back.
        """
        split_bytes = min(get_max_split_bytes(self.spark), HELD_BYTES)
        read_session = clone_session(
            self.spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
        )
        segments = list(filter(segment_filter, self.state(table).segments))
        metadata_exprs = ("_metadata.file_name AS _file", "_metadata.row_index AS _row")
        return self._scan(
            table,
            segments,
            (*table.stored_fields, layout.LOAD_ID),
            metadata_exprs,
            read_session,
        )

    def read_load(self, table: Table, load_id: str) -> DataFrame:
        """Read the rows stored by a single load."""
        return self.read(table, lambda segment: segment.load_id == load_id)

    def read_days(self, table: Table, days: Sequence[int]) -> DataFrame:
        """Read the rows whose ``time_key`` falls on one of the given epoch days.

        Segments covering none of the days are pruned, and non-matching Parquet pages are skipped.
        """
        day_field = layout.EPOCH_DAY
        segments = [
            segment for segment in self.state(table).segments if segment.spans_any(days)
        ]
        df = self._scan(table, segments, (*table.stored_fields, day_field))
        return df.filter(df[day_field.name].isin(*days)).drop(day_field.name)

    def rejected(
        self,
        table: Table,
        segment_filter: SegmentFilter = _match_all_segments,
        *,
        with_load_id: bool = False,
    ) -> DataFrame:
        """Read the table's quarantined rows with their lineage, reject reason and raw record."""
        segments = list(filter(segment_filter, self.state(table).quarantine))
        extra_fields = (layout.LOAD_ID,) if with_load_id else ()
        return self._scan(
            table, segments, table.lineage + rules.REJECTION_FIELDS + extra_fields
        )

    def append(
        self,
        table: Table,
        df: DataFrame,
        *,
        strict: bool = False,
        mark: IdempotencyKey | None = None,
        sharded: bool = False,
    ) -> Commit:
        """Append ``df`` in a single commit, matching columns by name.

        Invalid rows are quarantined, or fail the write if ``strict`` is set.
        If the identity column is omitted, each row gets an id that the table has never used.
        Input that is already ``sharded``, with few shards per task, is not shuffled again.
        """
        return self._commit(
            table, df, _match_no_segments, strict=strict, mark=mark, sharded=sharded
        )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        segment_filter: SegmentFilter = _match_all_segments,
        *,
        mark: IdempotencyKey | None = None,
        sharded: bool = False,
    ) -> Commit:
        """Atomically overwrite the table, or segments matching ``segment_filter``, with ``df``."""
        return self._commit(
            table, df, segment_filter, strict=False, mark=mark, sharded=sharded
        )

    def replace_rejected(
        self, table: Table, rejected_df: DataFrame, segment_filter: SegmentFilter
    ) -> None:
        """Overwrite the quarantine segments matching ``segment_filter`` with ``rejected_df``."""
        version, state = self._latest(table)
        null_padded_df = rejected_df.withColumns(
            {field.name: typed_null(field.type) for field in table.fields}
        )
        _, _, rejected = self._write(table, null_padded_df, state)
        self._publish(table, version, state.with_quarantine(rejected, segment_filter))

    def _commit(
        self,
        table: Table,
        df: DataFrame,
        should_replace: SegmentFilter,
        *,
        strict: bool,
        mark: IdempotencyKey | None,
        sharded: bool,
    ) -> Commit:
        version, state = self._latest(table)
        if existing_commit := state.commit_covering(mark):
            _log.info("%s: %s %d is committed already", table.name, *mark)
            self._show_in_catalog(table, state)
            return existing_commit

        load_id, accepted, rejected = self._write(
            table, rules.validate_rows(table, df), state, sharded
        )
        if strict and rejected:
            rejected_df = self._scan(
                table, rejected, table.lineage + rules.REJECTION_FIELDS
            )
            raise RejectedRowsError(table, row_count(rejected), rejected_df)

        sequence = mark.sequence if mark else None
        commit = Commit(load_id, row_count(accepted), row_count(rejected), sequence)
        state = state.with_load(accepted, rejected, should_replace).with_mark(
            mark, commit
        )
        self._publish(table, version, state)
        _log.info("%s: %s", table.name, commit)
        return commit

    def _write(
        self,
        table: Table,
        validated_df: DataFrame,
        state: TableState,
        sharded: bool = False,
    ) -> tuple[str, list[Segment], list[Segment]]:
        """Write an uncommitted load and return its id, accepted segments and rejected segments."""
        folder = self.folder(table)
        load_id = layout.write_load(
            table, folder, validated_df, state.shards, state.next_id, sharded
        )
        written_segments = self._own_loads[table][load_id] = set()
        accepted, rejected = layout.inspect_load(self.spark, table, folder, load_id)
        written_segments.update(accepted, rejected)
        return load_id, accepted, rejected

    def _release(self, table: Table, in_use: set[Segment]) -> None:
        folder = self.folder(table)
        owned_loads = self._own_loads[table]
        for load_id, written_segments in list(owned_loads.items()):
            if written_segments & in_use:
                for segment in written_segments - in_use:
                    filesystem.remove_owned_folder(
                        self.spark, segment.path(table, folder)
                    )
                written_segments &= in_use
            else:
                filesystem.remove_owned_folder(
                    self.spark, layout.get_load_folder(folder, load_id)
                )
                del owned_loads[load_id]

    def _journal(self, table: Table) -> Journal:
        journal = Journal(self.spark, f"{self.folder(table)}/_journal")
        return self._journals.setdefault(table.name, journal)

    def _latest(self, table: Table) -> tuple[int, TableState]:
        version, entry = self._journal(table).latest()
        if entry is None:
            raise MissingTableError(
                f"there is no table {table.name} in {self.location}"
            )
        return version, TableState.from_entry(entry)

    def _publish(self, table: Table, after_version: int, state: TableState) -> None:
        self._journal(table).record(after_version, state.to_entry())
        self._show_in_catalog(table, state)

    def _show_in_catalog(self, table: Table, state: TableState) -> None:
        if self.catalog:
            self.catalog.create(table, self.folder(table), state.shards)
            if self.catalog.show_only(table, self.folder(table), state.segments):
                self.catalog.publish_statistics(table, state.stored_rows, columns={})

    def _scan(
        self,
        table: Table,
        segments: Sequence[Segment],
        fields: tuple[Field, ...],
        extra_exprs: Sequence[str] = (),
        read_session: SparkSession | None = None,
    ) -> DataFrame:
        folder = self.folder(table)
        return (
            (read_session or self.spark)
            .read.schema(to_schema_ddl(fields))
            .option("basePath", folder)
            .parquet(*(segment.path(table, folder) for segment in segments))
            .selectExpr(*(f"`{column.name}`" for column in fields), *extra_exprs)
        )
