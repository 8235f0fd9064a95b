"""Register warehouse tables in the Spark catalog for SQL access.

Each is an external table with its declared schema and bucketing, and one ``load_id`` partition
per committed load. Dropping a table or partition does not delete its files.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from playmart.warehouse.layout import LOAD_ID, Segment
from playmart.warehouse.tables import Field, Table


class ForeignTableError(RuntimeError):
    """Raised when the database has a table of the same name that the warehouse does not own."""


class PublishedStatistics(NamedTuple):
    """A table's size and row count, with null and approximate distinct counts per column."""

    size_bytes: int
    row_count: int
    nulls: dict[str, int]
    distinct: dict[str, int]


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _column_ddl(field: Field) -> str:
    sql_type = f"varchar({field.max_bytes})" if field.max_bytes else field.type
    return f"`{field.name}` {sql_type}{' NOT NULL' if field.required else ''}"


def _partition_name(table: Table, segment: Segment) -> str:
    name = f"{LOAD_ID.name}={segment.load_id}"
    return (
        f"{name}/{table.partition_by}={segment.partition}"
        if table.partition_by
        else name
    )


def _partition_ddl(name: str) -> str:
    key_values = (part.split("=", 1) for part in name.split("/"))
    return f"PARTITION ({', '.join(f'`{key}` = {_quote_literal(value)}' for key, value in key_values)})"


@dataclass(frozen=True)
class Catalog:
    """Manages the Spark catalog database for the warehouse at ``location``."""

    spark: SparkSession
    database: str
    location: str

    def name(self, table: Table) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(table.name)}"

    def create_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} "
            f"LOCATION {_quote_literal(f'{self.location}/_database')}"
        )

    def create(self, table: Table, folder: str, num_buckets: int) -> None:
        """Register the table in the catalog if it does not already exist."""
        if self._has(table):
            return
        columns_ddl = ", ".join(map(_column_ddl, (*table.stored_fields, LOAD_ID)))
        partition_columns = ", ".join(
            f"`{name}`" for name in (LOAD_ID.name, table.partition_by) if name
        )
        bucket_clause = ""
        if table.shard_key:
            bucket_clause = (
                f"CLUSTERED BY (`{table.shard_key}`) "
                f"SORTED BY (`{table.sort_key or table.shard_key}`) INTO {num_buckets} BUCKETS"
            )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns_ddl}) USING parquet "
            f"PARTITIONED BY ({partition_columns}) {bucket_clause} LOCATION {_quote_literal(folder)} TBLPROPERTIES ("
            f"'sort_key' = '{table.sort_key or ''}', 'distribution' = '{table.distribution or ''}')"
        )

    def drop(self, table: Table) -> None:
        if self._has(table):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def _has(self, table: Table) -> bool:
        """Check whether the table exists. Raise if it is managed, as a drop would delete its files."""
        name = self.name(table)
        if not self.spark.catalog.tableExists(name):
            return False
        if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ForeignTableError(
                f"{name} is not this warehouse's; choose another database"
            )
        return True

    def show_only(self, table: Table, folder: str, segments: Sequence[Segment]) -> bool:
        """Sync the table's partitions to ``segments`` and return whether any changed."""
        name = self.name(table)
        target_paths = {
            _partition_name(table, segment): segment.path(table, folder)
            for segment in segments
        }
        registered = {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        if stale := registered - target_paths.keys():
            self.spark.sql(
                f"ALTER TABLE {name} DROP {', '.join(map(_partition_ddl, stale))}"
            )
        if missing := target_paths.keys() - registered:
            add_clauses = (
                f"{_partition_ddl(partition)} LOCATION {_quote_literal(target_paths[partition])}"
                for partition in missing
            )
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(add_clauses)}")
        return bool(stale or missing)

    def publish_statistics(
        self, table: Table, row_count: int, columns: Mapping[str, dict]
    ) -> None:
        """Publish table size, row count and column statistics to the optimizer without a scan.

        ``ANALYZE TABLE`` needs a full scan for the row count and column statistics, so they are
        written to the catalog directly. ``columns`` maps column names to the fields of Spark's
        ``CatalogColumnStat``.
        """
        self.spark.sql(f"ANALYZE TABLE {self.name(table)} COMPUTE STATISTICS NOSCAN")
        jvm = self.spark._jvm
        external_catalog = self.spark._jsparkSession.sharedState().externalCatalog()
        size_stats = (
            external_catalog.getTable(self.database.lower(), table.name).stats().get()
        )
        stats = {
            "sizeInBytes": size_stats.sizeInBytes(),
            "rowCount": row_count,
            "colStats": columns,
        }
        mapper = (
            jvm.com.fasterxml.jackson.databind.ObjectMapper().findAndRegisterModules()
        )
        catalog_stats = mapper.readValue(json.dumps(stats), size_stats.getClass())
        external_catalog.alterTableStats(
            self.database.lower(), table.name, jvm.scala.Some(catalog_stats)
        )
        self.spark.catalog.refreshTable(self.name(table))

    def published_statistics(self, table: Table) -> PublishedStatistics:
        """Read the table's statistics from the catalog using ``DESCRIBE EXTENDED``."""

        def describe(column: str) -> dict[str, str]:
            rows = self.spark.sql(
                f"DESCRIBE EXTENDED {self.name(table)} {column}"
            ).collect()
            return {row[0]: row[1] for row in rows}

        size_bytes, row_count = map(
            int, re.findall(r"[0-9]+", describe("")["Statistics"])
        )
        column_stats = {
            name: describe(_quote_identifier(name)) for name in table.columns
        }
        null_counts, distinct_counts = (
            {name: int(stats[metric]) for name, stats in column_stats.items()}
            for metric in ("num_nulls", "distinct_count")
        )
        return PublishedStatistics(size_bytes, row_count, null_counts, distinct_counts)
