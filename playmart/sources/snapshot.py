"""A folder of Parquet tables holding the staged data and the raw lines of the next delivery."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playmart.sources import descriptor
from playmart.warehouse.tables import (
    LINEAGE_FIELDS,
    STAGING_EVENTS,
    STAGING_SONGS,
    to_schema_ddl,
)


@dataclass
class Snapshot:
    """Reads ``<folder>/<table>.parquet``, always with an explicit schema."""

    spark: SparkSession
    folder: str

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    @cached_property
    def events(self) -> DataFrame:
        """The staged log events."""
        return self._read(STAGING_EVENTS.name, to_schema_ddl(STAGING_EVENTS.fields))

    @cached_property
    def catalogue(self) -> DataFrame:
        """The staged catalogue records."""
        return self._read(STAGING_SONGS.name, to_schema_ddl(STAGING_SONGS.fields))

    @cached_property
    def log_lines(self) -> DataFrame:
        """The raw lines of the incoming log files."""
        return self._read(
            "log_lines", f"{to_schema_ddl(LINEAGE_FIELDS)}, raw_line string"
        )

    @cached_property
    def song_lines(self) -> DataFrame:
        """The raw lines of the incoming catalogue files, as bytes."""
        return self._read(
            "song_lines", f"{to_schema_ddl(LINEAGE_FIELDS)}, raw_line binary"
        )

    @cached_property
    def erasure_requests(self) -> DataFrame:
        """The ``userid`` of each data erasure request."""
        return self._read("erasure_requests", "userid bigint")

    @cached_property
    def log_paths(self) -> list[str]:
        """The JSON path of each loaded event column."""
        return descriptor.read_descriptor(self.spark, self.log_paths_location)

    @property
    def log_paths_location(self) -> str:
        return f"{self.folder}/log_paths.parquet"
