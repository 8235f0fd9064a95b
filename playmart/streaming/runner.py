"""Exactly-once delivery of streaming micro-batches to the warehouse.

Events can arrive arbitrarily late and must not be dropped, so a watermark could never evict state.
The jobs keep their state in tables instead, and each micro-batch reads only the dates it covers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from playmart import filesystem, scratch
from playmart.sources.files import DeliveredFile, Source, is_hidden
from playmart.warehouse.state import IdempotencyKey
from playmart.warehouse.tables import STAGING_EVENTS, to_schema_ddl

_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


class HiddenFilesError(OSError):
    """Raised when a source folder contains hidden files that Spark's file streams would ignore."""


def check_no_hidden_files(spark: SparkSession, source: Source) -> None:
    """Raise an error listing any source files with a path segment starting with ``_`` or ``.``."""
    paths = (
        file.file_path for file in Source(source.folder, source.prefix).files(spark)
    )
    if hidden_paths := sorted(
        path for path in paths if any(map(is_hidden, path.split("/")))
    ):
        raise HiddenFilesError(
            f"a stream cannot see these files in {source.folder}; rename them, or move them away "
            f"and load them in a batch: {', '.join(hidden_paths)}"
        )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files modified more than a week before the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_event_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream events from Parquet files arriving in ``folder`` or its subfolders."""
    reader = _create_stream_reader(spark, files_per_batch).schema(
        to_schema_ddl(STAGING_EVENTS.fields)
    )
    return reader.parquet(filesystem.escape_glob(folder), recursiveFileLookup=True)


def read_file_stream(
    spark: SparkSession, source: Source, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each file arriving in ``source``."""
    check_no_hidden_files(spark, source)
    folder = filesystem.escape_glob(source.folder.rstrip("/"))
    pattern = (
        f"{folder}/{filesystem.escape_glob(source.prefix)}*"
        if source.prefix
        else folder
    )
    reader = _create_stream_reader(spark, files_per_batch).schema(_BINARY_FILE)
    return reader.load(pattern, "binaryFile", recursiveFileLookup=True).select("path")


def list_batch_files(batch_df: DataFrame, source: Source) -> list[DeliveredFile]:
    """List the source files in one micro-batch from ``read_file_stream``."""
    check_no_hidden_files(batch_df.sparkSession, source)
    files_by_uri = {
        unquote(file.uri): file for file in source.files(batch_df.sparkSession)
    }
    paths = {path for (path,) in batch_df.collect()}
    if missing_paths := sorted(paths - files_by_uri.keys()):
        raise FileNotFoundError(
            f"these files were gone before they were read: {', '.join(missing_paths)}"
        )
    return [files_by_uri[path] for path in paths]


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch handler.

    On restart, Spark retries the unfinished batch. ``apply`` passes its idempotency key to every
    write, so tables that already committed the batch skip it.
    """

    rows: DataFrame
    apply: Callable[[DataFrame, IdempotencyKey], object]

    def start(
        self, checkpoint: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or ``availableNow`` if unset."""
        spark = self.rows.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch IDs are only unique within a checkpoint, which the query ID identifies.
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with scratch.scope(spark):
                self.apply(batch_df, IdempotencyKey(f"stream {query_id}", batch_id))

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.rows.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.option("checkpointLocation", checkpoint).start()

    def catch_up(self, checkpoint: str) -> None:
        """Process all data that arrived since the last run with this checkpoint, then return."""
        self.start(checkpoint).awaitTermination()
