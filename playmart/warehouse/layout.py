"""Physical storage layout of a load.

Each load is a new ``load_id=<id>`` folder with valid rows under ``verdict=accepted`` and invalid
rows under ``verdict=rejected``, so both are written in a single pass over the input.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    unix_date,
    when,
    xxhash64,
)

from playmart import filesystem
from playmart.functions.basics import typed_null
from playmart.operators.sizing import fits_one_task
from playmart.warehouse import rules
from playmart.warehouse.tables import Field, Table, to_schema_ddl

LOAD_ID = Field("load_id")
# Stored alongside ``time_key``: Spark can skip Parquet pages on integers but not on TIMESTAMP_NTZ.
EPOCH_DAY = Field("epoch_day", "int")
SHARD_FILE_PATTERN = r"_([0-9]+)\."

_VERDICT = "verdict"
_ACCEPTED = "accepted"
_REJECTED = "rejected"
_SALT_BUCKETS = 4
_MAX_SINGLE_SHUFFLE_SHARDS = 32


@dataclass(frozen=True)
class Segment:
    """A leaf folder of a load. ``first_day`` and ``last_day`` bound ``time_key`` in epoch days."""

    load_id: str
    verdict: str
    partition: str | None
    rows: int
    last_id: int | None
    first_day: int | None
    last_day: int | None

    def path(self, table: Table, table_folder: str) -> str:
        folder = (
            f"{get_load_folder(table_folder, self.load_id)}/{_VERDICT}={self.verdict}"
        )
        if self.partition is None:
            return folder
        return f"{folder}/{table.partition_by}={self.partition}"

    def spans_any(self, days: Iterable[int]) -> bool:
        return any(self.first_day <= day <= self.last_day for day in days)


def get_load_folder(table_folder: str, load_id: str) -> str:
    return f"{table_folder}/{LOAD_ID.name}={load_id}"


def epoch_day_column(table: Table) -> Column:
    """Return ``time_key`` as days since the epoch, or null if the table has no time key."""
    return (
        unix_date(col(table.time_key).cast("date"))
        if table.time_key
        else typed_null("int")
    )


def _select_stored_columns(table: Table, validated_df: DataFrame) -> DataFrame:
    """Select the columns stored in a load's files, filling missing ones with nulls."""
    input_columns = set(validated_df.columns)
    is_accepted = isnull(rules.REJECT_REASON)
    columns = [when(is_accepted, _ACCEPTED).otherwise(_REJECTED).alias(_VERDICT)]
    for field in table.stored_fields + rules.REJECTION_FIELDS:
        if field.name in (table.shard_key, table.partition_by):
            # Null out the key so the few rejected rows share one file instead of one per shard.
            columns.append(when(is_accepted, col(field.name)).alias(field.name))
        elif field.name in input_columns:
            columns.append(field.name)
        elif field.name != table.identity:
            columns.append(typed_null(field.type).alias(field.name))
    if table.time_key:
        columns.append(epoch_day_column(table).alias(EPOCH_DAY.name))
    return validated_df.select(*columns)


def _shard_column(table: Table, shards: int) -> Column:
    """Return each row's shard id, which matches Spark's bucket id."""
    return pmod(F.hash(table.shard_key), shards) if table.shard_key else lit(0)


def can_shard_in_one_shuffle(shards: int) -> bool:
    """Return whether there are few enough shards to group and bucket rows in a single shuffle."""
    return shards <= _MAX_SINGLE_SHUFFLE_SHARDS


def _count_rows_per_shard(rows: DataFrame, shard: Column) -> Counter[int]:
    return Counter(dict(rows.groupBy(shard).count().collect()))


def repartition_by_shard(
    rows: DataFrame,
    key: Column,
    shards: int,
    run: Column,
    num_tasks: int,
    source: DataFrame | None = None,
) -> DataFrame:
    """Repartition ``rows`` so one shuffle serves both grouping and a ``sharded`` write by ``key``.

    Tasks are divided among shards if ``can_shard_in_one_shuffle``, and the hash ``run`` spreads
    rows across their shard's tasks. Grouping by the added ``_task`` column plus any other columns
    needs no further shuffle.

    If the rows' ``source`` is given and is too large for one task, it is first counted per shard.
    Tasks are then allocated proportionally, so a skewed key gets more tasks instead of larger ones.
    """
    shards = shards if can_shard_in_one_shuffle(shards) else 1
    shard = pmod(F.hash(key), shards)
    weights = [num_tasks] * shards
    if shards > 1 and source is not None and not fits_one_task(source):
        row_counts = _count_rows_per_shard(source, shard)
        weights = [max(row_counts[shard_id], 1) for shard_id in range(shards)]
    *offsets, total_weight = accumulate(weights, initial=0)
    position = lit(offsets)[shard].cast("bigint") + pmod(run, lit(weights)[shard])
    task_id = (position * num_tasks / total_weight).cast("int")
    return rows.withColumn("_task", task_id).repartitionById(num_tasks, "_task")


def _repartition_for_write(table: Table, rows: DataFrame, shards: int) -> DataFrame:
    """Co-locate the rows of each output file without sending a hot key to a single task."""
    if table.shard_key:
        # Salting evens out the tasks and rebalancing splits oversized partitions, so a skewed
        # shard is written as many normal-sized files.
        salted_shard = _shard_column(table, shards) * _SALT_BUCKETS + pmod(
            xxhash64("*"), _SALT_BUCKETS
        )
        return (
            rows.withColumn("_part", salted_shard)
            .hint("rebalance", "_part")
            .drop("_part")
        )
    if table.partition_by:
        return rows.hint("rebalance", table.partition_by)
    if table.sort_key:
        # The hash lets a hot key be split across range partitions.
        return rows.repartitionByRange(table.sort_key, xxhash64(*table.data_columns))
    return rows


def _with_ids(table: Table, rows: DataFrame, shards: int, first_id: int) -> DataFrame:
    """Assign row ids per task. With a ``time_key``, id order within a file follows day order.

    Ids are generated in the write tasks, each of which commits its output only once, so a retry
    cannot produce duplicate ids.
    """
    if table.time_key:
        # A single numeric sort key is much faster and leaves little work for the writer's own sort.
        shard_day = _shard_column(table, shards).cast("bigint") * 2**28 + col(
            EPOCH_DAY.name
        )
        # Rows with the same key and day are similar, so they compress better when adjacent.
        key_hash = pmod(xxhash64(table.shard_key), 2**16) if table.shard_key else 0
        rows = rows.sortWithinPartitions(shard_day * 2**16 + key_hash)
    return rows.withColumn(table.identity, monotonically_increasing_id() + first_id)


def _write_buckets(
    table: Table, rows: DataFrame, levels: list[str], shards: int, folder: str
) -> None:
    # Spark requires a table for bucketed writes. It is external, so dropping it keeps the files.
    temp_table = f"playmart_load_{uuid.uuid4().hex}"
    writer = rows.write.format("parquet").partitionBy(*levels).option("path", folder)
    writer = writer.option("compression", "zstd")
    writer = writer.bucketBy(shards, table.shard_key).sortBy(
        table.sort_key or table.shard_key
    )
    try:
        writer.saveAsTable(temp_table)
    finally:
        rows.sparkSession.sql(f"DROP TABLE IF EXISTS {temp_table}")


def write_load(
    table: Table,
    table_folder: str,
    validated_df: DataFrame,
    shards: int,
    first_id: int,
    sharded: bool = False,
) -> str:
    """Write validated rows as a new load in the table's layout and return the load id.

    If the identity column is missing, ids are generated starting at ``first_id``. Input that is
    already ``sharded``, with few shards per task, is written without another shuffle.
    """
    load_id = uuid.uuid4().hex
    folder = get_load_folder(table_folder, load_id)
    rows = _select_stored_columns(table, validated_df)
    if not (sharded and table.shard_key):
        rows = _repartition_for_write(table, rows, shards)
    if table.identity and table.identity not in validated_df.columns:
        rows = _with_ids(table, rows, shards, first_id)

    partition_columns = [name for name in (_VERDICT, table.partition_by) if name]
    if table.shard_key:
        _write_buckets(table, rows, partition_columns, shards, folder)
    else:
        sort_column = table.sort_key or (EPOCH_DAY.name if table.time_key else None)
        sorted_df = (
            rows.sortWithinPartitions(*partition_columns, sort_column)
            if sort_column
            else rows
        )
        sorted_df.write.partitionBy(*partition_columns).parquet(folder)
    return load_id


def inspect_load(
    spark: SparkSession, table: Table, table_folder: str, load_id: str
) -> tuple[list[Segment], list[Segment]]:
    """Scan the files a load actually wrote and return its accepted and rejected segments."""
    partition = col(table.partition_by) if table.partition_by else typed_null("string")
    identity = col(table.identity) if table.identity else typed_null("bigint")
    segment_stats_df = (
        spark.read.schema(to_schema_ddl((*table.fields, EPOCH_DAY, Field(_VERDICT))))
        .parquet(get_load_folder(table_folder, load_id))
        .groupBy(_VERDICT, partition.cast("string").alias("partition"))
        .agg(
            count("*").alias("rows"),
            F.max(identity).alias("last_id"),
            F.min(EPOCH_DAY.name).alias("first_day"),
            F.max(EPOCH_DAY.name).alias("last_day"),
        )
    )
    segments = [Segment(load_id, **row.asDict()) for row in segment_stats_df.collect()]
    return (
        [segment for segment in segments if segment.verdict == _ACCEPTED],
        [segment for segment in segments if segment.verdict == _REJECTED],
    )


def get_shard_sizes(
    spark: SparkSession, table: Table, table_folder: str, segments: Iterable[Segment]
) -> Counter[int]:
    """Return the size in bytes of each shard across ``segments``."""
    sizes: Counter[int] = Counter()
    for segment in segments:
        for file in filesystem.walk(spark, segment.path(table, table_folder), "part-"):
            sizes[int(re.search(SHARD_FILE_PATTERN, file.path)[1])] += file.size
    return sizes
