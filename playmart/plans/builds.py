"""Jobs that write the star schema tables, and reports on the stored data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    every,
    isnull,
    lag,
    lit,
    regexp_extract,
)

from playmart.concurrency import run_concurrently
from playmart.functions.aggregates import total
from playmart.operators.joins import skew_join
from playmart.plans.star import StarSchema
from playmart.warehouse.layout import SHARD_FILE_PATTERN, can_shard_in_one_shuffle
from playmart.warehouse.state import Commit, IdempotencyKey
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import STAGING_EVENTS, STAGING_SONGS, STAR_TABLES, Table


class StrictBuildResult(NamedTuple):
    """Result of a strict table build, with status 'committed', 'failed' or 'skipped'."""

    table_name: str
    status: str
    bad_rows: int | None
    stored_rows: int

    def __str__(self) -> str:
        error_suffix = f" on {self.bad_rows} bad rows" if self.bad_rows else ""
        return f"{self.table_name} {self.status}{error_suffix}"


def read_staged_star(warehouse: Warehouse, true_weekday: bool = False) -> StarSchema:
    """Return the star schema derived from the warehouse's staging tables."""
    return StarSchema(
        warehouse.read(STAGING_EVENTS), warehouse.read(STAGING_SONGS), true_weekday
    )


def build_table(
    warehouse: Warehouse,
    star: StarSchema,
    table: Table,
    strict: bool = False,
    mark: IdempotencyKey | None = None,
) -> Commit:
    """Append one table of ``star`` without deduplicating against existing rows."""
    num_shards = warehouse.state(table).shards
    candidates_df = star.candidates(table, num_shards)
    return warehouse.append(
        table,
        candidates_df,
        strict=strict,
        mark=mark,
        sharded=can_shard_in_one_shuffle(num_shards),
    )


def build_tables(
    warehouse: Warehouse, star: StarSchema, tables: Sequence[Table] = STAR_TABLES
) -> dict[Table, Commit]:
    """Append to the star schema tables concurrently. They are independent and commit separately."""
    tasks = (partial(build_table, warehouse, star, table) for table in tables)
    return dict(zip(tables, run_concurrently(warehouse.spark, *tasks)))


def build_strictly(
    warehouse: Warehouse, star: StarSchema, keep_going: bool
) -> list[StrictBuildResult]:
    """Append to each table only if all of its candidate rows are valid.

    Unless ``keep_going`` is set, builds run sequentially and those after a failure are skipped.
    A failure never rolls back an earlier commit.
    """

    def make_result(
        table: Table, status: str, bad_rows: int | None
    ) -> StrictBuildResult:
        return StrictBuildResult(
            table.name, status, bad_rows, warehouse.state(table).stored_rows
        )

    def try_build(table: Table) -> StrictBuildResult:
        # Fail fast: the strict write would also fail, but only after writing unused files.
        if bad_rows := star.refused(table).count():
            return make_result(table, "failed", bad_rows)
        build_table(warehouse, star, table, strict=True)
        return make_result(table, "committed", 0)

    if keep_going:
        return run_concurrently(
            warehouse.spark, *(partial(try_build, table) for table in STAR_TABLES)
        )
    results: list[StrictBuildResult] = []
    for table in STAR_TABLES:
        has_failure = any(result.status == "failed" for result in results)
        results.append(
            make_result(table, "skipped", None) if has_failure else try_build(table)
        )
    return results


def describe_tables(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Count stored rows, rejected rows, distinct sort keys and null cells for each table."""

    def describe_table(table: Table) -> DataFrame:
        null_cells = sum(isnull(name).cast("int") for name in table.columns)
        return warehouse.read(table).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("stored_rows"),
            lit(warehouse.state(table).rejected_rows)
            .cast("bigint")
            .alias("rejected_rows"),
            count_distinct(table.sort_key).alias("distinct_keys"),
            total(null_cells).alias("null_cells"),
        )

    return reduce(DataFrame.unionByName, map(describe_table, tables))


def describe_user_shards(facts_df: DataFrame) -> DataFrame:
    """Report the sharding and sort order of the fact table's files, with one row per user.

    ``facts_df`` must be a direct scan of the table. A file's shard is the bucket number in its
    name, and a file is sorted if its ids are strictly increasing. The writer splits large shards,
    so no file is too large for one task.
    """
    positioned_df = facts_df.selectExpr(
        "*", "_metadata.file_name AS file", "_metadata.row_index AS row_index"
    )
    previous_id = lag("songplay_id").over(
        Window.partitionBy("file").orderBy("row_index")
    )
    files_df = (
        positioned_df.withColumn("falls", previous_id >= col("songplay_id"))
        .groupBy("file")
        .agg((count_if("falls") == 0).alias("rises"))
        .withColumn("shard", regexp_extract("file", SHARD_FILE_PATTERN, 1).cast("int"))
    )
    session_counts = positioned_df.groupBy("user_id", "session_id", "file").count()
    return (
        skew_join(session_counts, files_df, ["file"])
        .groupBy("user_id")
        .agg(
            F.min("shard").alias("shard"),
            count_distinct("shard").cast("int").alias("shards_holding"),
            every("rises").alias("in_order"),
            F.sum("count").alias("facts"),
            count_distinct("session_id").alias("sessions"),
        )
    )
