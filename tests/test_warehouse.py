"""Tests for warehouse commits, validation, IDs, file layout, statistics and maintenance."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from playmart.plans.builds import build_table, describe_user_shards
from playmart.plans.star import StarSchema
from playmart.session import create_small_dataframe
from playmart.sources.snapshot import Snapshot
from playmart.warehouse import statistics
from playmart.warehouse.catalog import ForeignTableError
from playmart.warehouse.journal import ConcurrentCommitError, Journal
from playmart.warehouse.maintenance import compact, list_unused_folders
from playmart.warehouse.state import IdempotencyKey, OutOfOrderError
from playmart.warehouse.store import MissingTableError, RejectedRowsError, Warehouse
from playmart.warehouse.tables import SONGPLAYS, USERS, Field, Table, to_schema_ddl
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    assert_valid_ids,
    get_final_plan,
    settings,
    stopping_before_commit,
)

NOTES_TABLE = Table(
    "notes", (Field("number", "int", required=True), Field("text", max_bytes=4))
)
DAYS_TABLE = Table(
    "days",
    (Field("day", "date", required=True), Field("text")),
    partition_by="day",
    time_key="day",
)


def create_notes_df(spark, *rows: tuple) -> DataFrame:
    return create_small_dataframe(spark, rows, "number string, text string")


def facts(spark, row_count: int) -> DataFrame:
    """Generate distinct fact rows, skewed so that about a third belong to one user."""
    return spark.range(0, row_count, numPartitions=8).select(
        lit(datetime(2025, 1, 1)).cast("timestamp_ntz").alias("start_time"),
        expr("string(if(id % 3 = 0, 0, id % 50)) AS user_id"),
        expr("string(id) AS session_id"),
        *(
            lit("x").alias(name)
            for name in SONGPLAYS.data_columns[2:]
            if name != "session_id"
        ),
    )


def list_accepted_files(warehouse: Warehouse, table: Table) -> list[Path]:
    return sorted(Path(warehouse.folder(table)).glob("*/verdict=accepted/*.parquet"))


def test_create_and_drop_are_idempotent(spark, warehouse):
    warehouse.create(NOTES_TABLE)
    warehouse.append(NOTES_TABLE, create_notes_df(spark, ("1", "a")))
    warehouse.create(NOTES_TABLE)
    assert warehouse.read(NOTES_TABLE).collect() == [(1, "a")]
    warehouse.drop(NOTES_TABLE, NOTES_TABLE)
    with pytest.raises(MissingTableError):
        warehouse.read(NOTES_TABLE)
    warehouse.create(NOTES_TABLE)
    assert warehouse.read(NOTES_TABLE).isEmpty()


def test_invalid_rows_are_quarantined_with_reason_and_raw_record(spark, warehouse):
    warehouse.create(NOTES_TABLE)
    notes_df = create_notes_df(
        spark, ("1", "éé"), ("2", "ééx"), (None, "a"), ("x", "too long")
    )
    commit = warehouse.append(NOTES_TABLE, notes_df)
    assert (commit.stored_rows, commit.rejected_rows) == (1, 3)
    assert warehouse.read(NOTES_TABLE).collect() == [(1, "éé")]
    rejected_rows = warehouse.rejected(NOTES_TABLE).collect()
    assert {
        (reason, column, *json.loads(raw).values())
        for reason, column, raw in rejected_rows
    } == {
        ("too_long", "text", "2", "ééx"),
        ("missing_value", "number", "a"),
        ("bad_value", "number", "x", "too long"),
    }


def test_strict_write_fails_atomically(spark, warehouse):
    warehouse.create(NOTES_TABLE)
    warehouse.append(NOTES_TABLE, create_notes_df(spark, ("1", "a")), strict=True)
    state_before = warehouse.state(NOTES_TABLE)
    with pytest.raises(RejectedRowsError) as exc_info:
        warehouse.append(
            NOTES_TABLE, create_notes_df(spark, ("2", "b"), (None, "c")), strict=True
        )
    assert exc_info.value.bad_rows == exc_info.value.rejected.count() == 1
    assert warehouse.state(NOTES_TABLE) == state_before


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, warehouse):
    warehouse.create(NOTES_TABLE)
    warehouse.append(NOTES_TABLE, create_notes_df(spark, ("1", "a")))
    failing_df = spark.range(0, 8, numPartitions=8).selectExpr(
        "id AS number", "if(id < 7, 'a', raise_error('disk full')) AS text"
    )
    with pytest.raises(PySparkException):
        warehouse.replace(NOTES_TABLE, failing_df)
    with stopping_before_commit(NOTES_TABLE), pytest.raises(SimulatedCrash):
        warehouse.replace(NOTES_TABLE, create_notes_df(spark, ("2", "b")))
    assert warehouse.read(NOTES_TABLE).collect() == [(1, "a")]


def test_task_retries_do_not_duplicate_rows_or_ids(spark, warehouse):
    def fail_on_first_attempt(batches):
        from pyspark import TaskContext

        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    table = Table(
        "tickets", (Field("ticket", "bigint"), Field("id", "bigint")), identity="ticket"
    )
    warehouse.create(table)
    flaky_df = spark.range(0, 50_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    assert warehouse.append(table, flaky_df).stored_rows == 50_000
    assert_valid_ids(warehouse.read(table), "ticket")
    assert_valid_ids(warehouse.read(table), "id")


def test_reads_have_snapshot_isolation(spark, warehouse):
    warehouse.create(NOTES_TABLE)
    warehouse.append(NOTES_TABLE, create_notes_df(spark, ("1", "a")))
    snapshot_df = warehouse.read(NOTES_TABLE)
    warehouse.replace(NOTES_TABLE, snapshot_df.withColumn("text", lit("b")))
    assert (snapshot_df.collect(), warehouse.read(NOTES_TABLE).collect()) == (
        [(1, "a")],
        [(1, "b")],
    )


def test_idempotency_key_prevents_duplicate_writes(spark, warehouse):
    warehouse.create(NOTES_TABLE)
    keys = [
        IdempotencyKey("a", 1),
        IdempotencyKey("a", 1),
        IdempotencyKey("b", 1),
        IdempotencyKey("a", 2),
    ]
    for number, key in enumerate(keys):
        warehouse.append(
            NOTES_TABLE, create_notes_df(spark, (str(number), None)), mark=key
        )
    with pytest.raises(OutOfOrderError, match="a 0 comes after a 2"):
        warehouse.append(
            NOTES_TABLE,
            create_notes_df(spark, ("9", None)),
            mark=IdempotencyKey("a", 0),
        )
    assert_same_rows(warehouse.read(NOTES_TABLE).select("number"), [(0,), (2,), (3,)])


def test_concurrent_commit_to_same_version_raises(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal [1]"))
    journal.record(0, {"writer": 1})
    with pytest.raises(ConcurrentCommitError):
        journal.record(0, {"writer": 2})
    assert journal.latest() == (1, {"writer": 1})


def test_journal_returns_latest_entry_for_any_entry_count(spark, tmp_path):
    writer = Journal(spark, str(tmp_path))
    lagging_reader = Journal(spark, str(tmp_path))
    for version in range(1, 20):
        writer.record(version - 1, {"number": version})
        assert Journal(spark, str(tmp_path)).latest() == (version, {"number": version})
        if version % 6 == 0:
            assert (
                lagging_reader.latest()
                == writer.latest()
                == (version, {"number": version})
            )


def test_ids_of_deleted_rows_are_not_reused(spark, warehouse):
    warehouse.create(SONGPLAYS)
    warehouse.append(SONGPLAYS, facts(spark, 20))
    first_load_df = warehouse.read(SONGPLAYS)
    warehouse.replace(SONGPLAYS, facts(spark, 0))
    warehouse.append(SONGPLAYS, facts(spark, 20))
    assert_valid_ids(first_load_df.union(warehouse.read(SONGPLAYS)), "songplay_id")


def test_fact_file_count_is_independent_of_broadcast_threshold(spark, folders):
    def build_and_count_files(threshold: int) -> int:
        warehouse = Warehouse.temporary(spark, SONGPLAYS)
        spark_conf = {
            "spark.sql.autoBroadcastJoinThreshold": threshold,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
        with settings(spark, spark_conf):
            build_table(
                warehouse,
                StarSchema.of(Snapshot(spark, folders["realistic"])),
                SONGPLAYS,
            )
        return len(list_accepted_files(warehouse, SONGPLAYS))

    assert build_and_count_files(-1) == build_and_count_files(2**30) <= 64


def test_skewed_user_is_split_across_files_within_one_shard(spark, warehouse):
    warehouse.create(SONGPLAYS)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        warehouse.append(SONGPLAYS, facts(spark, 90_000))
    user_shards_df = describe_user_shards(warehouse.read(SONGPLAYS))
    assert user_shards_df.filter(
        "shards_holding != 1 OR NOT in_order OR shard > 3"
    ).isEmpty()
    max_file_rows = max(
        pq.read_metadata(file).num_rows
        for file in list_accepted_files(warehouse, SONGPLAYS)
    )
    assert max_file_rows < 15_000 < user_shards_df.agg(F.max("facts")).first()[0]


def test_describe_user_shards_detects_invalid_layout(spark, tmp_path):
    ids_by_file = {"a_00001.parquet": [1, 2], "b_00002.parquet": [4, 3]}
    for file_name, ids in ids_by_file.items():
        rows = zip(ids, ["both", file_name[0]], ["s", "s"])
        df = create_small_dataframe(
            spark, rows, "songplay_id bigint, user_id string, session_id string"
        )
        pq.write_table(df.toArrow(), tmp_path / file_name)
    assert_same_rows(
        describe_user_shards(spark.read.parquet(str(tmp_path))),
        [
            ("both", 1, 2, False, 2, 1),
            ("a", 1, 1, True, 1, 1),
            ("b", 2, 1, False, 1, 1),
        ],
    )


def test_dimension_is_sorted_within_and_across_files(spark, warehouse):
    warehouse.create(USERS)
    users_df = spark.range(500).select(
        *(expr(f"string(hash(id)) AS {c}") for c in USERS.columns)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        warehouse.append(USERS, users_df)
    files = list_accepted_files(warehouse, USERS)
    keys = [key for file in files for key in pq.read_table(file)["user_id"].to_pylist()]
    assert len(files) > 1 and len(keys) == 500 and keys == sorted(keys)


def test_day_partitions_are_read_and_replaced_independently(spark, warehouse):
    warehouse.create(DAYS_TABLE)
    rows = [(date(1970, 1, day), "a") for day in (1, 2, 3)]
    warehouse.append(
        DAYS_TABLE,
        create_small_dataframe(
            spark, [*rows, (None, "b")], to_schema_ddl(DAYS_TABLE.fields)
        ),
    )
    second_day_df = warehouse.read_days(DAYS_TABLE, [1])
    assert second_day_df.collect() == rows[1:2] and len(second_day_df.inputFiles()) == 1
    warehouse.replace(
        DAYS_TABLE,
        second_day_df.union(second_day_df),
        lambda segment: segment.first_day == 1,
    )
    assert_same_rows(warehouse.read(DAYS_TABLE), rows + rows[1:2])


def test_facts_are_sorted_by_day_for_parquet_data_skipping(spark, warehouse):
    start_time = expr("start_time + pmod(hash(session_id), 9) * INTERVAL '1' DAY")
    warehouse.create(SONGPLAYS)
    warehouse.append(SONGPLAYS, facts(spark, 900).withColumn("start_time", start_time))
    for file in list_accepted_files(warehouse, SONGPLAYS):
        start_times = pq.read_table(file)["start_time"].to_pylist()
        assert start_times == sorted(start_times)

    epoch_day = (date(2025, 1, 3) - date(1970, 1, 1)).days
    filtered_df = warehouse.read_days(SONGPLAYS, [epoch_day, epoch_day + 5])
    assert f"In(epoch_day, [{epoch_day},{epoch_day + 5}])" in get_final_plan(
        filtered_df
    )
    assert_same_rows(
        filtered_df, warehouse.read(SONGPLAYS).filter("day(start_time) IN (3, 8)")
    )


def test_drop_deletes_current_run_loads_and_leaves_earlier_loads_as_unused(
    spark, warehouse
):
    assert list_unused_folders(warehouse, NOTES_TABLE) == []
    warehouse.create(NOTES_TABLE)
    replaced_commit = warehouse.append(NOTES_TABLE, create_notes_df(spark, ("1", "a")))
    commit_with_rejects = warehouse.append(
        NOTES_TABLE, create_notes_df(spark, ("2", "b"), (None, "bad"))
    )
    warehouse.replace(NOTES_TABLE, create_notes_df(spark, ("3", "c")))
    unused_folders = {
        folder.split("load_id=")[1]
        for folder in list_unused_folders(warehouse, NOTES_TABLE)
    }
    assert unused_folders == {
        replaced_commit.load_id,
        f"{commit_with_rejects.load_id}/verdict=accepted",
    }
    reopened_warehouse = Warehouse(spark, warehouse.location)
    reopened_warehouse.append(NOTES_TABLE, create_notes_df(spark, ("4", "d")))
    reopened_warehouse.drop(NOTES_TABLE)
    assert [
        Path(folder).is_dir() for folder in list_unused_folders(warehouse, NOTES_TABLE)
    ] == [True] * 3


def test_compaction_preserves_rows_and_ids_and_skips_large_loads(spark, warehouse):
    warehouse.create(SONGPLAYS)
    large_commit, _, _ = (
        warehouse.append(SONGPLAYS, facts(spark, count)) for count in (100, 10, 10)
    )
    stream_commit = warehouse.append(
        SONGPLAYS, facts(spark, 10), mark=IdempotencyKey("stream")
    )
    rows_before = warehouse.read(SONGPLAYS).collect()
    compaction_commit = compact(warehouse, SONGPLAYS, small_load_rows=100)
    assert warehouse.state(SONGPLAYS).load_ids == {
        large_commit.load_id,
        stream_commit.load_id,
        compaction_commit.load_id,
    }
    assert_same_rows(warehouse.read(SONGPLAYS), rows_before)
    assert compact(warehouse, SONGPLAYS, small_load_rows=100) is None


def test_statistics_reflect_appends_and_replacements(spark, warehouse):
    def refresh_and_collect_stats() -> list[tuple]:
        statistics.refresh_statistics(warehouse, NOTES_TABLE)
        return sorted(
            row[1:]
            for row in statistics.get_column_statistics(
                warehouse, NOTES_TABLE
            ).collect()
        )

    stats_table = statistics.statistics_table(NOTES_TABLE)
    warehouse.create(NOTES_TABLE)
    warehouse.append(NOTES_TABLE, create_notes_df(spark, ("1", "é"), ("5", None)))
    refresh_and_collect_stats()
    initial_segments = warehouse.state(stats_table).segments
    warehouse.append(NOTES_TABLE, create_notes_df(spark, ("5", "")))
    assert refresh_and_collect_stats() == [
        ("number", 3, 0, 1, 5, None, 2),
        ("text", 3, 1, None, None, 2, 2),
    ]
    assert warehouse.state(stats_table).segments[:1] == initial_segments
    warehouse.replace(NOTES_TABLE, create_notes_df(spark, ("7", None)))
    assert refresh_and_collect_stats() == [
        ("number", 1, 0, 7, 7, None, 1),
        ("text", 1, 1, None, None, None, 0),
    ]


def test_catalog_exposes_committed_rows_and_table_layout(spark):
    warehouse = Warehouse.temporary(
        spark, SONGPLAYS, USERS, DAYS_TABLE, in_catalog=True
    )
    plays_table, users_table, days_table = map(
        warehouse.catalog.name, (SONGPLAYS, USERS, DAYS_TABLE)
    )
    warehouse.append(
        DAYS_TABLE,
        create_small_dataframe(
            spark, [(date(2025, 1, 1), "a")], to_schema_ddl(DAYS_TABLE.fields)
        ),
    )
    warehouse.append(SONGPLAYS, facts(spark, 10))
    warehouse.replace(SONGPLAYS, facts(spark, 300))
    warehouse.append(
        USERS, create_small_dataframe(spark, [("0",) * 5], to_schema_ddl(USERS.fields))
    )
    with stopping_before_commit(SONGPLAYS), pytest.raises(SimulatedCrash):
        warehouse.append(SONGPLAYS, facts(spark, 10))

    assert (spark.table(plays_table).count(), spark.table(days_table).first().day) == (
        300,
        date(2025, 1, 1),
    )
    user_counts_df = spark.sql(
        f"SELECT user_id, count(*) FROM {plays_table} GROUP BY user_id"
    )
    assert "Exchange" not in get_final_plan(user_counts_df)
    joined_df = spark.sql(
        f"SELECT * FROM {plays_table} JOIN {users_table} USING (user_id)"
    )
    assert "BroadcastHashJoin" in get_final_plan(joined_df) and joined_df.count() == 104
    warehouse.drop(SONGPLAYS)
    assert not spark.catalog.tableExists(plays_table) and not list_accepted_files(
        warehouse, SONGPLAYS
    )


def test_group_by_shard_key_avoids_shuffle_unless_shard_is_oversized(spark):
    warehouse = Warehouse.temporary(spark, SONGPLAYS, in_catalog=True)
    warehouse.append(SONGPLAYS, facts(spark, 300).withColumn("user_id", lit("0")))

    def get_group_by_plan() -> str:
        return get_final_plan(
            warehouse.read_sharded(SONGPLAYS).groupBy("user_id").count()
        )

    assert "Exchange" not in get_group_by_plan()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        assert "Exchange" in get_group_by_plan()


def test_optimizer_uses_published_statistics(spark):
    warehouse = Warehouse.temporary(spark, NOTES_TABLE, in_catalog=True)
    warehouse.append(
        NOTES_TABLE, spark.range(1000).selectExpr("id % 50 AS number", "'a' AS text")
    )
    statistics.refresh_statistics(warehouse, NOTES_TABLE)
    with settings(spark, {"spark.sql.cbo.enabled": True}):
        filtered_df = spark.table(warehouse.catalog.name(NOTES_TABLE)).filter(
            "number = 7"
        )
        assert (
            filtered_df._jdf.queryExecution().optimizedPlan().stats().rowCount().get()
            == 20
        )


def test_managed_table_with_same_name_is_not_modified(spark):
    warehouse = Warehouse.temporary(spark, in_catalog=True)
    spark.range(3).write.saveAsTable(warehouse.catalog.name(USERS))
    for operation in (warehouse.drop, warehouse.create):
        with pytest.raises(ForeignTableError):
            operation(USERS)
    assert spark.table(warehouse.catalog.name(USERS)).count() == 3
