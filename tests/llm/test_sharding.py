from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from playmart.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.corpora import collect_row_counts, make_documents_df, get_executed_plan

SHARDS = [f"s{i}" for i in range(10)]


def test_slot_counts_differ_by_at_most_one():
    assert set(Counter(build_lookup_table(SHARDS, 1009)).values()) == {100, 101}
    assert build_lookup_table(SHARDS, 1009) == build_lookup_table(
        reversed(SHARDS), 1009
    )


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = build_lookup_table(SHARDS)
    after = build_lookup_table(SHARDS[1:])
    n_reassigned = sum(
        old != new for old, new in zip(before, after) if old != SHARDS[0]
    )
    assert n_reassigned < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, size", [(SHARDS, 99), (SHARDS, 7), ([], 7), (SHARDS, 2**31 - 1)]
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError, match="prime number of slots"):
        build_lookup_table(shards, size)


def test_writes_every_row_to_its_assigned_shard(spark, documents, tmp_path):
    docs_df = make_documents_df(spark, documents)
    written_df = write_shards(
        docs_df.withColumn("shard", lit(5)), str(tmp_path / "out"), SHARDS, 1009
    )
    assert collect_row_counts(written_df.drop("slot", "shard")) == collect_row_counts(
        docs_df
    )
    lookup_table = build_lookup_table(SHARDS, 1009)
    assert all(
        lookup_table[slot] == shard
        for slot, shard in collect_row_counts(written_df.select("slot", "shard"))
    )


def test_duplicate_texts_are_distributed_evenly_without_shuffle(spark):
    docs_df = spark.range(20_000).select(
        col("id").alias("doc_id"), lit("same").alias("text")
    )
    sharded_df = assign_shards(docs_df, SHARDS)
    assert "Exchange hashpartitioning" not in get_executed_plan(sharded_df)
    assert all(
        1800 < n_rows < 2200
        for n_rows in collect_row_counts(sharded_df.select("shard")).values()
    )
