"""Test deleting rows from stored tables without shuffling the remaining rows."""

from __future__ import annotations

from pyspark.sql.functions import col

from playmart.plans.removal import remove_rows, filter_by_keys
from playmart.warehouse.tables import Field, Table
from tests.support import assert_same_rows, get_final_plan, sharded_writes, shuffles


def test_remaining_rows_are_rewritten_without_a_shuffle(spark, warehouse, large_tables):
    table = Table(
        "visits", (Field("id", "bigint"), Field("guest", "bigint")), "id", "guest"
    )
    warehouse.create(table)
    warehouse.append(table, spark.range(20_000).withColumn("guest", col("id") % 3))
    with sharded_writes() as plans:
        remove_rows(warehouse, table, col("id"), spark.range(0, 30_000, 7))
    assert list(map(shuffles, plans)) == [[]]
    assert_same_rows(
        warehouse.read(table), [(i, i % 3) for i in range(20_000) if i % 7]
    )


def test_unmatched_keys_are_filtered_before_shuffle(spark, large_tables):
    keys_df = spark.range(-500, 500, 5).selectExpr("int(id)")
    filtered_df = filter_by_keys(
        spark.range(-100, 10_000), col("id"), keys_df.union(keys_df)
    )
    assert "getbit" in get_final_plan(filtered_df).split("Exchange", 1)[1]
    assert_same_rows(filtered_df, [(key,) for key in range(-100, 500, 5)])
