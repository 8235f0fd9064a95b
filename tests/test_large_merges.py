"""Test the digest-based anti join between a large batch and a stored table."""

from __future__ import annotations

from playmart.operators import joins
from tests.support import assert_same_rows, get_final_plan, settings, shuffles


def test_large_batch_is_not_shuffled_when_few_rows_already_exist(spark):
    batch_df = spark.range(1_100_000)
    stored_df = spark.range(-20_000, 10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        new_df = joins.anti_join_by_digest(
            batch_df, 1_100_000, stored_df, ["id"]
        ).filter("id < 12")
        assert not shuffles(get_final_plan(new_df))
    assert_same_rows(new_df, [(10,), (11,)])
