"""Tests for reconciling a stored table with its expected rows."""

from __future__ import annotations

from playmart.quality.star_checks import count_row_differences
from playmart.session import create_small_dataframe
from playmart.warehouse.tables import Field, Table
from tests.support import get_final_plan, shuffles


def test_row_diff_shuffles_digests_and_counts_duplicates_and_nulls(spark):
    table = Table("pairs", (Field("one"), Field("other")))
    schema = "one string, other string"
    stored_df = create_small_dataframe(
        spark, [("a", None), ("a", None), ("b", "")], schema
    )
    expected_df = create_small_dataframe(
        spark, [("a", None), (None, "a"), (None, "a"), ("b", None)], schema
    )
    diff_df = count_row_differences(table, stored_df, expected_df)
    assert not any("other" in shuffle for shuffle in shuffles(get_final_plan(diff_df)))
    assert diff_df.collect() == [("pairs", 3, 3, 2)]
    assert count_row_differences(
        table, stored_df, expected_df, each_once=True
    ).collect() == [("pairs", 3, 2, 2)]
