"""Test candidate pruning in the nearest-neighbour search."""

from __future__ import annotations

from unittest import mock

from playmart.operators import nearest


def test_points_outside_search_radius_are_pruned_before_ranking(spark):
    points_df = spark.range(900).selectExpr(
        "id", "id DIV 30 / 10 AS latitude", "id % 30 / 10 AS longitude"
    )
    with mock.patch.object(
        nearest, "top_per_group", wraps=nearest.top_per_group
    ) as ranking_spy:
        assert nearest.find_nearest_neighbours(points_df, 5).count() == 4_500
    candidates_df = ranking_spy.call_args_list[1].args[0]
    assert candidates_df.count() < 40 * 900
