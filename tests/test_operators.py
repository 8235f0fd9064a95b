"""Test each operator against a brute-force reference, with low thresholds to cover every branch."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, groupby, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from playmart.operators import cooccurrence, joins, pagerank, ranking, sequences
from playmart.operators.components import connected_components
from playmart.operators.cooccurrence import top_cooccurring_items
from playmart.operators.nearest import find_nearest_neighbours
from playmart.operators.pairs import tiled_pairs
from playmart.operators.similar_sets import choose_lsh_bands, find_similar_sets
from playmart.operators.typos import edit_distance_join
from playmart.session import create_small_dataframe
from tests.support import assert_same_rows, get_final_plan, settings

# Lower the AQE thresholds so that Spark detects skew in a few megabytes of data.
AGGRESSIVE_SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


def group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return groups


def test_skew_join_splits_hot_key_between_aggregations(spark, large_tables):
    key = expr("if(id % 3 = 0, 0, id % 500)")
    skewed_df = spark.range(0, 90_000, numPartitions=8).withColumn("key", key)
    counts_df = spark.range(500).groupBy(col("id").alias("key")).count()
    totals_df = (
        joins.skew_join(skewed_df, counts_df, ["key"])
        .groupBy("key")
        .agg(F.sum("id"), F.sum("count"))
    )
    with settings(spark, AGGRESSIVE_SKEW_JOIN_SETTINGS):
        assert "skew=true" in get_final_plan(totals_df)
    assert sum(row[2] for row in totals_df.collect()) == 90_000


def test_small_side_is_broadcast(spark):
    large_df, small_df = (spark.range(size).toDF("key") for size in (100_000, 10))
    assert "BroadcastHashJoin" in get_final_plan(
        joins.skew_join(large_df, small_df, ["key"])
    )


def test_anti_joins_treat_nulls_as_equal(spark):
    stored_df = create_small_dataframe(
        spark, [(1, None), (2, "b"), (2, "b")], "a bigint, b string"
    )
    batch_df = create_small_dataframe(
        spark, [(1, None), (1, ""), (None, "b"), (2, "b")], "a int, b string"
    )
    assert_same_rows(
        joins.null_safe_anti_join(batch_df, stored_df, ["a", "b"]),
        [(1, ""), (None, "b")],
    )
    for row_count in (4, 10**9):
        new_df = joins.anti_join_by_digest(batch_df, row_count, stored_df, ["a", "b"])
        assert_same_rows(new_df, [(1, ""), (None, "b")])


def test_greatest_and_least_per_group_rank_nulls_last(spark):
    df = create_small_dataframe(
        spark, [(1, None, 9), (1, "a", 1), (1, "a", None)], "k int, a string, b int"
    )
    assert ranking.greatest_per_group(df, ["k"], ["a", "b"]).collect() == [(1, "a", 1)]
    assert ranking.least_per_group(df, ["k"], ["a", "b"]).collect() == [(1, "a", 1)]


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(0, 1000, numPartitions=4).withColumn("key", col("id") % 2)
    top_df = ranking.top_per_group(df, ["key"], [desc("id")], 2)
    assert "row_number(), 2, Partial" in get_final_plan(top_df)
    assert_same_rows(top_df, [(999, 1, 1), (997, 1, 2), (998, 0, 1), (996, 0, 2)])


def test_global_row_number_is_contiguous_across_partitions(spark):
    values = [None, *(str(number) for number in range(3000))]
    df = create_small_dataframe(
        spark, ((value,) for value in reversed(values)), "text string"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = ranking.with_global_row_number(df.repartition(5), ["text"], "n")
        assert_same_rows(numbered_df, enumerate([None, *sorted(values[1:])]))


@pytest.fixture
def timed_rows() -> list[tuple]:
    rng = random.Random(1)
    rows = {
        (rng.randrange(4), rng.randrange(-60, 60), rng.choice("aab"))
        for _ in range(200)
    }
    return sorted(rows)


def test_next_row_is_found_across_time_blocks(spark, timed_rows):
    df = create_small_dataframe(spark, timed_rows, "key int, ts bigint, label string")
    expected = [
        (key, *row, next_row)
        for key, sorted_rows in group_by_key(sorted(timed_rows)).items()
        for row, next_row in zip(sorted_rows, [*sorted_rows[1:], None])
    ]
    actual_df = sequences.with_next_row(df, ["key"], ["label"], block_ms=7)
    assert_same_rows(actual_df.select("key", "ts", "label", "next"), expected)


def test_next_timestamp_skips_ties(spark, timed_rows):
    df = create_small_dataframe(spark, timed_rows, "key int, ts bigint, label string")
    rows_by_key = group_by_key(timed_rows)
    expected = [
        (
            key,
            ts,
            label,
            min(
                (other_ts for other_ts, _ in rows_by_key[key] if other_ts > ts),
                default=None,
            ),
        )
        for key, ts, label in timed_rows
    ]
    actual_df = sequences.with_next_timestamp(df, ["key"], block_ms=7)
    assert_same_rows(actual_df.select("key", "ts", "label", "next_ts"), expected)


@pytest.mark.parametrize("block_ms", [1, 7, 1000])
def test_as_of_join_forward_fills_latest_change_across_time_blocks(
    spark, timed_rows, block_ms
):
    changes = [
        (0, -30, "x"),
        (0, 5, "y"),
        (0, 5, "z"),
        (1, 50, None),
        (2, -99, "x"),
        (9, 0, "x"),
    ]
    changes.append((*timed_rows[-3][:2], "at the same time"))
    changes_by_key = group_by_key(changes)
    rows_with_duplicates = timed_rows + timed_rows[:5]
    expected = [
        (
            key,
            ts,
            label,
            max(
                (change for change in changes_by_key[key] if change[0] <= ts),
                default=None,
            ),
        )
        for key, ts, label in rows_with_duplicates
    ]
    actual_df = sequences.as_of_join(
        create_small_dataframe(
            spark, rows_with_duplicates, "key int, ts bigint, label string"
        ),
        create_small_dataframe(spark, changes, "key int, ts bigint, label string"),
        ["key"],
        block_ms,
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("block_ms", [1, 7, 1000])
def test_periods_span_time_blocks(spark, timed_rows, block_ms):
    unique_rows = list(
        {(key, ts): (key, ts, label) for key, ts, label in timed_rows}.values()
    )
    expected = []
    for key, sorted_rows in group_by_key(sorted(unique_rows)).items():
        starts = [next(run) for _, run in groupby(sorted_rows, key=lambda row: row[1])]
        ends = [ts for ts, _ in starts[1:]] + [None]
        for period, ((ts, label), end) in enumerate(zip(starts, ends), start=1):
            expected.append((key, period, label, ts, end))
    df = create_small_dataframe(spark, unique_rows, "key int, ts bigint, label string")
    assert_same_rows(
        sequences.collapse_into_periods(df, ["key"], "label", block_ms), expected
    )


def test_as_of_join_distributes_single_hour_hot_key_across_partitions(
    spark, large_tables
):
    df = spark.range(0, 80_000, numPartitions=4).selectExpr(
        "1 AS key", "id % 3600 * 1000 AS ts"
    )
    changes_df = create_small_dataframe(
        spark, [(1, 0, "a")], "key int, ts bigint, label string"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        joined_df = sequences.as_of_join(df, changes_df, ["key"]).filter(
            "change.label = 'a'"
        )
        rows_per_task = dict(
            joined_df.groupBy(spark_partition_id()).count().collect()
        ).values()
    assert sum(rows_per_task) == 80_000 and max(rows_per_task) < 15_000


def test_tiled_pairs_emits_each_pair_once_per_group(spark):
    groups = {"large": range(30), "small": range(2), "single": range(1)}
    members = [(group, item) for group, items in groups.items() for item in items]
    pairs_df = tiled_pairs(
        create_small_dataframe(spark, members, "name string, item int"),
        ["name"],
        "item",
        4,
    )
    assert_same_rows(
        pairs_df, [pair for items in groups.values() for pair in combinations(items, 2)]
    )


def top_three_cooccurrences(baskets: list) -> list[tuple]:
    """Return the top three co-occurring items for each item, excluding pairs seen only once."""
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    candidates_by_item = group_by_key(
        (first, -n, second) for (first, second), n in pair_counts.items() if n > 1
    )
    return [
        (first, second, -negated_count, position)
        for first, candidates in candidates_by_item.items()
        for position, (negated_count, second) in enumerate(
            sorted(candidates)[:3], start=1
        )
    ]


@pytest.mark.parametrize("small_basket", [1, 6, 100])
def test_top_cooccurring_items_are_exact_for_any_basket_size(spark, small_basket):
    rng = random.Random(2)
    baskets = [
        rng.sample(range(40), size) for size in [35, 30, 20] + [1, 2, 3, 5, 6] * 8
    ]
    members = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    top_df = top_cooccurring_items(
        create_small_dataframe(spark, members, "basket int, item int"),
        3,
        2,
        small_basket,
    )
    assert_same_rows(
        top_df.select("first", "second", "shared", "position"),
        top_three_cooccurrences(baskets),
    )


def test_huge_basket_skips_pair_expansion_despite_many_medium_baskets(
    spark, monkeypatch
):
    rng, pair_counts = random.Random(3), []

    def tiled_pairs_spy(*args):
        pairs_df = tiled_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(cooccurrence, "tiled_pairs", tiled_pairs_spy)
    baskets = [range(400), *(rng.sample(range(400), 20) for _ in range(40))]
    members = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    top_df = top_cooccurring_items(
        create_small_dataframe(spark, members, "basket int, item int"),
        3,
        2,
        small_basket=8,
    )
    assert_same_rows(
        top_df.select("first", "second", "shared", "position"),
        top_three_cooccurrences(baskets),
    )
    assert sum(pair_counts) == 40 * 20 * 19 // 2


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = range(3000)
    hub = range(5000, 5400)
    pair = (9000, 9001)
    edges = [
        *zip(chain, chain[1:]),
        *((hub[0], spoke) for spoke in hub[1:]),
        pair,
        pair[::-1],
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        labels = connected_components(
            create_small_dataframe(spark, edges, "first int, second int")
        ).collect()
    components = group_by_key((component, node) for node, component in labels)
    actual = [sorted(node for (node,) in nodes) for nodes in components.values()]
    assert sorted(actual) == [list(chain), list(hub), list(pair)]


def test_connected_components_is_empty_without_edges(spark):
    assert connected_components(
        create_small_dataframe(spark, [], "first string, second string")
    ).isEmpty()


@pytest.mark.parametrize("moves_per_row", [3, 1000])
def test_pagerank_solves_the_linear_system(spark, monkeypatch, moves_per_row):
    monkeypatch.setattr(pagerank, "_MOVES_PER_ROW", moves_per_row)
    rng, num_nodes = random.Random(4), 14
    weights = np.zeros((num_nodes, num_nodes), dtype=int)
    for _ in range(40):
        source, target = rng.sample(range(9), 2)
        weights[source, target] += rng.randrange(1, 9)
    # Include a dangling node, a cycle with no outgoing edges and two isolated nodes.
    weights[0, 9] = weights[1, 10] = weights[10, 11] = weights[11, 10] = 2
    row_sums = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        row_sums > 0, weights / np.maximum(row_sums, 1), 1 / num_nodes
    )
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )

    edges = [(*map(int, edge), int(weights[edge])) for edge in zip(*weights.nonzero())]
    ranks_df = pagerank.pagerank(
        spark.range(num_nodes).toDF("node"),
        create_small_dataframe(
            spark, edges, "source bigint, target bigint, weight bigint"
        ),
    )
    _, in_weights, out_weights, scores = zip(*sorted(ranks_df.collect()))
    assert (list(in_weights), list(out_weights)) == (
        list(weights.sum(axis=0)),
        list(weights.sum(axis=1)),
    )
    assert list(scores) == pytest.approx(list(expected), abs=1e-8)


def test_find_similar_sets_has_no_false_positives_and_high_recall(spark):
    rng = random.Random(6)
    base_sets = [set(rng.sample(range(400), 20)) for _ in range(25)]
    sets = [
        set(rng.sample(sorted(base_set), rng.randrange(12, 21)))
        for base_set in base_sets * 4
    ]
    sets += [sets[0], sets[0], {1, 2}, {1, 2}]
    expected = {
        (left_id, right_id): (len(left & right), len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(enumerate(sets), 2)
        if min(len(left), len(right)) >= 3
        and 2 * len(left & right) >= len(left | right)
    }
    members = [
        (owner, element) for owner, elements in enumerate(sets) for element in elements
    ]
    actual = find_similar_sets(
        create_small_dataframe(spark, members, "owner int, element int"), 0.5, 3
    ).collect()
    assert all(expected[row[:2]] == row[2:] for row in actual)
    assert len(actual) == len({row[:2] for row in actual}) >= 0.97 * len(expected) > 100


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_lsh_bands_bound_false_negative_rate(threshold):
    rng = random.Random(3)
    bands = choose_lsh_bands(threshold, miss_rate=0.01, width=5)
    trials = ({i for i in range(96) if rng.random() < threshold} for _ in range(5000))
    assert (
        sum(
            not any(map(matching_hashes.issuperset, bands))
            for matching_hashes in trials
        )
        <= 75
    )


def test_nearest_neighbours_match_brute_force_for_dense_sparse_and_boundary_points(
    spark,
):
    rng = random.Random(5)
    coords = [(48.0, 11.0)] * 30 + [
        (90.0, 0.0),
        (89.9, 170.0),
        (-90.0, 5.0),
        (0.0, 180.0),
    ]
    coords += [(rng.uniform(-1, 1), rng.choice([-179.9, 179.9])) for _ in range(10)]
    coords += [(48 + rng.gauss(0, 1e-4), 11 + rng.gauss(0, 1e-4)) for _ in range(40)]
    coords += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)]

    def to_unit_vector(lat: float, lon: float) -> tuple[float, ...]:
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    vectors = [to_unit_vector(*map(math.radians, coord)) for coord in coords]
    expected = []
    for point_id, vector in enumerate(vectors):
        metres = (
            round(2 * 6_371_000 * math.asin(math.dist(vector, other) / 2))
            for other in vectors
        )
        ranked = [
            i for _, i in sorted(zip(metres, range(len(coords)))) if i != point_id
        ]
        expected += [
            (point_id, rank, neighbour_id)
            for rank, neighbour_id in enumerate(ranked[:5], start=1)
        ]
    rows = [(i, *coord) for i, coord in enumerate(coords)]
    points_df = create_small_dataframe(
        spark, rows, "id int, latitude double, longitude double"
    )
    assert_same_rows(find_nearest_neighbours(points_df, 5).drop("metres"), expected)


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, start=1):
        previous_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            substitution_cost = previous_costs[column] + (source_char != target_char)
            costs.append(
                min(substitution_cost, previous_costs[column + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


@pytest.mark.parametrize("small_bucket", [12, 1000])
def test_edit_distance_join_finds_all_pairs_within_two_edits(spark, small_bucket):
    rng = random.Random(8)

    def generate_texts() -> set[tuple[int, str]]:
        """Generate keyed strings with a small alphabet and shared prefixes to get many near matches."""
        words = ("".join(rng.choices("ab😀", k=rng.randrange(7))) for _ in range(220))
        return {
            (rng.choice([0, 0, 0, 1]), rng.choice(["{}", "No. {}"]).format(w))
            for w in words
        }

    misspelt = generate_texts()
    known = generate_texts()
    distances = (
        (key, text, title, edit_distance(text, title))
        for key, text in misspelt
        for known_key, title in known
        if key == known_key
    )
    matches_df = edit_distance_join(
        create_small_dataframe(spark, misspelt, "key int, text string"),
        create_small_dataframe(spark, known, "key int, title string"),
        ["key"],
        "text",
        "title",
        small_bucket,
    )
    actual_df = matches_df.select("key", "text", "title", "distance").distinct()
    assert_same_rows(actual_df, [pair for pair in distances if pair[-1] <= 2])
