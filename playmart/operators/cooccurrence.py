"""Exact top-k co-occurring items for each item, over baskets of any size.

Pairs in small baskets are counted directly, at a bounded cost per row. Large baskets are never
exploded into item pairs. Instead, items that occur in exactly the same large baskets form an
equivalence class. Large baskets add the same count to every pair drawn from two given classes, so
only the first few items of a class can reach another item's top k without also sharing a small
basket. Medium-sized baskets use whichever strategy is cheaper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    sort_array,
    when,
)

from playmart import scratch
from playmart.functions.digests import set_digest
from playmart.operators.joins import skew_join
from playmart.operators.pairs import symmetrize_pairs, tiled_pairs
from playmart.operators.ranking import top_per_group

SMALL_BASKET_SIZE = 256

# This many baskets form at most 2^10 classes, which are always cheap to pair.
_SMALL_BASKET_COUNT = 10
# Candidate size thresholds for a large basket, as multiples of the small basket size.
_LARGE_BASKET_CUTOFFS = (1, 4, 16, 64)


def _small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    return (
        basket_items.groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
        .selectExpr("items", "posexplode(items) AS (at, first)")
        .selectExpr("first", "explode(slice(items, at + 2, size(items))) AS second")
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return symmetrize_pairs(
        pairs.groupBy("first", "second").agg(count("*").alias("shared"))
    )


def _choose_size_threshold(basket_items: DataFrame, small_basket: int) -> int:
    """Choose the basket ``size`` above which to pair by class, minimizing the number of pairs.

    Each basket can double the number of classes, so including many medium-sized baskets would
    fragment a very large one into single-item classes.
    """
    thresholds = lit([small_basket * factor for factor in _LARGE_BASKET_CUTOFFS])
    exploded = basket_items.withColumn("boundary", explode(thresholds))
    is_large = col("size") > col("boundary")
    effective_size = when(is_large, col("classes")).otherwise(col("size"))
    large_baskets = exploded.filter(is_large)
    classes = large_baskets.groupBy("item", "boundary").agg(
        set_digest("basket").alias("class")
    )
    return (
        skew_join(exploded, classes, ["item", "boundary"], "left")
        .groupBy("boundary", "basket", "size")
        .agg(count_distinct("class").alias("classes"))
        .groupBy("boundary")
        .agg(F.sum(effective_size**2).alias("pairs"))
        .orderBy("pairs", "boundary")
        .first()["boundary"]
    )


def _class_overlaps(basket_items: DataFrame, classes: DataFrame) -> DataFrame:
    """Count the baskets shared by each pair of classes, including each class with itself."""
    class_baskets = (
        skew_join(basket_items, classes, ["item"]).select("basket", "class").distinct()
    )
    inter_class = (
        tiled_pairs(class_baskets, ["basket"], "class")
        .groupBy("first", "second")
        .count()
    )
    intra_class = (
        class_baskets.groupBy("class").count().select("class", "class", "count")
    )
    overlaps = symmetrize_pairs(inter_class).union(intra_class)
    return overlaps.toDF("first_class", "second_class", "in_large")


def _with_large_baskets(
    counts: DataFrame, basket_items: DataFrame, limit: int
) -> DataFrame:
    """Add large-basket counts to ``counts``, including top-k candidates unique to large baskets."""
    classes = scratch.materialize(
        basket_items.groupBy("item").agg(set_digest("basket").alias("class"))
    )
    overlaps = scratch.materialize(_class_overlaps(basket_items, classes))
    first_items, second_items = (
        classes.toDF(side, f"{side}_class") for side in ("first", "second")
    )

    # Keep limit + 1 rows, because an item can appear among its own candidates.
    top_items = top_per_group(
        second_items, ["second_class"], ["second"], limit + 1
    ).drop("position")
    candidates = skew_join(overlaps, top_items, ["second_class"])
    top_candidates = top_per_group(
        candidates, ["first_class"], [desc("in_large"), "second"], limit + 1
    )
    large_basket_pairs = skew_join(first_items, top_candidates, ["first_class"]).filter(
        "first != second"
    )

    counts = skew_join(counts, first_items, ["first"], "left")
    counts = skew_join(counts, second_items, ["second"], "left")
    counts = skew_join(counts, overlaps, ["first_class", "second_class"], "left")
    return (
        counts.selectExpr("first", "second", "shared + zeroifnull(in_large) AS shared")
        .unionByName(
            large_basket_pairs.selectExpr("first", "second", "in_large AS shared")
        )
        .groupBy("first", "second")
        .agg(F.max("shared").alias("shared"))
    )


def _generate_candidate_pairs(
    basket_items: DataFrame, limit: int, small_basket: int
) -> DataFrame:
    """Return ``(first, second, shared)`` for all pairs that could be in an item's top ``limit``."""
    sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_sizes = scratch.materialize(sizes.filter(col("size") > small_basket))
    num_large_baskets = large_sizes.count()
    if not num_large_baskets:
        return _count_pairs(_small_basket_pairs(basket_items))

    with_sizes = scratch.materialize(
        skew_join(basket_items, large_sizes, ["basket"], "left")
    )
    pairs = _small_basket_pairs(with_sizes.filter("size IS NULL"))
    large_baskets = with_sizes.filter("size > 0")
    if num_large_baskets > _SMALL_BASKET_COUNT:
        is_large = col("size") > _choose_size_threshold(large_baskets, small_basket)
        pairs = pairs.union(
            tiled_pairs(large_baskets.filter(~is_large), ["basket"], "item")
        )
        large_baskets = large_baskets.filter(is_large)
    return _with_large_baskets(_count_pairs(pairs), large_baskets, limit)


def top_cooccurring_items(
    basket_items: DataFrame,
    limit: int,
    min_shared: int,
    small_basket: int = SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return each item's top ``limit`` co-occurring items, breaking ties by the smallest item.

    ``basket_items`` is a materialized table of distinct ``(basket, item)`` rows. Returns
    ``(first, second, shared, position)`` for pairs that share at least ``min_shared`` baskets.
    """
    frequent = _generate_candidate_pairs(basket_items, limit, small_basket).filter(
        col("shared") >= min_shared
    )
    return top_per_group(frequent, ["first"], [desc("shared"), "second"], limit)
