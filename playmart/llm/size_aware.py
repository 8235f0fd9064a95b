"""Size-aware candidate generation for a Jaccard similarity join (Deng, Tao and Li, SIGMOD 2018).

With elements sorted by ascending frequency, two similar sets share at least one element in their
prefixes, and at least two if the prefixes are extended by one. A *small* set enumerates the
two-element subsets of its extended prefix: there are few of them, and their posting lists are short
even when the individual elements are frequent. A *large* set would have too many subsets, so it
scans the posting lists of single elements instead. The size boundary is chosen by estimated cost.

In both cases a set is indexed as *postings* in lists keyed by ``signature``. A posting's ``reach``
is the maximum size of a set that could still be similar if this is their first shared signature.
Sets with the same ``label`` are already known to be connected and are never paired.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from playmart.operators.joins import skew_join, splittable_join

LABELS_PER_TILE = 512


def min_overlap(percent: int) -> Column:
    """Return the minimum overlap between a set of ``size`` elements and any similar set."""
    return call_function("div", col("size") * percent + 99, lit(100))


def build_prefixes(elements: DataFrame, percent: int) -> DataFrame:
    """Compute each set's ``n_shared`` count and ``prefix`` from ``(set_id, size, element)`` rows.

    Elements unique to one set sort first but cannot match, so they only shorten the prefix.
    """
    frequencies = elements.groupBy("element").agg(count("*").alias("frequency"))
    overlap_slack = F.size("shared") - min_overlap(percent)
    return (
        skew_join(elements, frequencies.filter(col("frequency") > 1), ["element"])
        .groupBy("set_id", "size")
        .agg(sort_array(collect_list(struct("frequency", "element"))).alias("shared"))
        .filter(overlap_slack >= 0)
        .select(
            "set_id",
            "size",
            F.size("shared").cast("bigint").alias("n_shared"),
            F.slice("shared", 1, (overlap_slack + 2).cast("int")).alias("prefix"),
        )
    )


def choose_boundary(prefixes: DataFrame, percent: int) -> int:
    """Return the small/large size boundary that minimises the estimated postings visited.

    The cost of a scan is the sum of its elements' frequencies. The cost of enumeration is estimated
    from the posting list of the set's first subset. Costs are aggregated into logarithmic size
    buckets, four per doubling.
    """
    scan_prefix = F.slice(
        "prefix", 1, (col("n_shared") - min_overlap(percent) + 1).cast("int")
    )
    prefix_length = F.size("prefix").cast("double")
    costs = prefixes.select(
        "size",
        aggregate(scan_prefix, lit(0.0), lambda acc, x: acc + x["frequency"]).alias(
            "scanning"
        ),
        (prefix_length * (prefix_length - 1) / 2).alias("subsets"),
        xxhash64(F.slice("prefix", 1, 2)).alias("first_subset"),
    )
    size_buckets = sorted(
        skew_join(costs, costs.groupBy("first_subset").count(), ["first_subset"])
        .groupBy(ceil(4 * log2("size")))
        .agg(F.max("size"), F.sum(col("subsets") * col("count") - col("scanning")))
        .collect()
    )
    extra_costs = accumulate(
        (cost_delta for _, _, cost_delta in size_buckets), initial=0.0
    )
    return min(zip(extra_costs, [0, *(size for _, size, _ in size_buckets)]))[1]


def _may_be_smaller() -> Column:
    return col("reach") >= col("size")


def _is_candidate_pair(other: str) -> Column:
    return (
        (col("label") != col(f"{other}.label"))
        & (col("size") <= col(f"{other}.reach"))
        & (col(f"{other}.size") <= col("reach"))
    )


def build_postings(prefixes: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Build ``(signature, set_id, label, size, reach, searches)`` postings from ``prefixes``.

    The larger set of a pair probes the index. A small set is indexed under single elements only
    where a large set may probe for it.
    """

    def to_postings(
        df: DataFrame, signature: Column, overlap: Column, is_probe: Column
    ) -> DataFrame:
        reach = call_function("div", overlap * (100 + percent), lit(percent)) - col(
            "size"
        )
        return df.filter(overlap >= min_overlap(percent)).select(
            signature.alias("signature"),
            "set_id",
            col("set_id").alias("label"),
            "size",
            reach.alias("reach"),
            is_probe.alias("searches"),
        )

    exploded = prefixes.select(
        "*", posexplode("prefix.element").alias("place", "element")
    )
    max_overlap = col("n_shared") - col("place")
    is_small = col("size") <= boundary
    singles = to_postings(
        exploded, col("element"), max_overlap, ~is_small | (min_overlap(percent) < 2)
    )
    earlier_element = explode(F.slice("prefix.element", 1, col("place")))
    element_pairs = exploded.filter(is_small).withColumn("earlier", earlier_element)
    return singles.filter(
        col("searches") | _may_be_smaller() & (col("reach") > boundary)
    ).union(
        to_postings(
            element_pairs, xxhash64("earlier", "element"), max_overlap + 1, lit(True)
        )
    )


def pivot_pairs(lists: DataFrame, iteration: int) -> DataFrame:
    """Return ``(first, second)``, pairing each set with one pivot per posting list in linear time.

    In iteration 0 the pivot is the set with the smallest share of rarer elements, usually the
    original in a group of near-duplicates. Later iterations choose the pivot pseudo-randomly.
    """
    score = (
        xxhash64("set_id", lit(iteration)) if iteration else col("reach") / col("size")
    )
    pivot = struct(score.alias("merit"), "set_id", "label", "size", "reach", "searches")
    pivots = (
        lists.filter(_may_be_smaller())
        .groupBy("signature")
        .agg(F.max(pivot).alias("pivot"))
    )
    return (
        skew_join(lists, pivots, ["signature"])
        .filter(_is_candidate_pair("pivot") & (col("searches") | col("pivot.searches")))
        .select(col("set_id").alias("first"), col("pivot.set_id").alias("second"))
        .distinct()
    )


def filter_unresolved_postings(lists: DataFrame) -> DataFrame:
    """Keep the postings whose lists still contain pairs with different labels.

    Adds ``open_pairs``, the posting's share of those pairs, and ``tiles``, its list's tile count.
    """
    n_probes = col("searching")
    n_indexed = col("listed")
    n_pairs = F.sum(n_probes) * F.sum(n_indexed) - F.sum(n_probes * n_indexed)
    list_stats = (
        lists.groupBy("signature", "label")
        .agg(
            count("*").alias("entries"),
            count_if("searches").cast("decimal(18)").alias("searching"),
            count_if(_may_be_smaller()).alias("listed"),
        )
        .groupBy("signature")
        .agg(
            (n_pairs.cast("double") / F.sum("entries")).alias("open_pairs"),
            ceil(count_if(n_indexed > 0) / LABELS_PER_TILE).alias("tiles"),
        )
        .filter(col("open_pairs") > 0)
    )
    return skew_join(lists.drop("open_pairs", "tiles"), list_stats, ["signature"])


def remaining_pairs(lists: DataFrame) -> DataFrame:
    """Return all ``(first, second)`` candidates in the output of ``filter_unresolved_postings``.

    Each probe is first joined to one summary per label, so a large connected component is pruned in
    one comparison. Posting lists with many labels are split into tiles handled by separate tasks.
    """
    indexed = lists.filter(_may_be_smaller())
    summaries = (
        indexed.groupBy("signature", "label", "tiles")
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
        .select(
            "signature",
            pmod(xxhash64("label"), col("tiles")).alias("tile"),
            struct("label", "size", "reach").alias("summary"),
        )
    )
    tile_index = explode(sequence(lit(0), col("tiles") - 1))
    probes = lists.filter("searches").withColumn("tile", tile_index)
    label_matches = splittable_join(probes, summaries, ["signature", "tile"]).filter(
        _is_candidate_pair("summary") & (col("summary.size") <= col("size"))
    )
    other = struct("set_id", "label", "size", "reach").alias("other")
    members = indexed.select("signature", col("label").alias("group"), other)
    sorts_after_other = struct("size", "set_id") > struct("other.size", "other.set_id")
    label_matches = label_matches.withColumn("group", col("summary.label"))
    return (
        splittable_join(label_matches, members, ["signature", "group"])
        .filter(_is_candidate_pair("other") & sorts_after_other)
        .select(col("set_id").alias("first"), col("other.set_id").alias("second"))
        .distinct()
    )
