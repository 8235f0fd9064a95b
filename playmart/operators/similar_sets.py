"""Set similarity search using MinHash LSH, with exact verification of candidate pairs."""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    from_json,
    lit,
    struct,
    xxhash64,
)

from playmart import scratch
from playmart.functions.digests import set_digest
from playmart.operators.joins import skew_join
from playmart.operators.pairs import tiled_pairs

# Small enough to compute all MinHash values in one code-generated aggregation.
SIGNATURE_LENGTH = 96

_MAX_BANDS = 2_000


def choose_lsh_bands(threshold: float, miss_rate: float, width: int) -> list[list[int]]:
    """Choose bands of ``width`` signature positions with a false negative rate <= ``miss_rate``."""
    num_hashes = SIGNATURE_LENGTH
    num_combinations = math.comb(SIGNATURE_LENGTH, width)
    # Probability that a pair at the threshold is still missed, by number of matching positions.
    miss_probs = [
        math.comb(num_hashes, matches)
        * threshold**matches
        * (1 - threshold) ** (num_hashes - matches)
        for matches in range(num_hashes + 1)
    ]
    rng, bands = random.Random(0), []
    while sum(miss_probs) > miss_rate:
        if len(bands) == _MAX_BANDS:
            raise ValueError(
                f"bands of {width} are too wide for a similarity of {threshold}"
            )
        bands.append(rng.sample(range(num_hashes), width))
        miss_probs = [
            prob * (1 - math.comb(matches, width) / num_combinations)
            for matches, prob in enumerate(miss_probs)
        ]
    return bands


def _find_candidate_pairs(members: DataFrame, bands: list[list[int]]) -> DataFrame:
    """Return the pairs of ``struct(size, owner)`` whose signatures match in at least one band."""
    minhashes = (F.min(xxhash64("code", lit(seed))) for seed in range(SIGNATURE_LENGTH))
    band_values = (col("signature")[col("places")[i]] for i in range(len(bands[0])))
    buckets = (
        members.select("owner", "size", xxhash64("element").alias("code"))
        .groupBy("owner", "size")
        .agg(array(*minhashes).alias("signature"))
        .withColumn("places", explode(from_json(lit(str(bands)), "array<array<int>>")))
        .select(
            xxhash64(*band_values).alias("bucket"),
            struct("size", "owner").alias("member"),
        )
    )
    return tiled_pairs(scratch.materialize(buckets), ["bucket"], "member")


def _verify_candidate_pairs(
    candidates: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Filter by exact Jaccard similarity, looking up the smaller set's elements in the larger set."""
    size_filtered = (
        candidates.filter(col("first.size") / col("second.size") >= threshold)
        .selectExpr(
            "first.owner", "second.owner AS other", "first.size + second.size AS sizes"
        )
        .distinct()
    )
    other_members = members.selectExpr("owner AS other", "element")
    return (
        skew_join(members.select("owner", "element"), size_filtered, ["owner"])
        .join(other_members, ["other", "element"], "left_semi")
        .groupBy("owner", "other", "sizes")
        .agg(count("*").alias("shared"))
        .selectExpr("owner", "other", "shared", "shared / (sizes - shared) AS jaccard")
        .filter(col("jaccard") >= threshold)
    )


def find_similar_sets(
    members: DataFrame,
    threshold: float,
    min_size: int = 1,
    miss_rate: float = 0.01,
    band_width: int = 5,
) -> DataFrame:
    """Find pairs of owners whose sets have a Jaccard similarity of at least ``threshold``.

    ``members`` holds distinct ``(owner, element)`` rows. Returns ``(first, second, shared,
    jaccard)`` with ``first < second`` and exact values; false negatives are possible, but false
    positives are not. Identical sets are deduplicated, so each is searched and verified only once.

    Each set gets one fixed-length signature, so neither the cost per row nor whether a pair is
    found depends on the other sets. Wider bands produce more buckets and fewer random collisions.
    """
    members = scratch.materialize(members)
    sets = (
        members.groupBy("owner")
        .agg(count("*").alias("size"), set_digest("element").alias("content"))
        .filter(col("size") >= min_size)
    )
    representatives = sets.groupBy("content").agg(F.min("owner").alias("delegate"))
    owners = scratch.materialize(
        skew_join(sets, representatives, ["content"]).drop("content")
    )
    distinct_sets = owners.filter("owner = delegate").drop("delegate")

    deduped_members = skew_join(members, distinct_sets, ["owner"])
    candidates = _find_candidate_pairs(
        deduped_members, choose_lsh_bands(threshold, miss_rate, band_width)
    )
    similar_pairs = _verify_candidate_pairs(candidates, members, threshold)
    for join_key, output_col in (("owner", "first"), ("other", "second")):
        owner_mapping = owners.selectExpr(
            f"delegate AS {join_key}", f"owner AS {output_col}"
        )
        similar_pairs = skew_join(similar_pairs, owner_mapping, [join_key])

    owners_by_set = owners.selectExpr("delegate", "struct(owner, size) AS member")
    identical_pairs = tiled_pairs(owners_by_set, ["delegate"], "member")
    return similar_pairs.selectExpr(
        "least(first, second) AS first",
        "greatest(first, second) AS second",
        "shared",
        "jaccard",
    ).union(
        identical_pairs.selectExpr("first.owner", "second.owner", "first.size", "1D")
    )
