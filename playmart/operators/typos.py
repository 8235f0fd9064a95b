"""An exact edit distance join that avoids comparing all pairs of strings within a group.

Two edits leave at least one of a string's three segments unchanged. Strings in an oversized group
are therefore bucketed by each segment, and only strings that share a bucket are compared. Oversized
buckets are split recursively on the remaining characters, which are also at most two edits apart.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, levenshtein, lit, xxhash64

from playmart import scratch
from playmart.concurrency import run_concurrently
from playmart.operators.joins import skew_join, splittable_join

MAX_EDITS = 2
MAX_BUCKET_SIZE = 256

# (index of the possibly unchanged segment, change in prefix length, change in suffix length)
Shift = tuple[int, int, int]

_UNSHIFTED: list[Shift] = [(segment, 0, 0) for segment in range(3)]
# The middle segment is only needed when the other two contain one edit each.
_POSSIBLE_SHIFTS: list[Shift] = [
    *((0, 0, after) for after in range(-MAX_EDITS, MAX_EDITS + 1)),
    *((1, before, after) for before in (-1, 0, 1) for after in (-1, 0, 1)),
    *((2, before, 0) for before in range(-MAX_EDITS, MAX_EDITS + 1)),
]


def _explode_into_buckets(rows: DataFrame, shifts: Sequence[Shift]) -> DataFrame:
    """Emit one row per shift, with its segment hashed into ``_bucket`` and cut from ``_rest``."""
    passthrough_columns = [
        name for name in rows.columns if name not in ("_bucket", "_rest")
    ]
    shifts_sql = ", ".join(f"struct{shift}" for shift in shifts)
    return (
        rows.selectExpr(
            "*", f"inline(array({shifts_sql})) AS (_third, _before, _after)"
        )
        .selectExpr(
            "*",
            "length(_rest) - _before - _after AS _known_length",
            "int(_known_length * _third div 3) + _before AS _start",
            "int(_known_length * (_third + 1) div 3) + _before AS _end",
        )
        .selectExpr(
            *passthrough_columns,
            "xxhash64(_bucket, _known_length, _third, substr(_rest, _start + 1, _end - _start))"
            " AS _bucket",
            "left(_rest, _start) || substr(_rest, _end + 1) AS _rest",
        )
    )


def _join_on_bucket(
    probe_df: DataFrame, index_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    # Prevent a broadcast join, because size estimates do not account for the exploded rows.
    hinted_index_df = index_df.drop("_rest").hint("merge")
    return splittable_join(
        probe_df.drop("_rest"), hinted_index_df, ["_bucket", *join_keys]
    ).drop("_bucket")


def _split_by_buckets(
    rows: DataFrame, buckets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those outside and those inside ``buckets``, in a single pass."""
    flagged_df = skew_join(
        rows, buckets.withColumn("_inside", lit(True)), ["_bucket"], "left"
    )
    materialized_df = scratch.materialize(flagged_df)
    return materialized_df.filter("_inside IS NULL").drop(
        "_inside"
    ), materialized_df.filter("_inside").drop("_inside")


def _find_candidate_pairs(
    probe_df: DataFrame,
    index_df: DataFrame,
    join_keys: Sequence[str],
    max_bucket_size: int,
) -> DataFrame:
    """Recursively split oversized index buckets, then pair the rows that share a bucket."""
    oversized_buckets = scratch.materialize(
        index_df.groupBy("_bucket")
        .agg(count("*").alias("size"), F.max(length("_rest")).alias("longest"))
        .filter((col("size") > max_bucket_size) & (col("longest") > MAX_EDITS))
        .select("_bucket")
    )
    if oversized_buckets.isEmpty():
        return _join_on_bucket(probe_df, index_df, join_keys)
    (ready_probe_df, oversized_probe_df), (ready_index_df, oversized_index_df) = (
        run_concurrently(
            index_df.sparkSession,
            *(
                partial(_split_by_buckets, df, oversized_buckets)
                for df in (probe_df, index_df)
            ),
        )
    )
    rebucketed_dfs = _explode_into_buckets(
        oversized_probe_df, _POSSIBLE_SHIFTS
    ), _explode_into_buckets(oversized_index_df, _UNSHIFTED)
    pairs_df = _join_on_bucket(ready_probe_df, ready_index_df, join_keys)
    return pairs_df.unionByName(
        _find_candidate_pairs(*rebucketed_dfs, join_keys, max_bucket_size)
    )


def edit_distance_join(
    misspelt_df: DataFrame,
    reference_df: DataFrame,
    join_keys: Sequence[str],
    misspelt_column: str,
    reference_column: str,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Join on ``join_keys`` where the strings are at most two edits apart, adding ``distance``.

    An edit inserts, deletes or replaces one code point. Every matching pair is returned once per
    shared bucket, so the caller must aggregate or deduplicate. ``reference_df`` is read twice.
    Buckets with at most ``max_bucket_size`` reference strings are not split further.
    """
    probe_df, index_df = (
        df.withColumns({"_bucket": xxhash64(*join_keys), "_rest": col(text_column)})
        for df, text_column in (
            (misspelt_df, misspelt_column),
            (reference_df, reference_column),
        )
    )
    return (
        _find_candidate_pairs(probe_df, index_df, join_keys, max_bucket_size)
        .filter(
            f"abs(length(`{misspelt_column}`) - length(`{reference_column}`)) <= {MAX_EDITS}"
        )
        .withColumn(
            "distance", levenshtein(misspelt_column, reference_column, MAX_EDITS)
        )
        .filter("distance >= 0")
    )
