"""Skew-tolerant and null-safe joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    getbit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from playmart import scratch
from playmart.functions.aggregates import bitmask_agg
from playmart.functions.digests import row_digest
from playmart.operators.sizing import (
    HELD_BYTES,
    MAX_BROADCAST_ROWS,
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)

# Approximate ratio of hash table size to Parquet size for names and ids.
_TEXT_EXPANSION_FACTOR = 4
_BLOOM_FILTER_BITS = 64_000_000


def splittable_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an equi-join in which adaptive query execution can always split a hot key of ``left``.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. An aggregation by ``keys`` just before or
    after the join silently prevents that. Adding a derived join key forces separate shuffles for
    the join without changing the result.
    """
    derived_key = F.hash(col(keys[0]).cast("string"))
    left, right = (
        side.withColumn("_derived_key", derived_key) for side in (left, right)
    )
    return left.join(right, [*keys, "_derived_key"], how).drop("_derived_key")


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``left`` to a table with few rows per key.

    ``right`` is broadcast if it is small enough. Otherwise, hot keys are split across tasks.
    """
    if fits_broadcast(right):
        return left.join(broadcast(right), list(keys), how)
    return splittable_join(left, right, keys, how)


def lookup_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a ``skew_join`` against a text lookup table, streaming ``left`` without sorting it.

    Hot keys therefore need no extra memory. Falls back to a sort-merge join, which can spill, only
    if a partition of ``right`` is too large for a hash table.
    """
    if fits_broadcast(right, _TEXT_EXPANSION_FACTOR):
        return skew_join(left, right, keys, how)
    fits_in_memory = estimate_size_bytes(right) <= HELD_BYTES * get_shuffle_partitions(
        left.sparkSession
    )
    return splittable_join(
        left, right.hint("shuffle_hash" if fits_in_memory else "merge"), keys, how
    )


def bloom_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``left``, without shuffling it, to the rows whose ``keys`` may occur in ``right``.

    False positives are possible. Each key sets one bit of a 64-million-bit Bloom filter, so the
    broadcast size is bounded regardless of the number of keys.
    """
    bit_index = pmod(xxhash64(*keys), _BLOOM_FILTER_BITS)
    word = shiftright(bit_index, 6)
    bit = (bit_index % 64).cast("int")
    cast_keys = right.select(
        *(col(key).try_cast(left.schema[key].dataType) for key in keys)
    )
    bloom_filter = (
        cast_keys.toDF(*keys)
        .groupBy(word.alias("_word"))
        .agg(bitmask_agg(bit).alias("_bits"))
    )
    joined = left.withColumn("_word", word).join(broadcast(bloom_filter), "_word")
    return joined.filter(getbit("_bits", bit) == 1).select(*left.columns)


def null_safe_anti_join(
    df: DataFrame, existing: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` with no null-safe match in ``existing`` on ``columns``."""
    conditions = [
        col(f"incoming.{name}").eqNullSafe(col(f"stored.{name}")) for name in columns
    ]
    return df.alias("incoming").join(existing.alias("stored"), conditions, "left_anti")


def anti_join_by_digest(
    df: DataFrame, row_count: int, existing: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Like ``null_safe_anti_join``, but shuffle only 128-bit digests of a large ``existing`` table.

    If ``df`` has few enough rows to broadcast its digests, non-matching digests are filtered out
    during the scan. If ``df`` is large, the digests are joined first, so ``df`` is not shuffled
    unless many of its rows already exist.
    """
    digest = row_digest(*columns).alias("_digest")
    # Equal values have equal digests only if their types also match.
    casts = {
        name: col(name).try_cast(existing.schema[name].dataType) for name in columns
    }
    incoming = (
        df.withColumn("_row", struct("*")).withColumns(casts).select("_row", digest)
    )
    existing_digests = existing.select(digest)
    is_large = estimate_size_bytes(df) > HELD_BYTES
    if row_count <= MAX_BROADCAST_ROWS:
        existing_digests = existing_digests.join(
            broadcast(incoming.select("_digest")), "_digest", "left_semi"
        )
    elif is_large:
        existing_digests = existing_digests.join(
            incoming.select("_digest"), "_digest", "left_semi"
        )
    if is_large:
        existing_digests = scratch.materialize(existing_digests)
    return incoming.join(existing_digests, "_digest", "left_anti").select("_row.*")
