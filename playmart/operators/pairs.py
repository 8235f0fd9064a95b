"""Pair generation for items in the same group, using tiles of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, explode, lit, pmod, sequence

from playmart.operators.joins import skew_join

TILE_SIZE = 1_000


def tiled_pairs(
    members: DataFrame, keys: Sequence[str], item_col: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return one ``(first, second)`` row, with ``first < second``, per group containing both items.

    Intended for groups that are already narrow enough that all their pairs are needed, such as the
    buckets of a similarity index. A large group is split into chunks, and each pair of chunks gets
    its own join key, so the work is balanced and no row holds much more than ``tile_size`` items.
    """
    sizes = members.groupBy(*keys).count().filter("count > 1")
    chunks = (
        skew_join(members, sizes, keys)
        .withColumn("chunks", ceil(col("count") / tile_size).cast("int"))
        .groupBy(*keys, "chunks", pmod(F.hash(item_col), "chunks").alias("chunk"))
        .agg(collect_list(item_col).alias("items"))
        .withColumn("facing", explode(sequence(lit(0), col("chunks") - 1)))
    )
    left = chunks.selectExpr(
        *keys, "chunk AS tile_row", "facing AS tile_column", "items AS own"
    )
    right = chunks.selectExpr(
        *keys, "facing AS tile_row", "chunk AS tile_column", "items"
    )
    return (
        left.join(right.hint("merge"), [*keys, "tile_row", "tile_column"])
        .selectExpr("explode(own) AS first", "items")
        .selectExpr("first", "explode(items) AS second")
        .filter("first < second")
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each row of ``pairs`` twice: unchanged, and with ``first`` and ``second`` swapped."""
    other_cols = [name for name in pairs.columns if name not in ("first", "second")]
    return pairs.selectExpr(
        "stack(2, first, second, second, first) AS (first, second)", *other_cols
    )
