"""Delete rows from warehouse tables, rewriting only the affected loads and preserving row ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, map_from_entries, struct

from playmart import scratch
from playmart.functions.aggregates import bitmask_agg
from playmart.operators.joins import bloom_semi_join, skew_join
from playmart.operators.sizing import fits_broadcast
from playmart.warehouse.layout import LOAD_ID
from playmart.warehouse.state import SegmentFilter
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import Table

# A block is 4,096 rows of one file. Its deletion bitmap takes at most 1 KB.
_BLOCK_KEY = [LOAD_ID.name, "_file", "_block"]
_MAX_BROADCAST_BLOCKS = 100_000


def _join_on_keys(
    df: DataFrame, key_column: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    keyed_df = df.withColumn("_key", key_column)
    distinct_keys = keys_df.toDF("_key").distinct()
    if how == "left_semi" and not fits_broadcast(distinct_keys):
        keyed_df = bloom_semi_join(keyed_df, keys_df.toDF("_key"), ["_key"])
    return skew_join(keyed_df, distinct_keys, ["_key"], how).drop("_key")


def filter_by_keys(df: DataFrame, key_column: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``key_column`` is in the single-column ``keys_df``."""
    return _join_on_keys(df, key_column, keys_df, "left_semi")


def exclude_by_keys(df: DataFrame, key_column: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``key_column`` is null or not in the single-column ``keys_df``."""
    return _join_on_keys(df, key_column, keys_df, "left_anti")


def _build_load_filter(df: DataFrame) -> SegmentFilter | None:
    load_ids = {load_id for (load_id,) in df.select(LOAD_ID.name).distinct().collect()}
    return (lambda segment: segment.load_id in load_ids) if load_ids else None


def _with_bitmap_position(positioned_df: DataFrame) -> DataFrame:
    return positioned_df.selectExpr(
        "*",
        "_row DIV 4096 AS _block",
        "int(_row DIV 64 % 64) AS _word",
        "int(_row % 64) AS _bit",
    )


def _build_deletion_bitmaps(positioned_df: DataFrame) -> DataFrame:
    """Build a ``_marks`` bitmap of 64-bit words per affected block, setting one bit per row."""
    return (
        _with_bitmap_position(positioned_df)
        .groupBy(*_BLOCK_KEY, "_word")
        .agg(bitmask_agg(col("_bit")).alias("_bits"))
        .groupBy(*_BLOCK_KEY)
        .agg(map_from_entries(collect_list(struct("_word", "_bits"))).alias("_marks"))
    )


def remove_rows(
    warehouse: Warehouse, table: Table, key_column: Column, keys_df: DataFrame
) -> None:
    """Delete rows whose ``key_column`` is in ``keys_df`` in one commit, or no-op if none match.

    Only row keys and positions are joined to ``keys_df``. Matches take one bit each, so the deletion
    bitmaps can almost always be broadcast and the remaining rows rewritten without a shuffle.
    """
    bitmaps_df = scratch.materialize(
        _build_deletion_bitmaps(
            filter_by_keys(warehouse.read_located(table), key_column, keys_df)
        )
    )
    if load_filter := _build_load_filter(bitmaps_df):
        can_broadcast = bitmaps_df.count() <= _MAX_BROADCAST_BLOCKS
        remaining_df = (
            _with_bitmap_position(warehouse.read_located(table, load_filter))
            .join(
                bitmaps_df.hint("broadcast" if can_broadcast else "merge"),
                _BLOCK_KEY,
                "left",
            )
            .filter("getbit(coalesce(try_element_at(_marks, _word), 0L), _bit) = 0")
            .select(*(field.name for field in table.stored_fields))
        )
        warehouse.replace(table, remaining_df, load_filter, sharded=can_broadcast)


def remove_rejected(
    warehouse: Warehouse, table: Table, key_column: Column, keys_df: DataFrame
) -> None:
    """Delete the table's quarantined rows whose ``key_column`` is in ``keys_df``."""
    rejected_df = warehouse.rejected(table, with_load_id=True)
    if load_filter := _build_load_filter(
        filter_by_keys(rejected_df, key_column, keys_df)
    ):
        remaining_df = exclude_by_keys(
            warehouse.rejected(table, load_filter), key_column, keys_df
        )
        warehouse.replace_rejected(table, remaining_df, load_filter)
