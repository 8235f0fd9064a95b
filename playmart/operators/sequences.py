"""Skew-tolerant operators on time-ordered rows per key.

A window partitioned only by key would sort all of a key's rows in one task. These operators split
each key's rows into time blocks, apply windows within each block, and carry values across block
boundaries using one summary row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    isnotnull,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from playmart import scratch
from playmart.functions.times import HOUR_MS, period_number
from playmart.operators.joins import skew_join


def _with_time_block(df: DataFrame, block_ms: int) -> DataFrame:
    return df.withColumn("_block", period_number("ts", block_ms))


def _with_link(
    df: DataFrame,
    block_links: DataFrame,
    keys: Sequence[str],
    within_block: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` from ``within_block``, falling back to the block's ``_linked`` value."""
    # The rows are already partitioned and sorted for this join, so a broadcast would gain nothing.
    return (
        df.withColumn("_within", within_block)
        .join(
            block_links.filter("_linked IS NOT NULL").hint("merge"),
            [*keys, "_block"],
            "left",
        )
        .withColumn(output_col, coalesce("_within", "_linked"))
        .drop("_block", "_within", "_linked")
    )


def _with_next_value(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    within_block: Column,
    output_col: str,
) -> DataFrame:
    """Add ``within_block`` or, at a block's end, the minimum ``value`` of the key's next block."""
    next_block_min = lead("_least").over(Window.partitionBy(*keys).orderBy("_block"))
    block_links = (
        df.groupBy(*keys, "_block")
        .agg(F.min(value).alias("_least"))
        .select(*keys, "_block", next_block_min.alias("_linked"))
    )
    return _with_link(df, block_links, keys, within_block, output_col)


def with_next_row(
    df: DataFrame,
    keys: Sequence[str],
    tie_breakers: Sequence[str],
    block_ms: int = HOUR_MS,
) -> DataFrame:
    """Add ``next``: the ``ts`` and ``tie_breakers`` of the key's next row, ordered by those columns."""
    value = struct("ts", *tie_breakers)
    next_value = lead(value).over(
        Window.partitionBy(*keys, "_block").orderBy("ts", *tie_breakers)
    )
    # The rows and block summaries need the same columns here, so they can reuse one shuffle.
    partitioned = _with_time_block(df, block_ms).repartition(*keys, "_block")
    return _with_next_value(partitioned, keys, value, next_value, "next")


def with_next_timestamp(
    df: DataFrame, keys: Sequence[str], block_ms: int = HOUR_MS
) -> DataFrame:
    """Add ``next_ts``: the key's earliest ``ts`` that is strictly after the current row's."""
    latest_first = Window.partitionBy(*keys, "_block").orderBy(desc("ts"))
    next_ts = F.min("ts").over(latest_first.rangeBetween(Window.unboundedPreceding, -1))
    return _with_next_value(
        _with_time_block(df, block_ms), keys, col("ts"), next_ts, "next_ts"
    )


def _with_filled_value(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
    backward: bool = False,
) -> DataFrame:
    """Forward-fill ``value`` per key into ``output_col``, or backward-fill if ``backward`` is set.

    ``value`` must be null or a struct whose first field is its timestamp.
    """
    agg_fn, direction = (F.min, desc) if backward else (F.max, asc)
    across_blocks = Window.partitionBy(*keys).orderBy(direction("_block"))
    carried_value = agg_fn("_mark").over(
        across_blocks.rowsBetween(Window.unboundedPreceding, -1)
    )
    block_links = (
        df.groupBy(*keys, "_block")
        .agg(agg_fn(value).alias("_mark"))
        .select(*keys, "_block", carried_value.alias("_linked"))
    )
    within_block = agg_fn(value).over(
        Window.partitionBy(*keys, "_block").orderBy(direction("ts"))
    )
    return _with_link(df, block_links, keys, within_block, output_col)


def as_of_join(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], block_ms: int = HOUR_MS
) -> DataFrame:
    """Add ``change``: the key's latest row of ``changes`` at or before the row's ``ts``, or null.

    If several changes share a timestamp, the greatest is used. Changes are forward-filled over a
    timeline with one row per key and timestamp, so a block's window is bounded regardless of its
    input row count. ``df`` itself only passes through a skew join, but is read twice.
    """
    value_cols = [name for name in changes.columns if name not in (*keys, "ts")]
    change_events = changes.select(
        *keys, "ts", struct("ts", *value_cols).alias("_change")
    )
    timeline = scratch.materialize(
        df.select(*keys, "ts")
        .unionByName(change_events, allowMissingColumns=True)
        .groupBy(*keys, "ts")
        .agg(F.max("_change").alias("_change"))
    )
    filled = _with_filled_value(
        _with_time_block(timeline, block_ms), keys, col("_change"), "change"
    )
    return skew_join(df, filled, [*keys, "ts"], "left").select(*df.columns, "change")


def with_nearest(
    df: DataFrame, keys: Sequence[str], value_col: str, block_ms: int = HOUR_MS
) -> DataFrame:
    """Add ``nearest``: ``ts`` and ``value_col`` of the key's closest row with a value, or null.

    ``ts`` must be unique within a key. Ties are broken in favour of the earlier row.
    """
    observation = when(isnotnull(value_col), struct("ts", value_col))
    for output_col, backward in (("_before", False), ("_after", True)):
        df = _with_filled_value(
            _with_time_block(df, block_ms), keys, observation, output_col, backward
        )
    ts = col("ts").cast("decimal(20)")
    after_is_closer = isnull("_before") | (
        col("_after.ts") - ts < ts - col("_before.ts")
    )
    nearest = when(after_is_closer, col("_after")).otherwise(col("_before"))
    return df.withColumn("nearest", nearest).drop("_before", "_after")


def collapse_into_periods(
    df: DataFrame, keys: Sequence[str], value_col: str, block_ms: int = HOUR_MS
) -> DataFrame:
    """Collapse each key's consecutive rows with the same ``value_col`` into periods.

    ``ts`` must be unique within a key and ``value_col`` non-null. Returns the keys, a 1-based
    ``period``, ``value_col``, ``from_ts`` and ``to_ts`` (the start of the next period, or null).
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy("ts")
    candidate_starts = (
        _with_time_block(df.select(*keys, "ts", value_col), block_ms)
        .withColumn("_before", lag(value_col).over(block_window))
        .filter(~equal_null(value_col, "_before"))
        .withColumns(
            {
                "_nth": row_number().over(block_window),
                "_until": lead("ts").over(block_window),
            }
        )
    )

    # A block's first row does not start a new period if it repeats the previous block's last value.
    across_blocks = Window.partitionBy(*keys).orderBy("_block")
    across_blocks_desc = Window.partitionBy(*keys).orderBy(desc("_block"))
    is_continuation = (
        lag("last_value").over(across_blocks).eqNullSafe(col("first_value"))
    )
    num_new_periods = col("starts") - col("_carries_on").cast("int")
    first_period_start = when(col("_carries_on"), col("second_ts")).otherwise(
        col("first_ts")
    )
    block_summaries = (
        candidate_starts.groupBy(*keys, "_block")
        .agg(
            count("*").alias("starts"),
            F.min("ts").alias("first_ts"),
            F.min("_until").alias("second_ts"),
            min_by(value_col, "ts").alias("first_value"),
            max_by(value_col, "ts").alias("last_value"),
        )
        .withColumn("_carries_on", is_continuation)
        .select(
            *keys,
            "_block",
            "_carries_on",
            (F.sum(num_new_periods).over(across_blocks) - col("starts")).alias(
                "_shift"
            ),
            F.min(first_period_start)
            .over(across_blocks_desc.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_later_start"),
        )
    )
    return (
        candidate_starts.join(block_summaries.hint("merge"), [*keys, "_block"], "left")
        .filter("_nth > 1 OR NOT _carries_on")
        .select(
            *keys,
            (col("_shift") + col("_nth")).alias("period"),
            value_col,
            col("ts").alias("from_ts"),
            coalesce("_until", "_later_start").alias("to_ts"),
        )
    )
