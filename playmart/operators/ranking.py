"""Top-N per group and consecutive row numbering, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnull,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from playmart import scratch


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position``.

    Spark also applies a ``row_number`` limit before the shuffle, so each task shuffles at most
    ``limit`` rows per group, regardless of the group's size.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= limit)


def greatest_per_group(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the maximum row of each group, comparing ``columns`` in order with nulls lowest."""
    max_row = F.max(struct(*columns)).alias("best")
    return rows.groupBy(*keys).agg(max_row).select(*keys, "best.*")


def least_per_group(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the minimum row of each group, comparing ``columns`` in order with nulls last."""
    nulls_last = (field for name in columns for field in (isnull(name), name))
    min_row = F.min(struct(*nulls_last)).alias("best")
    return (
        rows.groupBy(*keys)
        .agg(min_row)
        .select(*keys, *(f"best.{name}" for name in columns))
    )


def with_global_row_number(
    rows: DataFrame,
    order: Sequence[str],
    output_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Prepend a 0-based global row number column, by ascending ``order`` with nulls first.

    Rows are range-partitioned, then sorted and numbered within each partition. Materializing them
    fixes the partition boundaries, and the row counts (one row per partition) then determine each
    partition's offset. Unless ``num_partitions`` is given, at most ``spark.sql.shuffle.partitions``
    partitions are used.
    """
    partitioned = (
        rows.repartitionByRange(num_partitions, *order)
        if num_partitions
        else rows.repartitionByRange(*order)
    )
    position_cols = {
        "_range": spark_partition_id(),
        "_slot": monotonically_increasing_id(),
    }
    sorted_rows = scratch.materialize(
        partitioned.sortWithinPartitions(*order).withColumns(position_cols)
    )
    rows_before = F.sum("size").over(Window.orderBy("_range")) - col("size")
    offsets = (
        sorted_rows.groupBy("_range")
        .agg(count("*").alias("size"), F.min("_slot").alias("first_slot"))
        .select("_range", (rows_before - col("first_slot")).alias("_shift"))
    )
    with_offsets = sorted_rows.join(broadcast(offsets), "_range")
    return with_offsets.select(
        (col("_slot") + col("_shift")).alias(output_col), *rows.columns
    )
