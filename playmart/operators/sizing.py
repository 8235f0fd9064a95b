"""DataFrame size estimates for broadcast and partitioning decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MAX_BROADCAST_ROWS = 1_000_000
# Parquet byte budget for a task that holds all its rows in memory, where log rows expand 15x.
HELD_BYTES = 8 * 2**20

# Spark does not split a file scan into partitions smaller than this.
_MIN_SPLIT_BYTES = 4 * 2**20
# The size the optimizer reports for a source with no statistics.
_UNKNOWN_BYTES = 2**63 - 1


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on input file sizes, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame, expansion_factor: int = 1) -> bool:
    """Whether ``growth`` times the estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return expansion_factor * estimate_size_bytes(df) <= threshold


def fits_one_task(df: DataFrame) -> bool:
    """Check whether a single task could hold all of ``df`` in memory."""
    return estimate_size_bytes(df) <= HELD_BYTES


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame) -> int:
    """Estimate from source sizes how many tasks are needed to sort or group ``df`` in memory."""
    spark = df.sparkSession
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    ]
    if _UNKNOWN_BYTES in sizes:
        return get_shuffle_partitions(spark)
    return max(spark.sparkContext.defaultParallelism, sum(sizes) // HELD_BYTES + 1)


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum file bytes read by one task (``spark.sql.files.maxPartitionBytes``)."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def repartition_small_input(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition an input too small to be scanned in parallel, ahead of expensive per-row work.

    Larger inputs are returned unchanged to avoid a large shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(df) < cores * _MIN_SPLIT_BYTES
    return df.repartition(cores, *unique_key) if is_small else df
