"""Column statistics stored alongside a table and refreshed incrementally after each load.

Statistics are stored per load as mergeable aggregates, so a refresh reads only the new loads.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, hll_sketch_estimate, hll_union_agg, lit

from playmart.concurrency import run_concurrently
from playmart.functions.aggregates import total
from playmart.session import create_small_dataframe
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import Field, Table

# Maximum partial aggregates per load, so no single task merges the sketches of all scan tasks.
_SLICES = 256
_INTEGRAL_TYPES = ("smallint", "int", "bigint", "decimal(9,0)")

_STATISTICS_FIELDS = (
    Field("profiled_load", required=True),
    Field("column_name"),
    Field("row_count", "bigint"),
    Field("null_count", "bigint"),
    Field("min_value", "bigint"),
    Field("max_value", "bigint"),
    Field("max_bytes", "bigint"),
    Field("distinct_sketch", "binary"),
)


def statistics_table(table: Table) -> Table:
    """Return the definition of the table that stores statistics for ``table``."""
    return Table(
        f"{table.name}_statistics", _STATISTICS_FIELDS, partition_by="profiled_load"
    )


def _metric_input_exprs(field: Field) -> list[str]:
    """Build SQL for a column's metric inputs: its hash and its integer value or byte length."""
    column = f"`{field.name}`"
    magnitude = f"octet_length({column})" if field.type == "string" else "NULL"
    if field.type in _INTEGRAL_TYPES:
        magnitude = column
    return [
        f"if({column} IS NULL, NULL, xxhash64({column})) AS `{field.name}_hash`",
        f"bigint({magnitude}) AS `{field.name}_magnitude`",
    ]


def _column_metrics_expr(field: Field) -> str:
    value_hash = f"`{field.name}_hash`"
    magnitude = f"`{field.name}_magnitude`"
    null_expr = "bigint(NULL)"
    is_string = field.type == "string"
    return f"""struct(
        '{field.name}' AS column_name,
        count(*) AS row_count,
        count(*) - count({value_hash}) AS null_count,
        {null_expr if is_string else f"min({magnitude})"} AS min_value,
        {null_expr if is_string else f"max({magnitude})"} AS max_value,
        {f"max({magnitude})" if is_string else null_expr} AS max_bytes,
        hll_sketch_agg({value_hash}) AS distinct_sketch)"""


def _profile_columns(table: Table, df: DataFrame) -> DataFrame:
    # Sketch aggregations do not use whole-stage codegen, so precompute their inputs as numbers.
    input_exprs = (
        expr for field in table.fields for expr in _metric_input_exprs(field)
    )
    return (
        df.selectExpr(
            "load_id", f"spark_partition_id() % {_SLICES} AS slice", *input_exprs
        )
        .groupBy("load_id", "slice")
        .agg(
            F.expr(
                f"array({', '.join(map(_column_metrics_expr, table.fields))}) AS measures"
            )
        )
        .selectExpr("load_id AS profiled_load", "inline(measures)")
    )


def _to_catalog_statistics(column_stats: Row) -> dict:
    bounds = {"min": column_stats.min_value, "max": column_stats.max_value}
    return {
        "distinctCount": column_stats.distinct_estimate,
        "nullCount": column_stats.null_count,
        **{name: str(value) for name, value in bounds.items() if value is not None},
    }


def _get_profiled_loads(warehouse: Warehouse, table: Table) -> set[str] | None:
    stats_table = statistics_table(table)
    if not warehouse.exists(stats_table):
        return None
    return {segment.partition for segment in warehouse.state(stats_table).segments}


def publish_statistics(warehouse: Warehouse, table: Table) -> None:
    """Publish statistics for the optimizer if they are current and the warehouse has a database."""
    if (
        warehouse.catalog
        and _get_profiled_loads(warehouse, table) == warehouse.state(table).load_ids
    ):
        stats_rows = get_column_statistics(warehouse, table).collect()
        stats_by_column = {
            row.column_name: _to_catalog_statistics(row) for row in stats_rows
        }
        warehouse.catalog.publish_statistics(
            table, stats_rows[0].row_count, stats_by_column
        )


def refresh_statistics(warehouse: Warehouse, table: Table) -> None:
    """Profile new loads, drop the statistics of removed loads, and publish the result."""
    stats_table = statistics_table(table)
    warehouse.create(stats_table)
    load_ids = warehouse.state(table).load_ids
    profiled_ids = _get_profiled_loads(warehouse, table)
    if load_ids != profiled_ids:
        unprofiled_df = warehouse.read(
            table,
            lambda segment: segment.load_id not in profiled_ids,
            with_load_id=True,
        )
        stats_df = _profile_columns(table, unprofiled_df)
        warehouse.replace(
            stats_table, stats_df, lambda segment: segment.partition not in load_ids
        )
    publish_statistics(warehouse, table)


def refresh_all_statistics(warehouse: Warehouse, tables: Sequence[Table]) -> None:
    """Run ``refresh_statistics`` on several tables concurrently."""
    run_concurrently(
        warehouse.spark,
        *(partial(refresh_statistics, warehouse, table) for table in tables),
    )


def describe_published_statistics(
    warehouse: Warehouse, tables: Sequence[Table]
) -> DataFrame:
    """Return the statistics currently in the catalog, one row per table."""

    def describe_table(table: Table) -> tuple:
        size_bytes, row_count, null_counts, distinct_counts = (
            warehouse.catalog.published_statistics(table)
        )
        return (
            table.name,
            table.sort_key,
            row_count,
            sum(null_counts.values()),
            distinct_counts[table.sort_key],
            size_bytes,
        )

    return create_small_dataframe(
        warehouse.spark,
        run_concurrently(
            warehouse.spark, *(partial(describe_table, table) for table in tables)
        ),
        "table_name string, sort_key string, row_count bigint, null_cells bigint, "
        "distinct_keys_estimate bigint, size_bytes bigint",
    )


def get_column_statistics(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return one row of statistics per declared column, as of the last refresh.

    Counts, numeric min/max values and the maximum string length in bytes are exact;
    ``distinct_estimate`` has a standard error of about 2%.
    """
    column_names_df = warehouse.spark.range(1).select(
        explode(lit(table.columns)).alias("column_name")
    )
    partial_stats_df = warehouse.read(statistics_table(table)).unionByName(
        column_names_df, allowMissingColumns=True
    )
    return partial_stats_df.groupBy(
        lit(table.name).alias("table_name"), "column_name"
    ).agg(
        total("row_count").alias("row_count"),
        total("null_count").alias("null_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.max("max_bytes").alias("max_bytes"),
        hll_sketch_estimate(hll_union_agg("distinct_sketch")).alias(
            "distinct_estimate"
        ),
    )
