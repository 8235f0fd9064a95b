"""Helpers for comparing Spark results with DuckDB, and other shared test utilities."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from unittest import mock

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession

from playmart.session import create_small_dataframe
from playmart.sql_specs import load_sql_spec
from playmart.warehouse import layout
from playmart.warehouse.tables import Table

_TABLES = "staging_events staging_songs log_lines song_lines log_paths erasure_requests".split()
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def run_sql(folder: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for table in _TABLES:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        result = connection.sql(query)
        types = (str(column_type).lower() for column_type in result.types)
        dtypes = list(
            zip(result.columns, (_SPARK_TYPES.get(name, name) for name in types))
        )
        return dtypes, result.fetchall()


def get_expected_rows(folder: str, spec_name: str) -> list[tuple]:
    return run_sql(folder, load_sql_spec(spec_name))[1]


def collect_sorted_rows(data: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as sorted tuples, ignoring floating-point error when ordering them."""
    rows = data.collect() if isinstance(data, DataFrame) else data

    def sort_key(row: tuple) -> tuple:
        values = (
            round(value, 6) if isinstance(value, float) else value for value in row
        )
        return tuple((value is not None, value) for value in values)

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    expected_dtypes, expected_rows = run_sql(folder, query)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df, expected_rows)


def assert_valid_ids(df: DataFrame, column: str) -> None:
    ids = [row[0] for row in df.select(column).collect()]
    assert dict(df.dtypes)[column] == "bigint"
    assert len(set(ids)) == len(ids) and min(ids, default=0) >= 0


def evaluate_expression(
    spark: SparkSession, expression: Column, inputs: list, sql_type="string"
) -> list:
    """Evaluate ``expression`` for each value in ``inputs``, exposed as column ``x``."""
    input_df = create_small_dataframe(
        spark, enumerate(inputs), f"position bigint, x {sql_type}"
    )
    # The shuffle prevents constant folding, so the test exercises Spark's generated code.
    results = input_df.repartition(2).select("position", expression).collect()
    return [value for _, value in sorted(results, key=lambda row: row.position)]


@contextmanager
def stopping_before_commit(table: Table) -> Iterator[None]:
    """Make writes to ``table`` raise ``SimulatedCrash`` after writing files but before commit."""
    inspect_load = layout.inspect_load

    def crash_or_inspect(spark, written_table, *args):
        if written_table == table:
            raise SimulatedCrash(table.name)
        return inspect_load(spark, written_table, *args)

    with mock.patch.object(layout, "inspect_load", crash_or_inspect):
        yield


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffles(plan: str) -> list[str]:
    """Return the partitioning of each shuffle exchange in a physical plan string."""
    return re.findall(r"\bExchange (.*)", plan)


@contextmanager
def sharded_writes() -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame written to a sharded table."""
    plans, original_write = [], layout._write_buckets

    def capture_and_write(table, df, *args):
        plans.append(get_final_plan(df))
        original_write(table, df, *args)

    with mock.patch.object(layout, "_write_buckets", capture_and_write):
        yield plans


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
