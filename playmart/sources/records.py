"""Parse JSON lines into candidate rows for the staging tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get_json_object,
    inline_outer,
    try_validate_utf8,
)

from playmart.functions.json_lines import is_blank, extract_top_level_values
from playmart.functions.text import repair_utf8
from playmart.operators.sizing import repartition_small_input
from playmart.sources.descriptor import split_path
from playmart.warehouse import rules
from playmart.warehouse.tables import STAGING_EVENTS, STAGING_SONGS, Table


def _parse_records(
    lines: DataFrame, json_text: Column, table: Table, paths: Sequence[str]
) -> DataFrame:
    """Add the table's columns to ``lines`` as strings and flag lines that are not JSON objects."""
    fields = table.data_fields
    if len(paths) != len(fields):
        raise ValueError(
            f"{table.name} needs {len(fields)} JSON paths, not {len(paths)}"
        )
    path_parts = [split_path(path) for path in paths]
    keys = list(dict.fromkeys(key for key, _ in path_parts))

    # The generator blocks predicate pushdown, so each line is parsed once despite later filters.
    parsed = (
        repartition_small_input(lines, "file_path", "line_no")
        .withColumn("_text", json_text)
        .withColumn("_values", extract_top_level_values("_text", keys))
        .select(*lines.columns, inline_outer(array("_values")))
    )
    column_exprs = []
    for field, (key, nested_path) in zip(fields, path_parts):
        value_expr = f"value_{keys.index(key)}"
        if nested_path:
            parsed = parsed.withColumn(
                f"_{field.name}", get_json_object(value_expr, nested_path)
            )
            value_expr = f"_{field.name}"
        if field.type != "string":
            value_expr = f"nullif({value_expr}, '')"
        column_exprs.append(f"{value_expr} AS `{field.name}`")
    return parsed.selectExpr(
        *lines.columns,
        *column_exprs,
        f"if(malformed IS NULL, NULL, 'bad_json') AS {rules.REJECT_REASON}",
        f"binary(raw_line) AS {rules.RAW_RECORD}",
    )


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop empty and whitespace-only lines."""
    return lines.filter(~is_blank("raw_line"))


def event_records(lines: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Parse log lines into event columns by JSON path. Invalid UTF-8 is flagged as bad JSON."""
    json_text = try_validate_utf8(col("raw_line").cast("string"))
    return _parse_records(lines, json_text, STAGING_EVENTS, paths)


def parse_song_records(lines: DataFrame) -> DataFrame:
    """Parse catalogue lines into song columns by key name, after repairing invalid UTF-8."""
    paths = [f"$.{name}" for name in STAGING_SONGS.data_columns]
    return _parse_records(
        lines, repair_utf8(col("raw_line").cast("binary")), STAGING_SONGS, paths
    )


def delivered_events(lines: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Parse log lines and return the typed events that pass load validation."""
    return rules.filter_valid_rows(STAGING_EVENTS, event_records(lines, paths)).drop(
        "raw_line"
    )


def parse_valid_songs(lines: DataFrame) -> DataFrame:
    """Parse catalogue lines and return the typed records that pass load validation."""
    return rules.filter_valid_rows(STAGING_SONGS, parse_song_records(lines)).drop(
        "raw_line"
    )
