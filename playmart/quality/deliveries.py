"""Data quality checks on delivered lines: ``(file_path, line_no, delivered_at, raw_line)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    inline,
    is_valid_utf8,
    isnotnull,
    lit,
    octet_length,
    replace,
    try_validate_utf8,
)

from playmart.functions import json_lines, text
from playmart.functions.aggregates import first_by
from playmart.functions.digests import row_digest
from playmart.functions.times import HOUR_MS, units_since_epoch
from playmart.operators.sizing import repartition_small_input
from playmart.sources.descriptor import split_path
from playmart.sources.records import (
    delivered_events,
    event_records,
    parse_song_records,
    drop_blank_lines,
)
from playmart.warehouse import rules
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import STAGING_EVENTS, STAGING_SONGS, Field, Table

LATE_AFTER_MS = 48 * HOUR_MS

LOAD_ERRORS = Table(
    "load_errors",
    (
        Field("source"),
        Field("file_path"),
        Field("line_no", "bigint"),
        Field("reason"),
        Field("column_name"),
        Field("raw_line", "binary"),
    ),
)


def _select_load_errors(source: str, table: Table, records: DataFrame) -> DataFrame:
    return (
        rules.validate_rows(table, records)
        .filter(isnotnull(rules.REJECT_REASON))
        .select(
            lit(source),
            "file_path",
            "line_no",
            rules.REJECT_REASON,
            rules.REJECT_COLUMN,
            rules.RAW_RECORD,
        )
        .toDF(*LOAD_ERRORS.columns)
    )


def quarantine_errors(
    warehouse: Warehouse,
    log_lines: DataFrame,
    song_lines: DataFrame,
    log_paths: Sequence[str],
) -> DataFrame:
    """Quarantine every line that a load would reject, with its raw bytes, and return those rows.

    Nothing is staged, so this can be used to validate a delivery before loading it.
    """
    log_errors = _select_load_errors(
        "log", STAGING_EVENTS, event_records(drop_blank_lines(log_lines), log_paths)
    )
    song_errors = _select_load_errors(
        "song", STAGING_SONGS, parse_song_records(drop_blank_lines(song_lines))
    )
    warehouse.create(LOAD_ERRORS)
    commit = warehouse.append(LOAD_ERRORS, log_errors.unionByName(song_errors))
    return warehouse.read_load(LOAD_ERRORS, commit.load_id)


def report_encoding_repairs(song_lines: DataFrame) -> DataFrame:
    """Report each invalid UTF-8 line with its bad byte count, first offset and repaired text."""
    raw_line = col("raw_line")
    # The repair preserves byte length, so once replacement characters are stripped from both
    # versions, the difference in length is the number of invalid bytes.
    length_before, length_after = (
        octet_length(replace(line, lit(text.INVALID_BYTE_REPLACEMENT)))
        for line in (raw_line.cast("string"), "repaired_line")
    )
    return (
        song_lines.filter(~is_valid_utf8(raw_line.cast("string")))
        .withColumn("repaired_line", text.repair_utf8(raw_line))
        .select(
            "file_path",
            "line_no",
            (length_before - length_after).alias("bad_bytes"),
            text.valid_utf8_bytes(raw_line).alias("first_bad_offset"),
            "repaired_line",
        )
    )


def build_delivery_report(log_lines: DataFrame, log_paths: Sequence[str]) -> DataFrame:
    """Report each log file's size, duplicate lines, event time range and late-arriving events."""
    file_sizes = log_lines.groupBy("file_path").agg(
        count("*").alias("line_count"),
        F.sum(octet_length("raw_line") + 1).alias("byte_count"),
    )
    new_line_counts = (
        log_lines.groupBy(row_digest("raw_line"))
        .agg(first_by("file_path", "delivered_at").alias("file_path"))
        .groupBy("file_path")
        .agg(count("*").alias("new_lines"))
    )
    delivered_ms = units_since_epoch("MICROSECOND", "delivered_at") / 1000
    event_stats = (
        delivered_events(log_lines, log_paths)
        .groupBy("file_path")
        .agg(
            count("*").alias("event_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count_if(col("ts") < delivered_ms - LATE_AFTER_MS).alias("late_events"),
        )
    )
    return (
        file_sizes.join(new_line_counts, "file_path", "left")
        .join(event_stats, "file_path", "left")
        .selectExpr(
            "file_path",
            "line_count",
            "byte_count",
            "line_count - zeroifnull(new_lines) AS repeated_lines",
            "zeroifnull(event_count) AS event_count",
            "first_ts",
            "last_ts",
            "zeroifnull(late_events) AS late_events",
        )
    )


def detect_schema_drift(log_lines: DataFrame, log_paths: Sequence[str]) -> DataFrame:
    """Report each top-level key and JSON type in the log, its frequency and whether it is loaded."""
    mapped_keys = [split_path(path)[0] for path in log_paths]
    # A file has few distinct type signatures, so aggregate them before parsing and exploding.
    signature_fields = (
        repartition_small_input(log_lines, "file_path", "line_no")
        .withColumn("line", try_validate_utf8(col("raw_line").cast("string")))
        .groupBy(
            "file_path", json_lines.extract_type_signature("line").alias("outline")
        )
        .agg(count("*").alias("lines"), F.min("delivered_at").alias("delivered_at"))
        .select("*", inline(json_lines.parse_type_signature("outline")))
    )
    return (
        signature_fields.groupBy("json_key", "json_type")
        .agg(
            F.sum("lines").alias("line_count"),
            count_distinct("file_path").alias("file_count"),
            F.min("delivered_at").alias("first_delivered"),
        )
        .withColumn("mapped", col("json_key").isin(mapped_keys))
    )
