"""Validation of declared types, required columns and lengths, which Parquet does not enforce."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    to_json,
    when,
    zeroifnull,
)

from playmart.functions.basics import typed_null
from playmart.warehouse.tables import Field, Table

REJECT_REASON = "reject_reason"
REJECT_COLUMN = "reject_column"
RAW_RECORD = "raw_record"
REJECTION_FIELDS = (
    Field(REJECT_REASON),
    Field(REJECT_COLUMN),
    Field(RAW_RECORD, "binary"),
)

# The reject reason reported when each rule is violated.
_REASON_BY_RULE = {
    "number": "bad_value",
    "not_null": "missing_value",
    "max_bytes": "too_long",
}


class Check(NamedTuple):
    """A validation rule on one column. ``broken`` is true on violation and is never null."""

    rule: str
    column: str
    broken: Column


def _build_conversions(table: Table, df: DataFrame) -> dict[str, Column]:
    """Build a conversion expression for each column that does not have its declared type."""
    input_types = dict(df.dtypes)
    return {
        field.name: (
            field.from_text(col(field.name), field.type)
            if input_types[field.name] == "string"
            else col(field.name).try_cast(field.type)
        )
        for field in table.data_fields
        if input_types[field.name] != field.type
    }


def _assemble_checks(table: Table, conversions: dict[str, Column]) -> list[Check]:
    fields = sorted(table.data_fields, key=lambda field: field.name)
    type_checks = [
        Check("number", name, isnotnull(name) & isnull(conversions[name]))
        for name in sorted(conversions)
    ]
    not_null_checks = [
        Check("not_null", field.name, isnull(field.name))
        for field in fields
        if field.required
    ]
    length_checks = [
        Check(
            "max_bytes",
            field.name,
            zeroifnull(octet_length(field.name)) > field.max_bytes,
        )
        for field in fields
        if field.max_bytes is not None
    ]
    return type_checks + not_null_checks + length_checks


def build_checks(table: Table, df: DataFrame) -> list[Check]:
    """Build the type, not-null and length checks, in that order, each sorted by column name."""
    return _assemble_checks(table, _build_conversions(table, df))


def _first_violation(
    table: Table, df: DataFrame, conversions: dict[str, Column]
) -> Column:
    """Return ``array(reason, column)`` for an upstream rejection or else the first failed check."""
    violations = [
        when(check.broken, lit([_REASON_BY_RULE[check.rule], check.column]))
        for check in _assemble_checks(table, conversions)
    ]
    reason, column = (
        col(name) if name in df.columns else typed_null("string")
        for name in (REJECT_REASON, REJECT_COLUMN)
    )
    return coalesce(when(reason.isNotNull(), array(reason, column)), *violations)


def validate_rows(table: Table, df: DataFrame) -> DataFrame:
    """Cast ``df`` to the table's types and flag invalid rows.

    A rejected row gets the reason and column of its first failed check, plus its original content
    in ``raw_record``. All three are null for valid rows. A reason or raw record already set
    upstream is preserved.
    """
    conversions = _build_conversions(table, df)
    if RAW_RECORD in df.columns:
        raw_record = col(RAW_RECORD)
    else:
        raw_record = to_json(struct(*table.data_columns)).cast("binary")
    violation = col("_fault")
    rejection_columns = {
        REJECT_REASON: violation[0],
        REJECT_COLUMN: violation[1],
        RAW_RECORD: when(violation.isNotNull(), raw_record),
    }
    return (
        df.withColumn("_fault", _first_violation(table, df, conversions))
        .withColumns(conversions | rejection_columns)
        .drop("_fault")
    )


def _passes_all_checks(
    table: Table, df: DataFrame, conversions: dict[str, Column]
) -> Column:
    """Combine all checks into a plain AND predicate that Spark can push down through joins."""
    not_rejected = isnull(REJECT_REASON) if REJECT_REASON in df.columns else lit(True)
    return reduce(
        lambda acc, check: acc & ~check.broken,
        _assemble_checks(table, conversions),
        not_rejected,
    )


def filter_valid_rows(table: Table, df: DataFrame) -> DataFrame:
    """Return the rows that pass validation, cast to the table's types, without writing them."""
    conversions = _build_conversions(table, df)
    valid_df = df.filter(_passes_all_checks(table, df, conversions))
    return valid_df.withColumns(conversions).drop(
        REJECT_REASON, REJECT_COLUMN, RAW_RECORD
    )


def refused(table: Table, df: DataFrame) -> DataFrame:
    """Return the rows that fail validation, unmodified."""
    return df.filter(~_passes_all_checks(table, df, _build_conversions(table, df)))
