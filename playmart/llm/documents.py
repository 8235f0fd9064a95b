"""The document schema and helpers shared by all corpus operators.

A document is a row with an integer ``doc_id`` and a ``text``. Null text is treated as empty, and
invalid UTF-8 bytes as U+FFFD. Words are separated by ASCII whitespace. Null ids and duplicate rows
are allowed; each operator documents how it handles them. Other columns are never inspected, so
their names cannot collide with an operator's internal columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    regexp_replace,
    some,
    struct,
    xxhash64,
)

from playmart.operators.joins import splittable_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
IDENTITY_FIELD_DDL = "identity struct<doc_id: bigint, text_hash: bigint>"

# Matches any whitespace run except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the ``documents`` table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def identity() -> Column:
    """Build a compact join key to match results to a row, even if its id is null or not unique."""
    return struct(doc_id(), xxhash64("text").alias("text_hash")).alias("identity")


def collapse_whitespace(text: Column) -> Column:
    """Replace each whitespace run in ``text`` with a single space."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def join_by_identity(
    docs: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join narrow ``results`` to documents on ``identity``, using the same strategy at any size.

    A shuffle hash join with ``results`` as the build side avoids sorting or spilling the texts.
    """
    return splittable_join(docs, results.hint("shuffle_hash"), ["identity"], how)


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` flagged as kept, deduplicated by identity.

    ``decisions`` must contain one ``(identity, kept)`` row per row of ``docs``.
    """
    decision_summary = decisions.groupBy("identity").agg(
        some("kept").alias("kept"), count("*").alias("n")
    )
    keyed_docs = docs.select(identity(), struct("*").alias("document"))
    kept_docs = join_by_identity(keyed_docs, decision_summary.filter("kept"))
    deduplicated_docs = kept_docs.filter(col("n") > 1).dropDuplicates(["identity"])
    return (
        kept_docs.filter(col("n") == 1)
        .unionByName(deduplicated_docs)
        .select("document.*")
    )
