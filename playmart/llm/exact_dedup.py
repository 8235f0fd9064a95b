"""Exact text deduplication using a tree merge of sorted digest runs.

Each input partition sorts its digests into a run with one entry per distinct text. Each round
merges groups of ``fan_in`` adjacent runs, as in a binomial tree. Every group is range-partitioned
by digest, so a node stays as small as a leaf and no task ever holds the entire root. A text has at
most one entry per run, regardless of how many duplicates it has.

At every level, entries are merged under the smallest id only if their SHA-256, text length and an
independent checksum all match. Finally, duplicates are verified byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    unhex,
    xxhash64,
)

from playmart import scratch
from playmart.llm.documents import (
    identity,
    filter_kept_rows,
    collapse_whitespace,
    sanitized_text,
    join_by_identity,
)
from playmart.llm.ragged import as_binary, flatten, run_offsets
from playmart.llm.tasks import (
    Columns,
    map_batches,
    materialize,
    materialize_and_clean_up,
)
from playmart.operators.joins import skew_join

MAX_NODE_ENTRIES = 500_000

_DEDUP_KEYS = ["digest", "n_bytes", "checksum"]
_RUNS_SCHEMA = "run bigint, slice bigint, entries binary"
_GROUPS_SCHEMA = (
    "digest binary, n_bytes bigint, checksum bigint, "
    "keep_id bigint, keep_row bigint, group_size bigint"
)

# Big-endian, so a bytewise sort orders entries by dedup key with the row to keep first.
_ENTRY_DTYPE = np.dtype(
    [
        ("digest", "V32"),
        ("n_bytes", ">i8"),
        ("checksum", ">i8"),
        ("has_no_id", "?"),
        ("shifted_id", ">i8"),
        ("row", ">i8"),
        ("size", ">i8"),
    ]
)
# Flipping this bit makes negative ids sort before positive ones.
_SIGN_BIT = np.iinfo(np.int64).min


def _key_of(text: Column) -> list[Column]:
    return [
        unhex(sha2(text, 256)).alias("digest"),
        octet_length(text).cast("bigint").alias("n_bytes"),
        xxhash64(text).alias("checksum"),
    ]


def _merge_sorted_runs(entries: np.ndarray) -> np.ndarray:
    """Merge entries into one sorted run with the smallest id and total group size per dedup key.

    NumPy's stable sort is a merge sort that detects presorted runs and only has to merge them.
    """
    entries = entries[
        np.argsort(entries.view(f"S{_ENTRY_DTYPE.itemsize}"), kind="stable")
    ]
    group_starts = run_offsets(*(entries[name] for name in _DEDUP_KEYS))[:-1]
    merged = entries[group_starts]
    merged["size"] = np.add.reduceat(entries["size"], group_starts)
    return merged


def _partition_by_digest(entries: np.ndarray, run: int, slices: int) -> pa.Table:
    """Partition a sorted run into ``slices`` equal-width digest ranges."""
    digest_prefixes = np.ndarray(
        len(entries), ">u4", entries, strides=entries.strides
    ).astype(np.int64)
    slice_ids = digest_prefixes * slices >> 32
    offsets = run_offsets(slice_ids)
    partitions = as_binary(entries.view(np.uint8), offsets * _ENTRY_DTYPE.itemsize)
    return pa.table(
        {
            "run": [run] * len(partitions),
            "slice": slice_ids[offsets[:-1]],
            "entries": partitions,
        }
    )


def _build_leaf_runs(slices: int, rows: pa.RecordBatch) -> Columns:
    entries = np.empty(len(rows), _ENTRY_DTYPE)
    entries["digest"], _ = flatten(rows["digest"], _ENTRY_DTYPE["digest"])
    for name in ("n_bytes", "checksum", "row"):
        entries[name] = rows[name]
    entries["has_no_id"] = rows["doc_id"].is_null()
    entries["shifted_id"] = rows["doc_id"].fill_null(0).to_numpy() ^ _SIGN_BIT
    entries["size"] = 1
    run_ids = rows["run"].to_numpy()
    leaf_runs = pa.concat_tables(
        _partition_by_digest(_merge_sorted_runs(entries[run_ids == run]), run, slices)
        for run in np.unique(run_ids).tolist()
    )
    return {name: leaf_runs[name].combine_chunks() for name in leaf_runs.column_names}


def _merge_round(
    runs: DataFrame,
    fan_in: int,
    build_output: Callable[[np.ndarray, int], pa.Table],
    schema: str,
) -> DataFrame:
    def merge_node(node: pa.Table) -> pa.Table:
        entries, _ = flatten(node["entries"].combine_chunks(), _ENTRY_DTYPE)
        return build_output(_merge_sorted_runs(entries), node["run"][0].as_py())

    parent_runs = runs.withColumn("run", floor(col("run") / fan_in))
    return parent_runs.groupBy("run", "slice").applyInArrow(merge_node, schema)


def _to_groups_table(entries: np.ndarray) -> pa.Table:
    int_fields = {
        name: entries[name].astype(np.int64) for name in _ENTRY_DTYPE.names[1:]
    }
    return pa.table(
        {
            "digest": entries["digest"].tolist(),
            "n_bytes": int_fields["n_bytes"],
            "checksum": int_fields["checksum"],
            "keep_id": pa.array(
                int_fields["shifted_id"] ^ _SIGN_BIT, mask=int_fields["has_no_id"] == 1
            ),
            "keep_row": int_fields["row"],
            "group_size": int_fields["size"],
        }
    )


def _tree_merge_digests(digests: DataFrame, fan_in: int) -> DataFrame:
    """Merge digests into one row per distinct text."""
    max_run_id, max_run_size = (
        digests.groupBy("run").count().agg(F.max("run"), F.max("count")).first()
    )
    n_runs = (max_run_id or 0) + 1
    slices = ((max_run_size or 0) // MAX_NODE_ENTRIES + 1) * min(fan_in, n_runs)
    entries = digests.select(*_DEDUP_KEYS, "identity.doc_id", "row", "run")
    runs = map_batches(entries, partial(_build_leaf_runs, slices), _RUNS_SCHEMA)
    while (n_runs := -(-n_runs // fan_in)) > 1:
        slices *= min(fan_in, n_runs)
        runs = _merge_round(
            runs, fan_in, partial(_partition_by_digest, slices=slices), _RUNS_SCHEMA
        )
    return _merge_round(
        runs, fan_in, lambda root, _: _to_groups_table(root), _GROUPS_SCHEMA
    )


def _flag_duplicates(texts: DataFrame, fan_in: int) -> DataFrame:
    digests = materialize(
        texts.select(
            "identity",
            *_key_of(col("text")),
            monotonically_increasing_id().alias("row"),
            spark_partition_id().alias("run"),
        )
    )
    return skew_join(digests, _tree_merge_digests(digests, fan_in), _DEDUP_KEYS).select(
        "identity",
        "keep_row",
        "keep_id",
        "group_size",
        (col("row") == col("keep_row")).alias("kept"),
        "digest",
    )


def _verify_duplicate_texts(texts: DataFrame, decisions: DataFrame) -> None:
    """Raise ``ValueError`` if any duplicate's text differs from the kept text of its group."""
    duplicate_decisions = decisions.filter(col("group_size") > 1)
    group_members = duplicate_decisions.groupBy("identity", "keep_row").agg(
        F.max("kept").alias("kept")
    )
    with scratch.scope(texts.sparkSession):
        member_texts = materialize(join_by_identity(texts, group_members))
        kept_texts = member_texts.filter("kept").select(
            "keep_row", col("text").alias("original")
        )
        text_pairs = skew_join(
            member_texts.filter(~col("kept")), kept_texts.distinct(), ["keep_row"]
        )
        if n_mismatches := text_pairs.filter(col("text") != col("original")).count():
            raise ValueError(
                f"{n_mismatches} texts share all digests with a different text"
            )


def _get_dedup_decisions(
    docs: DataFrame, fan_in: int, compare_texts: bool
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("a merge takes at least two runs")
    texts = docs.select(identity(), collapse_whitespace(sanitized_text()).alias("text"))
    decisions = materialize_and_clean_up(
        docs.sparkSession, partial(_flag_duplicates, texts, fan_in)
    )
    if compare_texts:
        _verify_duplicate_texts(texts, decisions)
    return decisions


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = 8, compare_texts: bool = True
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for each input row.

    Texts are duplicates if they are identical after collapsing whitespace; null is treated as
    empty. Exactly one row per group is ``kept``, even if that row is itself duplicated: the one
    with the smallest id, or one with a null id if all ids are null. If ``compare_texts`` is false,
    bytewise verification is skipped and no text is shuffled.
    """
    return _get_dedup_decisions(docs, fan_in, compare_texts).select(
        "identity.doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, fan_in: int = 8, compare_texts: bool = True
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` flags as kept, with all columns unchanged."""
    return filter_kept_rows(docs, _get_dedup_decisions(docs, fan_in, compare_texts))
