"""Find passages duplicated across documents without shuffling every window of the corpus.

A window's ``anchor`` is its minimizer: the n-gram with the lowest hash, where n is a third of the
window size. Identical windows have the same anchor and adjacent windows usually share one, so
anchors are sparse. A window can only be a duplicate if another document contains its anchor. The
lowest ``doc_id`` with that anchor is the window's ``home``. A ``stretch`` is a candidate span of
consecutive such windows with the same home. All occurrences of a window fall in spans of that home.

The windows in the candidate spans are then counted. Duplicate windows that always occur
consecutively are merged into a *passage*, so an occurrence of any one implies the whole passage.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    sort_array,
    spark_partition_id,
    split,
    struct,
)

from playmart.llm.documents import IDENTITY_FIELD_DDL, join_by_identity
from playmart.llm.ragged import lengths_to_offsets, run_offsets, subdivide
from playmart.llm.tasks import Columns, map_batches, materialize
from playmart.llm.words import WordHashes
from playmart.operators.joins import skew_join

# A window's ``place`` bit-packs its span's partition id and row index, and its offset in the span.
_ROW_BITS, _OFFSET_BITS = 27, 12

_NO_WORD = -1


def _find_anchor_runs(window: int, docs: pa.RecordBatch) -> Columns:
    words = WordHashes.of(docs["text"])
    anchor_size = max(window // 3, 1)
    anchors = words.slide(
        words.run_hashes(anchor_size), window - anchor_size + 1, np.minimum
    )
    starts = np.flatnonzero(words.remaining >= window)
    offsets = run_offsets(words.owners[starts], anchors[starts])
    run_starts = starts[offsets[:-1]]
    return {
        "identity": docs["identity"].take(words.owners[run_starts]),
        "anchor": anchors[run_starts],
        "start": words.places[run_starts],
        "n_windows": np.diff(offsets),
    }


def _extract_candidate_spans(window: int, docs: pa.RecordBatch) -> Columns:
    rows = pc.list_parent_indices(docs["runs"]).to_numpy()
    starts, n_windows, home_ids = (
        field.to_numpy() for field in docs["runs"].flatten().flatten()
    )
    window_offsets = lengths_to_offsets(n_windows)
    span_offsets = run_offsets(rows, home_ids, starts - window_offsets[:-1])
    span_indices, chunk_starts, chunk_sizes = subdivide(
        np.diff(window_offsets[span_offsets]), 2**_OFFSET_BITS
    )
    first_runs = span_offsets[span_indices]
    rows, starts, n_words = (
        rows[first_runs],
        starts[first_runs] + chunk_starts,
        chunk_sizes + window - 1,
    )
    words = [text.split() for text in docs["text"].cast(pa.binary()).to_pylist()]
    return {
        "identity": docs["identity"].take(rows),
        "home": home_ids[first_runs],
        "start": starts,
        "n_words": n_words,
        "text": [
            b" ".join(words[row][start:end])
            for row, start, end in zip(rows, starts, starts + n_words)
        ],
    }


def find_stretches(texts: DataFrame, window: int) -> DataFrame:
    """Find candidate duplicate spans in ``(identity, text)`` rows.

    Returns ``(identity, home, start, n_words, text, place)``, with single-spaced ``text``.
    The result must be materialized before use so that the ``place`` values stay stable.
    """
    schema = f"{IDENTITY_FIELD_DDL}, anchor bigint, start int, n_windows int"
    anchor_runs = materialize(
        map_batches(texts, partial(_find_anchor_runs, window), schema, "text")
    )
    shared_anchors = (
        anchor_runs.groupBy("anchor")
        .agg(
            F.min("identity.doc_id").alias("home"),
            F.max("identity.doc_id").alias("last_id"),
        )
        .filter(col("home") < col("last_id"))
    )
    shared_runs = materialize(
        skew_join(anchor_runs, shared_anchors, ["anchor"])
        .groupBy("identity")
        .agg(
            sort_array(collect_set(struct("start", "n_windows", "home"))).alias("runs")
        )
    )
    stretches = map_batches(
        join_by_identity(texts, shared_runs),
        partial(_extract_candidate_spans, window),
        f"{IDENTITY_FIELD_DDL}, home bigint, start int, n_words int, text string",
        "text",
    )
    partition_prefix = shiftleft(spark_partition_id().cast("bigint"), _ROW_BITS)
    span_id = partition_prefix + monotonically_increasing_id() % 2**_ROW_BITS
    # Co-locate spans by ``home`` so that map-side aggregation combines most duplicates.
    rebalanced = stretches.hint("rebalance", "home")
    return rebalanced.withColumn("place", shiftleft(span_id, _OFFSET_BITS))


def _hash_windows(window: int, stretches: pa.RecordBatch) -> Columns:
    words = WordHashes.of(stretches["text"])
    starts = np.flatnonzero(words.remaining >= window)
    span_indices = words.owners[starts]
    offsets = words.places[starts]
    prev_word_hashes = (words.hashes[starts - 1] >> 33).astype(np.int32)
    return {
        "home": stretches["home"].take(span_indices),
        "window": words.run_hashes(window)[starts],
        "doc_id": stretches["doc_id"].take(span_indices),
        "place": stretches["place"].to_numpy()[span_indices] + offsets,
        "before": np.where(offsets > 0, prev_word_hashes, _NO_WORD),
    }


def _chain_windows(window: int, recurring: pa.RecordBatch) -> Columns:
    """Merge each window with its predecessor if it always follows it and their counts match.

    A chain that crosses a batch boundary yields two passages, which together match the same words.
    """
    positions = recurring["place"].to_numpy()
    segment_ids = np.cumsum(~recurring["always_follows"].to_numpy(zero_copy_only=False))
    offsets = run_offsets(
        positions - np.arange(len(positions)),
        recurring["count"].to_numpy(),
        segment_ids,
    )
    return {
        "place": positions[offsets[:-1]],
        "n_words": np.diff(offsets) + window - 1,
        "first_id": recurring["first_id"].take(offsets[:-1]),
    }


def confirm_passages(stretches: DataFrame, window: int) -> DataFrame:
    """Return ``(home, place, n_words, first_id, text)`` for each duplicated passage.

    ``first_id`` is the lowest ``doc_id`` that contains the passage.
    """
    windows = map_batches(
        stretches.select("identity.doc_id", "home", "place", "text"),
        partial(_hash_windows, window),
        "home bigint, window bigint, doc_id bigint, place bigint, before int",
        "text",
    )
    always_follows = (F.min("before") == F.max("before")) & (
        F.min("before") != _NO_WORD
    )
    span_id = shiftright("place", _OFFSET_BITS).alias("stretch")
    recurring = (
        windows.groupBy("home", "window")
        .agg(
            F.min("place").alias("place"),
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            count("*").alias("count"),
            always_follows.alias("always_follows"),
        )
        .filter(col("first_id") < col("last_id"))
        .select("place", "first_id", "count", "always_follows")
        .repartition(span_id)
        .sortWithinPartitions("place")
    )
    schema = "place bigint, n_words int, first_id bigint"
    chains = map_batches(recurring, partial(_chain_windows, window), schema)
    chains_by_span = chains.groupBy(span_id).agg(
        collect_list(struct("*")).alias("chains")
    )
    offset = (col("place") % 2**_OFFSET_BITS).cast("int")
    return (
        chains_by_span.join(stretches.select(span_id, "home", "text"), "stretch")
        .select("home", "chains", split("text", " ").alias("words"))
        .select("home", "words", inline("chains"))
        .withColumn(
            "text", array_join(F.slice("words", offset + 1, col("n_words")), " ")
        )
        .drop("words")
    )
