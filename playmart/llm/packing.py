"""Bin-pack tokenised documents into training sequences, splitting only those that exceed capacity.

Only the histogram of piece lengths is collected to the driver. The resulting plan maps each piece's
rank by length to a position in a sequence, and is joined to the ranked pieces.
"""

from __future__ import annotations

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from playmart.llm.documents import doc_id, sanitized_text
from playmart.llm.packing_plan import Layout, plan_layouts
from playmart.llm.ragged import as_binary, lengths_to_offsets, subdivide
from playmart.llm.tasks import Columns, map_batches, materialize
from playmart.llm.tokenizing import TokenizerFile
from playmart.operators.ranking import with_global_row_number
from playmart.session import create_small_dataframe

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def _tokenize_and_split(
    tokenizer: Broadcast[TokenizerFile],
    capacity: int,
    end_id: int,
    docs: pa.RecordBatch,
) -> Columns:
    token_ids, offsets = tokenizer.value.encoder.encode(docs["text"], end_id)
    doc_indices, starts, lengths = subdivide(np.diff(offsets), capacity)
    return {
        "doc_id": docs["doc_id"].take(doc_indices),
        "piece": starts // capacity,
        "start": starts,
        "length": lengths,
        "ids": as_binary(token_ids, lengths_to_offsets(lengths)),
    }


def split_into_pieces(
    docs: DataFrame, tokenizer: TokenizerFile, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each row, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``. Null or empty text yields only ``end_id``.
    Rows with a null or duplicate ``doc_id`` are processed like any other.
    """
    split_batch = partial(
        _tokenize_and_split, tokenizer.broadcast(docs.sparkSession), capacity, end_id
    )
    return map_batches(
        docs.select(doc_id(), sanitized_text()), split_batch, _PIECES_SCHEMA, "text"
    )


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length_bucket = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in pieces.groupBy(length_bucket).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have from 1 to {capacity} tokens"
        )
    return histogram


def _build_slots(spark: SparkSession, layouts: list[Layout]) -> DataFrame:
    """Build one row per layout and length, mapping a range of piece ranks to sequence positions.

    Each layout exhausts a length or a configuration, so the capacity bounds the row count.
    """
    slots, first_sequence = [], 0
    for layout in layouts:
        offset = 0
        for length, copies in layout.copies.items():
            slots.append(
                (length, copies, first_sequence, offset, copies * layout.count)
            )
            offset += length * copies
        first_sequence += layout.count
    slots.sort()
    first_ranks = accumulate((slot[-1] for slot in slots), initial=0)
    return create_small_dataframe(
        spark,
        ((*slot, first_rank) for slot, first_rank in zip(slots, first_ranks)),
        "length bigint, copies bigint, first_sequence bigint, first_offset bigint, "
        "n_pieces bigint, first_rank bigint",
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, leaving no gaps between pieces.

    Requires ``doc_id``, ``piece`` and ``length``. Other columns pass through, except that existing
    ``sequence_id`` and ``offset`` columns are replaced. Ties in length are broken by id. Ranking is
    range-partitioned, so a skewed length is spread across many tasks.
    """
    sort_cols = ["length", "doc_id", "piece"]
    row_id = monotonically_increasing_id().alias("row")
    payload = struct("*").alias("carried")
    keyed_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(*sort_cols, row_id, payload)
    )
    slots = _build_slots(
        pieces.sparkSession,
        plan_layouts(_compute_length_histogram(keyed_pieces, capacity)),
    )
    rank_in_slot = col("rank") - col("first_rank")
    copies = col("copies")
    assignments = (
        with_global_row_number(
            keyed_pieces.drop("carried"), [*sort_cols, "row"], "rank"
        )
        .join(broadcast(slots), "length")
        .filter(rank_in_slot.between(0, col("n_pieces") - 1))
        .select(
            "row",
            (col("first_sequence") + call_function("div", rank_in_slot, copies)).alias(
                "sequence_id"
            ),
            (col("first_offset") + rank_in_slot % copies * col("length")).alias(
                "offset"
            ),
        )
    )
    packed = keyed_pieces.join(assignments.hint("shuffle_hash"), "row")
    return packed.select("carried.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
