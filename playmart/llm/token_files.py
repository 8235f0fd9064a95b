"""Write and read a corpus as Huffman-coded token ids, sorted by document id.

A token directory contains:

``part=<number>/*.parquet``
    One row per *segment*, ordered by partition and then by ``start``, the segment's token offset
    within its partition. A segment indexes consecutive documents (``doc_ids``, ``n_tokens``) and
    stores their token ids as one bit ``stream``. ``checkpoints`` holds the bit offsets of its
    independently decodable blocks. Parquet is only the container; its compression is disabled.
``_code.json``
    The block size and each token id's code length, which define the canonical Huffman code. It is
    written last as a commit marker, so a directory without it is incomplete.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    format_string,
    spark_partition_id,
    xxhash64,
)

from playmart import filesystem, scratch
from playmart.llm.documents import doc_id, sanitized_text
from playmart.llm.huffman import HuffmanCode, compute_code_lengths
from playmart.llm.ragged import as_binary, lengths_to_offsets, slices_by_bytes
from playmart.llm.tasks import (
    Columns,
    arrow_schema,
    map_batches,
    ship_package,
    materialize,
)
from playmart.llm.tokenizing import TOKEN_ID_DTYPE, TokenizerFile

_SEGMENT_INDEX_SCHEMA = (
    "start bigint, size bigint, doc_ids array<bigint>, n_tokens array<bigint>"
)
_SEGMENTS_SCHEMA = (
    f"{_SEGMENT_INDEX_SCHEMA}, checkpoints array<bigint>, stream binary, part string"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def _build_zstd_segments(
    docs: DataFrame, tokenizer: TokenizerFile, end_id: int
) -> DataFrame:
    """Sort and tokenize texts, compressing ids with zstd as the Huffman code is not yet known."""
    schema = f"{_SEGMENT_INDEX_SCHEMA}, ids binary"
    output_schema = arrow_schema(schema)
    broadcast_tokenizer = tokenizer.broadcast(docs.sparkSession)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in batches:
            for rows in slices_by_bytes(batch["text"]):
                ids, offsets = broadcast_tokenizer.value.encoder.encode(
                    batch["text"][rows], end_id
                )
                segment = {
                    "start": start,
                    "size": len(ids),
                    "doc_ids": batch["doc_id"][rows].to_pylist(),
                    "n_tokens": np.diff(offsets),
                    "ids": zstandard.compress(ids.tobytes(), level=1),
                }
                yield pa.RecordBatch.from_pylist([segment], output_schema)
                start += len(ids)

    ship_package(docs.sparkSession)
    sort_keys = ["doc_id", xxhash64("text")]
    return (
        docs.select(doc_id(), sanitized_text())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(tokenize_partition, schema)
        .withColumn("part", format_string("%08d", spark_partition_id()))
    )


def _decompress_ids(compressed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed.as_buffer()), TOKEN_ID_DTYPE)


def _count_ids(segments: pa.RecordBatch) -> Columns:
    counts = np.bincount(
        np.concatenate([_decompress_ids(ids) for ids in segments["ids"]])
    )
    distinct_ids = np.flatnonzero(counts)
    return {"id": distinct_ids, "count": counts[distinct_ids]}


def _fit_huffman_code(segments: DataFrame, max_code_bits: int) -> HuffmanCode:
    """Fit a Huffman code to corpus token counts, collecting at most one row per vocabulary id."""
    counts = map_batches(
        segments.select("ids"), _count_ids, "id bigint, count bigint", "ids"
    )
    totals = (
        counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow().sort_by("id")
    )
    code_lengths = compute_code_lengths(totals["count"].to_numpy(), max_code_bits)
    return HuffmanCode(totals["id"].to_numpy(), code_lengths)


def _encode_segments(
    code: HuffmanCode, block: int, segments: pa.RecordBatch
) -> Columns:
    streams, checkpoints = zip(
        *(code.encode(_decompress_ids(ids), block) for ids in segments["ids"])
    )
    input_columns = dict(zip(segments.column_names, segments.columns))
    return {**input_columns, "checkpoints": checkpoints, "stream": streams}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: TokenizerFile,
    end_id: int,
    max_code_bits: int = 18,
    block: int = 256,
) -> None:
    """Write each row's token ids, followed by ``end_id``, to a new directory at ``path``.

    A null or empty text produces only ``end_id``. Every row is written: rows with a null document
    id come first, and rows with the same id are ordered by a hash of their text.
    """
    spark = docs.sparkSession
    with scratch.scope(spark):
        staged = materialize(_build_zstd_segments(docs, tokenizer, end_id))
        code = _fit_huffman_code(staged, max_code_bits)
        encoded = map_batches(
            staged, partial(_encode_segments, code, block), _SEGMENTS_SCHEMA, "ids"
        )
        encoded.write.partitionBy("part").parquet(path, compression="none")
    header = {
        "block": block,
        "ids": code.symbols.tolist(),
        "lengths": code.lengths.tolist(),
    }
    filesystem.write_text_atomic(spark, f"{path}/_code.json", json.dumps(header))


def _decode_segments(
    code: HuffmanCode, block: int, segments: pa.RecordBatch
) -> Columns:
    starts, ids = [], []
    for row in range(len(segments)):
        offsets = lengths_to_offsets(segments["n_tokens"][row].values.to_numpy())
        checkpoints = segments["checkpoints"][row].values.to_numpy()
        decoded = code.decode(
            segments["stream"][row].as_py(), checkpoints, block, offsets[-1]
        )
        starts.append(segments["start"][row].as_py() + offsets[:-1])
        ids.append(as_binary(decoded.astype(TOKEN_ID_DTYPE, copy=False), offsets))
    return {
        "doc_id": segments["doc_ids"].flatten(),
        "start": np.concatenate(starts),
        "n_tokens": segments["n_tokens"].flatten(),
        "ids": pa.concat_arrays(ids),
    }


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a token directory as one ``(doc_id, start, n_tokens, ids)`` row per document.

    ``start`` is the document's token offset in the corpus. ``ids`` holds little-endian unsigned
    32-bit integers and includes the end token id.
    """
    header = json.loads(filesystem.read_text(spark, f"{path}/_code.json"))
    code = HuffmanCode(header["ids"], header["lengths"])
    segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(path)
    # One row per writer shuffle partition, so the unpartitioned window and broadcast stay small.
    part_sizes = segments.groupBy("part").agg(F.sum("size").alias("size"))
    part_offset = F.sum("size").over(Window.orderBy("part")) - col("size")
    with_offsets = segments.join(
        broadcast(part_sizes.select("part", part_offset.alias("before"))), "part"
    )
    with_offsets = with_offsets.withColumn("start", col("before") + col("start"))
    decode = partial(_decode_segments, code, header["block"])
    return map_batches(with_offsets, decode, _DOCUMENTS_SCHEMA, "stream")
