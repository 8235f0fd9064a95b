"""Helpers for ragged arrays: variable-length sequences stored as a flat array plus offsets."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 * 2**20

_BYTE_DTYPE = np.dtype("u1")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_sequence(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each item of the flat array within its own sequence."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive items that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def subdivide(
    lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chunk sequences by ``max_length``; return each chunk's sequence index, start and length."""
    chunk_counts = -(-lengths // max_length)
    parent_indices = np.repeat(np.arange(len(lengths)), chunk_counts)
    starts = positions_in_sequence(chunk_counts) * max_length
    return (
        parent_indices,
        starts,
        np.minimum(lengths[parent_indices] - starts, max_length),
    )


def slices_by_bytes(values: pa.Array, budget: int = BATCH_BYTES) -> list[slice]:
    """Split strings into contiguous, evenly sized batches of up to roughly ``budget`` bytes.

    A batch may exceed its target size by less than the length of its last string.
    """
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    total_bytes = max(int(offsets[-1]), 1)
    batch_offsets = run_offsets(offsets[:-1] * -(-total_bytes // budget) // total_bytes)
    return [slice(*bounds) for bounds in pairwise(batch_offsets.tolist())]


def flatten(
    values: pa.Array, dtype: np.dtype = _BYTE_DTYPE
) -> tuple[np.ndarray, np.ndarray]:
    """View non-null string or binary values as a flat array and its offsets."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    if not offsets[-1]:
        return np.empty(0, dtype), offsets
    values = values.cast(pa.large_binary())
    _, byte_offsets, content = values.buffers()
    start_byte = np.frombuffer(byte_offsets, np.int64)[values.offset]
    items = np.frombuffer(content.slice(start_byte, offsets[-1]), dtype)
    return items, offsets // dtype.itemsize


def as_binary(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert each sequence to one binary value. This is the inverse of ``flatten``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def join_values(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary ``values`` between each pair of consecutive ``offsets``."""
    content, value_offsets = flatten(values)
    return as_binary(content, value_offsets[offsets])
