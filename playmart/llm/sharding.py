"""Assign documents to shards using a consistent-hashing lookup table.

Implements Maglev hashing (Eisenbud et al., NSDI 2016). Slot counts differ by at most one between
shards, and adding or removing a shard moves few documents between the others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, isnull, lit, pmod, when, xxhash64
from xxhash import xxh64_intdigest

from playmart.llm.documents import doc_id, sanitized_text
from playmart.operators.sizing import MAX_BROADCAST_ROWS
from playmart.session import create_small_dataframe

TABLE_SIZE = 65_537


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, isqrt(number) + 1)
    )


def _slot_permutation(shard: str, table_size: int) -> Iterator[int]:
    """Permute the slots based on the shard name. A prime size lets any stride visit every slot."""
    offset = xxh64_intdigest(shard.encode(), seed=0) % table_size
    stride = xxh64_intdigest(shard.encode(), seed=1) % (table_size - 1) + 1
    return ((offset + i * stride) % table_size for i in range(table_size))


def build_lookup_table(
    shards: Iterable[str], table_size: int = TABLE_SIZE
) -> list[str]:
    """Map slots to shards round-robin, giving each shard the next free slot in its permutation."""
    names = sorted(set(shards))
    if not (
        _is_prime(table_size) and 0 < len(names) <= table_size <= MAX_BROADCAST_ROWS
    ):
        raise ValueError(
            f"{len(names)} shards need a prime number of slots, from one each up to "
            f"{MAX_BROADCAST_ROWS} in all, and there must be a shard"
        )
    permutations = {name: _slot_permutation(name, table_size) for name in names}
    shard_by_slot: dict[int, str] = {}
    for name in islice(cycle(names), table_size):
        shard_by_slot[
            next(slot for slot in permutations[name] if slot not in shard_by_slot)
        ] = name
    return [shard_by_slot[slot] for slot in range(table_size)]


def assign_shards(
    docs: DataFrame, shards: Iterable[str], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns of ``docs``, without a shuffle.

    The slot is a hash of the id, so neither a large source nor heavily duplicated text causes
    skew, and duplicate rows are co-located. Rows with a null id are hashed by their text.
    """
    slots = enumerate(build_lookup_table(shards, table_size))
    lookup = create_small_dataframe(
        docs.sparkSession, slots, "slot bigint, shard string"
    )
    shard_key = xxhash64(doc_id(), when(isnull("doc_id"), sanitized_text()))
    docs_with_slot = docs.drop("slot", "shard").withColumn(
        "slot", pmod(shard_key, lit(table_size))
    )
    sharded = docs_with_slot.join(
        broadcast(lookup), docs_with_slot["slot"] == lookup["slot"], "left"
    )
    return sharded.drop(lookup["slot"])


def write_shards(
    docs: DataFrame, path: str, shards: Iterable[str], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Write ``docs`` to the new folder ``path``, partitioned by shard, and read them back.

    A shard that is too large for one task is split across multiple tasks and files.
    """
    sharded = assign_shards(docs, shards, table_size)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)
