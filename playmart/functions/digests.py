"""128-bit digests to shuffle or store in place of a wide row or an entire set.

The collision probability across a trillion distinct values is about 1 in 10^15.
The digests are not cryptographic and do not protect against deliberate collisions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct

DIGEST_FIELDS = ("digest_high", "digest_low")


def _seeded_hash_sql(seed: int, columns: Sequence[str]) -> str:
    # xxhash64 skips nulls, so include column positions to distinguish ('a', null) from (null, 'a').
    hash_args = ", ".join(
        f"{position}, `{name}`" for position, name in enumerate(columns)
    )
    return f"xxhash64({seed}, {hash_args})"


def row_digest(*columns: str) -> Column:
    """Hash ``columns`` into a deterministic, null-safe struct of ``DIGEST_FIELDS``."""
    hash_exprs = (
        f"{_seeded_hash_sql(seed, columns)} AS {name}"
        for seed, name in enumerate(DIGEST_FIELDS)
    )
    return struct(*map(expr, hash_exprs))


def set_digest(*columns: str) -> Column:
    """Aggregate rows into an order-independent digest struct. The rows must be distinct."""
    hash_exprs = (
        f"bit_xor({_seeded_hash_sql(seed, columns)}) AS {name}"
        for seed, name in enumerate(DIGEST_FIELDS)
    )
    return struct(*map(expr, hash_exprs))
