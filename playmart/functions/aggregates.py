"""Aggregate expressions with an optional ``where`` filter on the rows of each group.

Unlike window functions, these partially aggregate before the shuffle and scale to any group size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, call_function, lit, struct, when, zeroifnull

from playmart.functions.basics import as_column


def _mask_where(value: Column, where: Column | None) -> Column:
    return value if where is None else when(where, value)


def first_by(
    value: Column | str, *order: Column | str, where: Column | None = None
) -> Column:
    """Return the first ``value`` in ascending ``order`` (min on ties), or null if no rows match."""
    return F.min(_mask_where(struct(*order, as_column(value).alias("picked")), where))[
        "picked"
    ]


def last_by(
    value: Column | str, *order: Column | str, where: Column | None = None
) -> Column:
    """Return the last ``value`` in ascending ``order`` (max on ties), or null if no rows match."""
    return F.max(_mask_where(struct(*order, as_column(value).alias("picked")), where))[
        "picked"
    ]


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value``, returning 0 instead of null if there are no values."""
    return zeroifnull(F.sum(_mask_where(as_column(value), where)))


def bitmask_agg(position: Column) -> Column:
    """Aggregate ``position`` values (ints from 0 to 63) into a bigint bitmask."""
    return bit_or(call_function("shiftleft", lit(1).cast("bigint"), position))
