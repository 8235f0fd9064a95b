"""Basic column helpers that ``pyspark.sql.functions`` does not provide."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def typed_null(sql_type: str) -> Column:
    """Return a null literal cast to ``sql_type``."""
    return lit(None).cast(sql_type)


def integer_divide(dividend: Column | str, divisor: int) -> Column:
    """Perform exact integer division, truncating toward zero. Spark's ``/`` is fractional."""
    return call_function("div", as_column(dividend), lit(divisor))
