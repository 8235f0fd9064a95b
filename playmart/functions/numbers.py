"""Strict parsers for numeric strings.

Spark's casts accept formats that are invalid in the sources (whitespace, ``1d``, ``NaN``), so each
parser validates the format first. Malformed input, or input that overflows the type, yields null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    left,
    length,
    lit,
    substr,
    substring_index,
    trim,
    when,
)

JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_INTEGER_PATTERN = r"-?[0-9]++"
_PLAIN_DECIMAL_PATTERN = r"[0-9]++(?:\.[0-9]++)?"
_ANY_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

MAX_DURATION_MS = 2**63 - 1


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def integer(text: Column, sql_type: str) -> Column:
    """Parse an integer consisting of an optional minus sign followed by digits."""
    return when(_full_match(text, _INTEGER_PATTERN), text.try_cast(sql_type))


def _parse_rounded(text: Column, pattern: str, sql_type: str) -> Column:
    # Check the approximate magnitude first, as exact arithmetic would expand extreme exponents.
    magnitude = F.abs(text.try_cast("double"))
    bounded_text = when(magnitude < 0.25, "0").when(magnitude < 1e38, text)
    return when(_full_match(text, pattern), bounded_text).try_cast(sql_type)


def rounded_json_number(text: Column, sql_type: str) -> Column:
    """Parse a JSON number as a scale-0 decimal, rounding half away from zero."""
    return _parse_rounded(text, JSON_NUMBER, sql_type)


def rounded_decimal(text: Column, sql_type: str) -> Column:
    """Trim and parse a number (optional sign, point and exponent) as a rounded scale-0 decimal."""
    return _parse_rounded(trim(text), _ANY_DECIMAL_PATTERN, sql_type)


def parse_degrees(text: Column, limit: int) -> Column:
    """Parse plain decimal degrees, optionally negative, between ``-limit`` and ``limit``."""
    degrees = text.try_cast("double")
    return when(
        _full_match(text, f"-?{_PLAIN_DECIMAL_PATTERN}")
        & degrees.between(-limit, limit),
        degrees,
    )


def _is_valid_length(text: Column) -> Column:
    return _full_match(text, f"(?=[0.]*+[1-9]){_PLAIN_DECIMAL_PATTERN}")


def parse_length_seconds(text: Column) -> Column:
    """Parse a song duration in seconds, which must be a positive plain decimal."""
    return when(_is_valid_length(text), text.try_cast("double"))


def length_ms(text: Column) -> Column:
    """Parse a song duration in seconds and convert it to milliseconds, rounding up.

    An integer millisecond value is less than the result if and only if it is less than the exact
    duration, at any precision. Durations that overflow a bigint are capped at ``MAX_DURATION_MS``.
    """
    integer_digits = length(substring_index(text, ".", 1))
    truncated_ms = (
        left(text, integer_digits + 4).try_cast("decimal(18,3)") * 1000
    ).cast("bigint")
    has_remainder = btrim(substr(text, integer_digits + 5), lit("0")) != ""
    ceil_ms = truncated_ms + has_remainder.cast("bigint")
    return when(_is_valid_length(text), coalesce(ceil_ms, lit(MAX_DURATION_MS)))
