"""UTF-8 repair and text normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    decode,
    encode,
    is_valid_utf8,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

# Matches well-formed UTF-8 byte sequences (RFC 3629) in text decoded as one character per byte.
_VALID_UTF8_PATTERN = "|".join(
    (
        r"[\x00-\x7F]++",
        r"[\xC2-\xDF][\x80-\xBF]",
        r"\xE0[\xA0-\xBF][\x80-\xBF]",
        r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
        r"\xED[\x80-\x9F][\x80-\xBF]",
        r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
        r"[\xF1-\xF3][\x80-\xBF]{3}",
        r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
    )
)
_SINGLE_BYTE_CHARSET = "ISO-8859-1"
INVALID_BYTE_REPLACEMENT = "^"

# Spark has no Unicode normalization function, but ships the ICU library for its collations.
_NORMALIZER_CLASS = "com.ibm.icu.text.Normalizer"


def repair_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid byte with ``^``."""
    text = raw.cast("string")
    sanitized = regexp_replace(
        decode(raw, _SINGLE_BYTE_CHARSET),
        rf"\G((?:{_VALID_UTF8_PATTERN})*+)[\x80-\xFF]",
        f"$1{INVALID_BYTE_REPLACEMENT}",
    )
    repaired = encode(sanitized, _SINGLE_BYTE_CHARSET).cast("string")
    return when(is_valid_utf8(text), text).otherwise(repaired)


def valid_utf8_bytes(raw: Column) -> Column:
    """Return the length in bytes of the longest valid UTF-8 prefix."""
    latin1_text = decode(raw, _SINGLE_BYTE_CHARSET)
    return length(regexp_extract(latin1_text, rf"\A(?:{_VALID_UTF8_PATTERN})*+", 0))


def _unicode_lower(text: Column) -> Column:
    # The root collation makes the result independent of the JVM's locale.
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def _normalize_unicode(text: Column, method: str, compatibility: bool) -> Column:
    normalized = java_method(
        lit(_NORMALIZER_CLASS), lit(method), text, lit(compatibility)
    )
    return when(length(text) < octet_length(text), normalized).otherwise(text)


def normal_form(text: Column) -> Column:
    """Apply NFC, lowercase, and collapse and trim whitespace, keeping accents and punctuation."""
    lowercased = _unicode_lower(
        _normalize_unicode(text, "compose", compatibility=False)
    )
    return trim(regexp_replace(lowercased, r"[ \t\r\n]+", " "))


def bare_words(text: Column) -> Column:
    """Normalize text to lowercase alphanumeric words, stripping accents and punctuation."""
    lowercased = _unicode_lower(
        _normalize_unicode(text, "decompose", compatibility=True)
    )
    unaccented = regexp_replace(lowercased, r"\p{InCombiningDiacriticalMarks}+", "")
    return trim(regexp_replace(unaccented, r"[^\p{L}\p{M}\p{N}]+", " "))
