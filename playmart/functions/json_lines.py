"""Lossless parsing of JSON Lines input, where each line should contain one JSON object.

``from_json`` alone would lose information: it reformats numbers (``1.50`` becomes ``1.5``) and
nested values, and it ignores trailing content after the first object. Each line is therefore
rewritten as a flat object with those values quoted before it is passed to ``from_json``.

The ``line_col`` argument is the name of a string column.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, regexp_replace
from pyspark.sql.types import StringType, StructField, StructType

from playmart.functions.numbers import JSON_NUMBER

_WHITE_SPACE = r"' \t\r\n'"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches one token: a bracket or the text between two. Brackets inside strings are ignored.
_RUN_OR_BRACKET_PATTERN = rf'(?s)(?:[^"\[\]{{}}]++|{_STRING_PATTERN})++|.'
# A key-value pair in a flat object. Captures the key and the first character of a non-string value.
_MEMBER_PATTERN = rf"({_STRING_PATTERN})\s*+:\s*+(?:{_STRING_PATTERN}|([^,])[^,}}]*+)"

# Two patterns for finding numbers. The any-key one scans the line string by string. The plain-key
# one is twice as fast, because a quote after a plain character can only be a closing quote.
_PLAIN_CHAR_PATTERN = r"[^\\{\[,:\s]"
_ANY_KEY_NUMBER_PATTERN = (
    rf'\G((?:[^":]++|{_STRING_PATTERN}|:(?!\s*+[-0-9]))*+:\s*+)({JSON_NUMBER})'
)
_PLAIN_KEY_NUMBER_PATTERN = (
    rf'("(?<={_PLAIN_CHAR_PATTERN}")\s*+:\s*+)(?![0-9]++[,}}])({JSON_NUMBER})'
)

_CORRUPT_RECORD_COLUMN = "__malformed__"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def is_blank(line_col: str) -> Column:
    """Check whether the line (string or binary) is empty or contains only JSON whitespace."""
    return expr(f"trim(LEADING {_WHITE_SPACE} FROM string({line_col})) = ''")


def _is_flat_sql(line_col: str) -> str:
    """Build SQL to check that the line has no ``[`` and only whitespace after its first ``}``."""
    suffix_sql = f"substr(binary({line_col}), octet_length(substring_index({line_col}, '}}', 1)) + 1)"
    return f"NOT contains({line_col}, '[') AND btrim(string({suffix_sql}), {_WHITE_SPACE}) = '}}'"


def _starts_with_object_sql(line_col: str) -> str:
    """Build SQL to check that the line starts with a valid object, ignoring trailing content."""
    options = ", ".join(
        f"'{option}', '{value}'" for option, value in _STRICT_JSON_OPTIONS.items()
    )
    parsed_sql = f"from_json({line_col}, '_ string, {_CORRUPT_RECORD_COLUMN} string', map({options}))"
    return f"startswith(btrim({line_col}, {_WHITE_SPACE}), '{{') AND {parsed_sql}.{_CORRUPT_RECORD_COLUMN} IS NULL"


def _rewrite_line_sql(line_col: str, top_level_sql: str, nested_sql: str) -> str:
    """Build SQL that rewrites a line, returning null unless it is exactly one valid object.

    The SQL folds over the line's tokens, tracking the bracket ``depth``, the output (``done``) and
    a buffer for the open nested value (``held``). ``top_level_sql`` transforms each top-level token
    (``piece``), and ``nested_sql`` transforms each complete nested value (``seen.held || piece``).
    Any token after the end of the object sets ``done`` to null.
    """
    trimmed_sql = f"btrim({line_col}, {_WHITE_SPACE})"
    depth_sql = "(seen.depth + int(piece IN ('{', '[')) - int(piece IN ('}', ']')))"
    return f"""CASE WHEN {_starts_with_object_sql(line_col)} THEN
        aggregate(
            regexp_extract_all({trimmed_sql}, r'{_RUN_OR_BRACKET_PATTERN}', 0),
            struct(0 AS depth, '' AS done, '' AS held),
            (seen, piece) -> struct(
                {depth_sql} AS depth,
                CASE WHEN {depth_sql} > 1 THEN seen.done
                     WHEN seen.depth > 1 THEN seen.done || {nested_sql}
                     WHEN seen.depth = 1 OR seen.done = '' THEN seen.done || {top_level_sql}
                END AS done,
                if({depth_sql} > 1, seen.held || piece, '') AS held)).done
    END"""


def extract_top_level_values(line_col: str, keys: Sequence[str]) -> Column:
    """Extract the values of distinct ``keys`` into a struct of strings ``value_0``, ``value_1``, ...

    Strings are unescaped and all other values are kept verbatim. A JSON null or a missing key
    yields null, and a duplicate key yields its last value. The additional ``malformed`` field is
    null if and only if the line is a single JSON object.
    """
    all_keys_plain = all(re.search(rf"{_PLAIN_CHAR_PATTERN}\Z", key) for key in keys)
    number_pattern = (
        _PLAIN_KEY_NUMBER_PATTERN if all_keys_plain else _ANY_KEY_NUMBER_PATTERN
    )

    def quote_numbers_sql(text_sql: str) -> str:
        return f"""regexp_replace({text_sql}, r'{number_pattern}', '$1"$2"')"""

    nested_sql = "btrim(to_json(array(seen.held || piece)), '[]')"
    flattened_sql = _rewrite_line_sql(line_col, quote_numbers_sql("piece"), nested_sql)
    json_sql = f"if({_is_flat_sql(line_col)}, {quote_numbers_sql(line_col)}, coalesce({flattened_sql}, 'no object'))"
    schema = StructType(
        [StructField(key, StringType()) for key in (*keys, _CORRUPT_RECORD_COLUMN)]
    )
    # Use positional names because JSON keys are case-sensitive and column names are not.
    field_names = [f"value_{position}" for position in range(len(keys))] + ["malformed"]
    output_schema = f"struct<{', '.join(f'{name}: string' for name in field_names)}>"
    return from_json(expr(json_sql), schema, _STRICT_JSON_OPTIONS).cast(output_schema)


def extract_type_signature(line_col: str) -> Column:
    """Reduce a JSON object to its top-level keys and their types; return null for other lines.

    Each value becomes a type marker: an empty string for strings, ``0`` for numbers, and the first
    character for anything else. Lines that differ only in their values share a signature.
    """
    flattened_sql = _rewrite_line_sql(line_col, "piece", "left(seen.held, 1)")
    json_sql = f"if({_is_flat_sql(line_col)}, if({_starts_with_object_sql(line_col)}, {line_col}, NULL), {flattened_sql})"
    type_markers = regexp_replace(expr(json_sql), _MEMBER_PATTERN, '$1:"$2"')
    return regexp_replace(type_markers, r'":"[-1-9]"', '":"0"')


def parse_type_signature(signature_col: str) -> Column:
    """Return an array of ``(json_key, json_type)``, keeping the last type for duplicate keys."""
    reversed_entries_sql = (
        f"reverse(map_entries(from_json({signature_col}, 'map<string, string>')))"
    )
    # The outer transform only binds the entries to a variable, so the JSON is parsed once.
    return expr(f"""transform(array({reversed_entries_sql}), members -> transform(
        array_distinct(members.key),
        key -> struct(
            key AS json_key,
            CASE element_at(members.value, int(array_position(members.key, key)))
                WHEN '' THEN 'string' WHEN '0' THEN 'number' WHEN 'n' THEN 'null'
                WHEN '{{' THEN 'object' WHEN '[' THEN 'array' ELSE 'boolean'
            END AS json_type)))[0]""")
