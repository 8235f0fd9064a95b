"""Test the JSON readers against Python's parser on synthetic lines, including malformed ones."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql.functions import isnotnull

from playmart.functions import json_lines
from tests.support import evaluate_expression

VALUES = [
    *("0", "-0", "12", "1.50", "-1.0E+3", "1e-2", "123456789012345678901234567890"),
    *("true", "false", "null", '""', '" x "', '"\\u00e9\\n\\"\\\\"', '"é😀"', '"1.50"'),
    *(
        '"\\":1.5"',
        '"}"',
        '"[{,"',
        "[]",
        "[1.50, [2], {}]",
        '{ "a" : 1.0e0, "b": "]}" }',
    ),
]
JSON_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def generate_json_lines(keys: list[str], count: int = 1500) -> list[str]:
    """Generate JSON objects with duplicate keys and random whitespace, corrupting every other line."""
    rng = random.Random(3)

    def whitespace() -> str:
        return rng.choice(["", "", "", " ", "\t\r"])

    def make_member() -> str:
        key = json.dumps(rng.choice([*keys, "other"]), ensure_ascii=rng.random() < 0.5)
        return f"{whitespace()}{key}{whitespace()}:{whitespace()}{rng.choice(VALUES)}{whitespace()}"

    lines = []
    for line_number in range(count):
        line = f"{whitespace()}{{{','.join(make_member() for _ in range(rng.randrange(5)))}}}{whitespace()}"
        if line_number % 2:
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice(["", *"{}[]\",:0.-'x "])
                + line[pos + rng.randrange(2) :]
            )
        lines.append(line)
    return lines + [
        "",
        "null",
        "7",
        '"{}"',
        "[{}]",
        "{} {}",
        '{"a":NaN}',
        "{'a':1}",
        '{"a":01}',
    ]


def parse_raw_members(line: str) -> dict[str, str] | None:
    """Map each top-level key to its last raw value, or return ``None`` if not a valid JSON object."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    decoder = json.JSONDecoder(parse_constant=reject_constant)
    try:
        if not isinstance(decoder.decode(line), dict):
            return None
    except ValueError:
        return None
    members, rest = {}, line.strip()[1:].lstrip()
    while rest.startswith('"'):
        key, end = decoder.raw_decode(rest)
        rest = rest[end:].lstrip()[1:].lstrip()
        _, end = decoder.raw_decode(rest)
        members[key], rest = rest[:end], rest[end:].lstrip()[1:].lstrip()
    return members


def expected_loaded_value(raw_value: str) -> str | None:
    return (
        json.loads(raw_value)
        if raw_value == "null" or raw_value.startswith('"')
        else raw_value
    )


@pytest.mark.parametrize("keys", [["a", "A", "é"], ["a", "", "b:", "c "]])
def test_extracted_values_preserve_source_text(spark, keys):
    lines = generate_json_lines(keys)
    for line, parsed in zip(
        lines,
        evaluate_expression(
            spark, json_lines.extract_top_level_values("x", keys), lines
        ),
    ):
        members = parse_raw_members(line)
        assert (parsed.malformed is None) == (members is not None), line
        if members is not None:
            assert list(parsed[:-1]) == [
                expected_loaded_value(members.get(key, "null")) for key in keys
            ], line


def test_type_signature_reports_type_of_each_key(spark):
    lines = generate_json_lines(["a", "A", "é", "", 'q":'])
    signatures = evaluate_expression(
        spark, json_lines.extract_type_signature("x"), lines
    )
    for line, actual in zip(
        lines,
        evaluate_expression(spark, json_lines.parse_type_signature("x"), signatures),
    ):
        members = parse_raw_members(line) or {}
        types = {
            key: JSON_TYPE_NAMES.get(type(json.loads(text)), "number")
            for key, text in members.items()
        }
        assert sorted(map(tuple, actual or [])) == sorted(types.items()), line


def test_long_values_are_not_truncated(spark):
    text = 'é\\"' * 100_000
    nested = json.dumps(list(range(20_000)))
    lines = [f'{{"a":"{text}","b":1.50}}', f'{{"a":{nested},"b":1.50}}']
    parsed = evaluate_expression(
        spark, json_lines.extract_top_level_values("x", ["a", "b"]), lines
    )
    assert parsed == [('é"' * 100_000, "1.50", None), (nested, "1.50", None)]


def test_only_json_whitespace_is_blank(spark):
    lines = ["", " \t\r\n", " ", "\f", " x"]
    assert evaluate_expression(spark, json_lines.is_blank("x"), lines) == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert evaluate_expression(
        spark, json_lines.is_blank("x"), [b" ", b"\xff"], "binary"
    ) == [True, False]


def test_null_line_is_malformed(spark):
    malformed = json_lines.extract_top_level_values("x", ["a"]).malformed
    assert evaluate_expression(spark, isnotnull(malformed), [None, "{}"]) == [
        True,
        False,
    ]
