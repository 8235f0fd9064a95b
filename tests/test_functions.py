"""Tests for numeric, text and time column expressions. The invalid byte sequences are synthetic."""

from __future__ import annotations

import codecs
import random
from datetime import date, datetime

from pyspark.sql.functions import col

from playmart.functions import aggregates, numbers, text, times
from playmart.functions.digests import row_digest
from playmart.session import create_small_dataframe
from tests.support import evaluate_expression

codecs.register_error("caret_per_byte", lambda error: ("^", error.start + 1))


def assert_function_outputs(
    spark, function, cases: dict, sql_type: str = "string"
) -> None:
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, function(col("x")), list(cases), sql_type),
            )
        )
        == cases
    )


def test_integer_accepts_only_plain_digits_within_range(spark):
    valid = {"7": 7, "-007": -7, "2147483647": 2**31 - 1}
    invalid = dict.fromkeys(
        ["2147483648", "+1", " 1", "1\n", "1.0", "1e3", "", "٣", None]
    )
    assert_function_outputs(
        spark, lambda value: numbers.integer(value, "int"), valid | invalid
    )


def test_decimals_round_half_away_from_zero(spark):
    valid = {"2.5": 3, "-90.5": -91, " +.5 ": 1, "5.": 5, "1e1": 10, "1e-999999999": 0}
    boundary = {
        "0.49999999999999999999": 0,
        "999999999.4": 999_999_999,
        "999999999.5": None,
    }
    invalid = dict.fromkeys(
        ["", "n/a", "12,5", "NaN", "1d", "\t1", "1e999999999", ".", None]
    )
    assert_function_outputs(
        spark,
        lambda x: numbers.rounded_decimal(x, "decimal(9,0)"),
        valid | boundary | invalid,
    )


def test_json_numbers_follow_the_json_grammar(spark):
    cases = {"218.5": 219, "-2E0": -2} | dict.fromkeys(
        ["+1", "01", ".5", "5.", " 1", "1e9"]
    )
    assert_function_outputs(
        spark, lambda value: numbers.rounded_json_number(value, "decimal(9,0)"), cases
    )


def test_parse_degrees_accepts_only_plain_decimals_within_range(spark):
    cases = {"-90": -90.0, "35.25": 35.25} | dict.fromkeys(
        ["90.1", "+1", "1e1", " 1", ""]
    )
    assert_function_outputs(
        spark, lambda value: numbers.parse_degrees(value, 90), cases
    )


def test_length_is_rounded_up_to_milliseconds(spark):
    valid = {
        "200": 200_000,
        "1.5": 1500,
        "1.0010": 1001,
        "1.00100001": 1002,
        "0.0001": 1,
    }
    invalid = dict.fromkeys(["0", "0.000", "-1", "NaN", "", "1.", "1e3", None])
    assert_function_outputs(
        spark, numbers.length_ms, valid | invalid | {"9" * 30: numbers.MAX_DURATION_MS}
    )


def test_repair_utf8_replaces_each_invalid_byte_with_caret(spark):
    rng = random.Random(5)
    parts = [char.encode() for char in "a^é€😀�"]
    parts += [
        bytes([byte]) for byte in b"\x80\xa0\xbf\xc0\xc2\xe0\xed\xf0\xf4\xf5\xff\x90\n"
    ]
    lines = [b"".join(rng.choices(parts, k=rng.randrange(8))) for _ in range(2000)]
    lines.append("é".encode() * 200_000 + b"\xff")
    repaired = evaluate_expression(spark, text.repair_utf8(col("x")), lines, "binary")
    assert repaired == [line.decode(errors="caret_per_byte") for line in lines]


def test_valid_utf8_bytes_returns_valid_prefix_length(spark):
    cases = {b"": 0, b"\xff": 0, "aé".encode() + b"\xe2\x82a": 3, "😀".encode(): 4}
    assert_function_outputs(spark, text.valid_utf8_bytes, cases, "binary")


def test_normal_form_keeps_accents_and_punctuation(spark):
    cases = {" BLÜE \t\r\n Sky! ": "blüe sky!", "ΟΔΟΣ": "οδος", "I": "i", "a ": "a "}
    assert_function_outputs(spark, text.normal_form, cases | {None: None})


def test_bare_words_strips_accents_and_punctuation(spark):
    assert_function_outputs(
        spark,
        text.bare_words,
        {'Blüe  Sky, Pt. ２ (12")': "blue sky pt 2 12", "!!!": ""},
    )


def test_seconds_are_truncated_toward_zero(spark):
    cases = {
        1_999: datetime(1970, 1, 1, 0, 0, 1),
        -999: datetime(1970, 1, 1),
        2**63 - 1: None,
    }
    assert_function_outputs(
        spark, lambda _: times.truncate_to_second("x"), cases, "bigint"
    )


def test_hours_and_dates_are_floored_in_utc(spark):
    hours = {
        -1: datetime(1969, 12, 31, 23),
        1_735_689_599_999: datetime(2024, 12, 31, 23),
    }
    assert_function_outputs(spark, lambda _: times.hour_start("x"), hours, "bigint")
    dates = {ts: hour.date() for ts, hour in hours.items()}
    assert_function_outputs(
        spark, lambda _: times.utc_date("x"), dates | {2**63 - 1: None}, "bigint"
    )


def test_weeks_start_on_monday_and_days_count_from_sunday(spark):
    sunday = date(2025, 1, 5)
    monday = date(2025, 1, 6)
    assert_function_outputs(
        spark, times.week_start, {sunday: date(2024, 12, 30), monday: monday}, "date"
    )
    assert_function_outputs(spark, times.day_of_week, {sunday: 0, monday: 1}, "date")


def test_row_digest_distinguishes_null_positions_and_column_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        (None, None),
        ("", ""),
        ("a", None),
    ]
    digests = (
        create_small_dataframe(spark, rows, "x string, y string")
        .select(row_digest("x", "y"))
        .collect()
    )
    assert len(set(digests)) == len(set(rows)) and digests[0] == digests[-1]


def test_aggregates_respect_where_filter(spark):
    df = create_small_dataframe(
        spark, [("a", 1), ("c", 2), ("b", 2), ("d", 3)], "name string, place int"
    )
    matches_some = col("place") == 2
    matches_none = col("place") > 3
    agg_funcs = aggregates.first_by, aggregates.last_by
    result_df = df.agg(
        *(
            func("name", "place", where=condition)
            for condition in (None, matches_some, matches_none)
            for func in agg_funcs
        ),
        *(
            aggregates.total("place", where=condition)
            for condition in (None, matches_some, matches_none)
        ),
    )
    assert result_df.first() == ("a", "d", "b", "c", None, None, 8, 4, 0)
