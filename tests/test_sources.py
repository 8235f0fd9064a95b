"""Tests for reading source files and parsing their lines. Malformed lines are synthetic."""

from __future__ import annotations

import gzip
import json
import os
from dataclasses import replace

import pytest
from playmart.sources import descriptor, records
from playmart.warehouse import rules
from playmart.warehouse.tables import STAGING_EVENTS, STAGING_SONGS
from tests.samples import LOG_PATHS, make_lines_df, make_log_line, make_song_line


def test_reads_descriptor_from_json_file(spark, tmp_path):
    (tmp_path / "paths.json").write_text(json.dumps({"jsonpaths": LOG_PATHS}))
    assert descriptor.read_descriptor(spark, str(tmp_path / "paths.json")) == LOG_PATHS


def test_json_paths_are_split_after_first_key():
    assert descriptor.split_path("$['a.b']") == ("a.b", None)
    assert descriptor.split_path('$["a"].b[0]') == ("a", "$.b[0]")
    assert descriptor.split_path("$.a.b") == ("a", "$.b")
    with pytest.raises(ValueError, match="not a JSON path"):
        descriptor.split_path("a")


def test_descriptor_maps_json_paths_to_columns(spark):
    paths = ["$.track.by[1]", "$['song']", *LOG_PATHS[2:]]
    line = make_log_line()[:-1] + ', "track": {"by": ["Ann", "Bo"]}}'
    (event,) = records.delivered_events(make_lines_df(spark, [line]), paths).collect()
    assert (event.artist, event.auth, event.song) == ("Bo", "Blue", "Blue")
    with pytest.raises(ValueError, match="needs 18 JSON paths"):
        records.event_records(make_lines_df(spark, [line]), paths[1:])


def collect_validation_results(table, records_df) -> list[tuple]:
    validated_df = rules.validate_rows(table, records_df).orderBy("line_no")
    return validated_df.select(rules.REJECT_REASON, rules.REJECT_COLUMN).collect()


def test_log_line_is_rejected_with_first_validation_error(spark):
    cases = {
        make_log_line(userid="", ts="17", status="-0"): (None, None),
        make_log_line() + "{}": ("bad_json", None),
        make_log_line().encode().replace(b"Ann", b"\xff"): ("bad_json", None),
        make_log_line(userid="x", status=1.0, ts=None): ("bad_value", "status"),
        make_log_line(userid=True): ("bad_value", "userid"),
        make_log_line(sessionid="", ts=None): ("missing_value", "sessionid"),
        make_log_line().replace('"ts"', '"TS"'): ("missing_value", "ts"),
    }
    records_df = records.event_records(make_lines_df(spark, list(cases)), LOG_PATHS)
    assert collect_validation_results(STAGING_EVENTS, records_df) == list(
        cases.values()
    )


def test_song_line_encoding_is_repaired_before_validation(spark):
    cases = {
        make_song_line().replace(b"Blue", b"B\xe2\x82e"): (None, None),
        make_song_line(duration="", year="1999"): (None, None),
        make_song_line(duration=999_999_999.5): ("bad_value", "duration"),
        make_song_line(song_id=None, artist_id=None): ("missing_value", "artist_id"),
        b"\xff" + make_song_line(): ("bad_json", None),
    }
    lines_df = make_lines_df(spark, list(cases))
    assert collect_validation_results(
        STAGING_SONGS, records.parse_song_records(lines_df)
    ) == list(cases.values())
    assert (
        records.parse_valid_songs(lines_df).orderBy("line_no").first().title == "B^^e"
    )
