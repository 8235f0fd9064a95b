"""Test data builders. All names, IDs and malformed lines are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from playmart.warehouse.tables import (
    LINEAGE_FIELDS,
    STAGING_EVENTS,
    STAGING_SONGS,
    Field,
)

MONDAY_MS = 1_735_516_800_000  # 2024-12-30, which falls in ISO week 1 of 2025
DELIVERED_AT = datetime(2025, 1, 8)

LOG_KEYS = (
    "artist auth firstName gender itemInSession lastName length level location method page "
    "registration sessionId song status ts userAgent userId"
).split()
LOG_PATHS = [f"$['{key}']" for key in LOG_KEYS]

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(9,0)": pa.decimal128(9, 0),
    "timestamp_ntz": pa.timestamp("us"),
}


def _to_arrow_table(rows: Iterable[dict], fields: Iterable[Field]) -> pa.Table:
    schema = pa.schema([(field.name, _ARROW_TYPES[field.type]) for field in fields])
    return pa.Table.from_pylist(list(rows), schema)


def make_event(**overrides) -> dict:
    """Build a play event that matches the default ``song()``, with ``overrides`` applied."""
    defaults = {
        "artist": "Ann",
        "song": "Blue",
        "length": "200.0",
        "page": "NextSong",
        "status": 200,
    }
    return (
        defaults
        | {"userid": 1, "level": "free", "sessionid": 1, "ts": MONDAY_MS}
        | overrides
    )


def song(**overrides) -> dict:
    defaults = {
        "song_id": "S1",
        "artist_id": "A1",
        "artist_name": "Ann",
        "title": "Blue",
    }
    return (
        defaults | {"duration": Decimal(200), "year": 1999, "num_songs": 1} | overrides
    )


def make_log_line(**overrides) -> str:
    """Build the JSON log line that parses to ``make_event(**overrides)``."""
    event = make_event(**overrides)
    return json.dumps(
        {key: event[key.lower()] for key in LOG_KEYS if key.lower() in event}
    )


def make_song_line(**overrides) -> bytes:
    return json.dumps(song(**overrides), default=float, ensure_ascii=False).encode()


def make_line_records(files: dict[str, list]) -> list[dict]:
    return [
        {
            "file_path": path,
            "line_no": line_no,
            "delivered_at": DELIVERED_AT,
            "raw_line": line,
        }
        for path, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_events_table(events: Iterable[dict]) -> pa.Table:
    rows_with_ids = (
        {"staging_events_id": 3 * index} | row for index, row in enumerate(events)
    )
    return _to_arrow_table(rows_with_ids, STAGING_EVENTS.fields)


def make_events_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_make_events_table(events))


def make_songs_df(spark: SparkSession, songs: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(songs, STAGING_SONGS.fields))


def _as_bytes(lines: list) -> list[bytes]:
    return [line.encode() if isinstance(line, str) else line for line in lines]


def make_lines_df(
    spark: SparkSession, lines: list, file_path: str = "f.json"
) -> DataFrame:
    fields = (*LINEAGE_FIELDS, Field("raw_line", "binary"))
    return spark.createDataFrame(
        _to_arrow_table(make_line_records({file_path: _as_bytes(lines)}), fields)
    )


def write_events(path: Path, events: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_events_table(events), path)


def write_files(folder: Path, files: dict[str, list]) -> str:
    for path, lines in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(b"".join(line + b"\n" for line in _as_bytes(lines)))
    return str(folder)


def write_snapshot(
    folder: Path, events=(), songs=(), log_lines=(), song_lines=(), erasure_user_ids=()
) -> str:
    paths = [
        {"column_no": column_no, "json_path": path}
        for column_no, path in enumerate(LOG_PATHS, 1)
    ]
    tables = {
        "staging_events": _make_events_table(events),
        "staging_songs": _to_arrow_table(songs, STAGING_SONGS.fields),
        "log_lines": _to_arrow_table(log_lines, (*LINEAGE_FIELDS, Field("raw_line"))),
        "song_lines": _to_arrow_table(
            song_lines, (*LINEAGE_FIELDS, Field("raw_line", "binary"))
        ),
        "log_paths": _to_arrow_table(
            reversed(paths), (Field("column_no", "bigint"), Field("json_path"))
        ),
        "erasure_requests": pa.table(
            {"userid": pa.array(erasure_user_ids, pa.int64())}
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


_ARTISTS = [
    "Ann",
    "Ann",
    "Ann",
    "Bö",
    "Bö",
    "ANN ",
    "Cy\tDee",
    "cy dee",
    "😀",
    "～",
    "",
    None,
]
_TITLES = [
    "Blue",
    "Blue",
    "Blue",
    "Blüe",
    "blue",
    "Bleu",
    "B",
    "Red Sky",
    " red  sky",
    "",
    None,
]
_PAGES = ["NextSong"] * 9 + ["Upgrade", "ConfirmUpgrade", "Home", "nextsong", None]
_COORDINATES = [
    None,
    None,
    "35.5",
    "35.50",
    "35.49",
    "-0.5",
    " 1e1 ",
    "91",
    "",
    "12,5",
    "1e10",
]


def _make_edge_case_event(rng: random.Random) -> dict:
    """Sample an event from small value pools so ties, duplicates and boundary values are common."""
    offset_ms = rng.choice(
        [0, 0, 1, 999, 100_000, 1_800_000, 3_600_001, 5_400_002, 86_399_999]
    )
    return make_event(
        artist=rng.choice(_ARTISTS + ["Unlisted"]),
        song=rng.choice(_TITLES + ["BLUE", "Red Skyyy", "Green"]),
        page=rng.choice(_PAGES),
        level=rng.choice(["free", "free", "paid", "paid", "", None]),
        length=rng.choice(
            ["200.0", "200.5", "200.0001", "90000", "0.0", "-1.0", "NaN", "", None]
        ),
        userid=rng.choice([1, 1, 1, 9, 10, -5, 2**40, None]),
        sessionid=rng.choice([1, 1, 2, 10, 2**40]),
        ts=MONDAY_MS
        + rng.choice([-36, -9, -2, -1, 0, 0, 1, 2, 6, 7]) * 86_400_000
        + offset_ms,
        status=rng.choice([200, 399, 400, None]),
        firstname=rng.choice(["Kim", "kim", "", None]),
        lastname=rng.choice(["Lee", "é" * 50, "é" * 51, None]),
        gender=rng.choice(["F", "M", "", "x" * 31, None]),
        location=rng.choice(["Town", "Town", "", "é" * 50, "é" * 50 + "x", None]),
        useragent=rng.choice(['"Player/1"', "a" * 500, "a" * 501, None, None]),
    )


def _make_edge_case_song(rng: random.Random, num_ids: int) -> dict:
    return song(
        song_id=rng.choice([f"S{rng.randrange(num_ids)}"] * 19 + ["S" * 101]),
        artist_id=f"A{rng.randrange(num_ids // 2)}",
        artist_name=rng.choice(_ARTISTS + ["é" * 251]),
        title=rng.choice(_TITLES + ["é" * 251]),
        artist_location=rng.choice(["Here", "There", "", None]),
        artist_latitude=rng.choice(_COORDINATES),
        artist_longitude=rng.choice(_COORDINATES),
        duration=rng.choice(
            [Decimal(200), Decimal(201), Decimal(199), Decimal(-3), None]
        ),
        year=rng.choice([0, -4, 1999, 2000, 2009, None]),
    )


def write_edge_case_snapshot(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    events = [_make_edge_case_event(rng) for _ in range(500)]
    events += rng.sample(events, 40)
    songs = [_make_edge_case_song(rng, 40) for _ in range(60)]
    songs += rng.sample(songs, 8)

    raw_events = [make_log_line(**_make_edge_case_event(rng)) for _ in range(60)]
    raw_events += [make_log_line(**staged) for staged in events[:10]]
    raw_events += [
        make_log_line(userid="77", ts=str(MONDAY_MS + 10 * 86_400_000)),
        make_log_line(userid=""),
    ]
    malformed_events = [
        "",
        " \t",
        "[]",
        "null",
        '{"ts": 1',
        make_log_line() + " x",
        make_log_line(status=200.5),
    ]
    malformed_events += [
        make_log_line(ts=None),
        make_log_line(sessionid=None, userid="x"),
        make_log_line(status=2**31),
    ]
    log_lines = make_line_records(
        {
            "log_data/a.json": raw_events[:40],
            "log_data/deep/er/b c+d%41.json": raw_events[30:] + [" "],
            "log_data/_é=1/.hidden.json.gz": malformed_events + raw_events[:3],
            "log_data_old/[x]:y.json": [""],
            "Log_data/other.json": raw_events[:2],
        }
    )
    for line in log_lines[:40]:
        line["delivered_at"] += timedelta(hours=1)
        line["line_no"] *= 3

    raw_songs = [make_song_line(**_make_edge_case_song(rng, 60)) for _ in range(40)]
    raw_songs += [make_song_line(**staged) for staged in songs[:10]]
    raw_songs += [
        make_song_line(song_id="S98", title="Green"),
        make_song_line(song_id="S99", duration="2.5"),
    ]
    malformed_songs = [
        make_song_line(title="B^?e �").replace(b"?", invalid_utf8)
        for invalid_utf8 in (b"\xff", b"\xe2\x82", b"\xc0\xaf", b"\xed\xa0\x80")
    ]
    malformed_songs += [
        b"\xfe",
        b"",
        b"7",
        make_song_line(year="unknown"),
        make_song_line(song_id=None),
    ]
    malformed_songs += [
        make_song_line(duration=1e9),
        make_song_line(artist_id=None, song_id=None),
    ]
    song_lines = make_line_records(
        {"song_data/A/1.json": raw_songs, "song_data/B/C/2.json": malformed_songs}
    )
    return write_snapshot(
        folder, events, songs, log_lines, song_lines, [1, 1, -5, 404, None]
    )
