"""Table definitions for the two staging tables and the five star schema tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

from playmart.functions import numbers

REPLICATED = "all"


@dataclass(frozen=True)
class Field:
    """A column and its constraints. ``from_text`` parses string input for a numeric column."""

    name: str
    type: str = "string"
    required: bool = False
    max_bytes: int | None = None
    from_text: Callable[[Column, str], Column] = numbers.integer


@dataclass(frozen=True)
class Table:
    """A table's schema and storage layout.

    ``distribution`` is the column hashed to assign rows to shards, or ``REPLICATED`` for a
    dimension that should be broadcast when small enough. ``identity`` is the generated surrogate
    key column. ``partition_by`` splits the table into partitions that can be overwritten separately.
    ``time_key`` is the timestamp column whose range is recorded per load for data skipping.
    ``lineage`` holds metadata columns, stored alongside the declared ones, that track a row's source.
    """

    name: str
    fields: tuple[Field, ...]
    sort_key: str | None = None
    distribution: str | None = None
    identity: str | None = None
    partition_by: str | None = None
    time_key: str | None = None
    lineage: tuple[Field, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def data_fields(self) -> list[Field]:
        """The fields supplied by writers: all declared fields except the identity column."""
        return [field for field in self.fields if field.name != self.identity]

    @property
    def data_columns(self) -> list[str]:
        return [field.name for field in self.data_fields]

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        return self.fields + self.lineage

    @property
    def shard_key(self) -> str | None:
        return None if self.distribution == REPLICATED else self.distribution


def to_schema_ddl(fields: tuple[Field, ...]) -> str:
    """Return the Spark schema for ``fields`` as a DDL string."""
    return ", ".join(f"`{field.name}` {field.type}" for field in fields)


LINEAGE_FIELDS = (
    Field("file_path"),
    Field("line_no", "bigint"),
    Field("delivered_at", "timestamp_ntz"),
)

STAGING_EVENTS = Table(
    "staging_events",
    (
        Field("artist"),
        Field("auth"),
        Field("firstname"),
        Field("gender"),
        Field("iteminsession"),
        Field("lastname"),
        Field("length"),
        Field("level"),
        Field("location"),
        Field("method"),
        Field("page"),
        Field("registration"),
        Field("sessionid", "bigint", required=True),
        Field("song"),
        Field("status", "int"),
        Field("ts", "bigint", required=True),
        Field("useragent"),
        Field("userid", "bigint"),
        Field("staging_events_id", "bigint", required=True),
    ),
    sort_key="sessionid",
    distribution="sessionid",
    identity="staging_events_id",
    lineage=(*LINEAGE_FIELDS, Field("copies", "bigint")),
)

STAGING_SONGS = Table(
    "staging_songs",
    (
        Field("num_songs", "int"),
        Field("artist_id", required=True),
        Field("artist_latitude"),
        Field("artist_longitude"),
        Field("artist_location"),
        Field("artist_name"),
        Field("song_id", required=True),
        Field("title"),
        Field("duration", "decimal(9,0)", from_text=numbers.rounded_json_number),
        Field("year", "int"),
    ),
    sort_key="artist_id",
    distribution="artist_id",
    lineage=LINEAGE_FIELDS,
)

SONGPLAYS = Table(
    "songplays",
    (
        Field("songplay_id", "bigint", required=True),
        Field("start_time", "timestamp_ntz", required=True),
        Field("user_id", required=True, max_bytes=100),
        Field("level", required=True, max_bytes=100),
        Field("song_id", required=True, max_bytes=100),
        Field("artist_id", required=True, max_bytes=100),
        Field("session_id", required=True, max_bytes=100),
        Field("location", max_bytes=100),
        Field("user_agent", max_bytes=500),
    ),
    sort_key="songplay_id",
    distribution="user_id",
    identity="songplay_id",
    time_key="start_time",
)

USERS = Table(
    "users",
    (
        Field("user_id", required=True, max_bytes=100),
        Field("first_name", max_bytes=100),
        Field("last_name", max_bytes=100),
        Field("gender", max_bytes=30),
        Field("level", max_bytes=100),
    ),
    sort_key="user_id",
    distribution=REPLICATED,
)

SONGS = Table(
    "songs",
    (
        Field("song_id", required=True, max_bytes=100),
        Field("title", required=True, max_bytes=500),
        Field("artist_id", required=True, max_bytes=100),
        Field("year", "int", required=True),
        Field(
            "duration", "decimal(9,0)", required=True, from_text=numbers.rounded_decimal
        ),
    ),
    sort_key="song_id",
)

ARTISTS = Table(
    "artists",
    (
        Field("artist_id", required=True, max_bytes=100),
        Field("name", max_bytes=500),
        Field("location", max_bytes=500),
        Field("latitude", "decimal(9,0)", from_text=numbers.rounded_decimal),
        Field("longitude", "decimal(9,0)", from_text=numbers.rounded_decimal),
    ),
    sort_key="artist_id",
    distribution=REPLICATED,
)

TIME = Table(
    "time",
    (
        Field("start_time", "timestamp_ntz", required=True),
        Field("hour", "smallint"),
        Field("day", "smallint"),
        Field("week", "smallint"),
        Field("month", "smallint"),
        Field("year", "smallint"),
        Field("weekday", "smallint"),
    ),
    sort_key="start_time",
    distribution=REPLICATED,
    time_key="start_time",
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
