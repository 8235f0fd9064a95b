"""The load descriptor: a list of JSON paths, one per loaded column, in table column order."""

from __future__ import annotations

import json
import re

from pyspark.sql import SparkSession

from playmart import filesystem

_MAX_PATHS = 10_000
_FIRST_SEGMENT_PATTERN = re.compile(
    r"""\$(?:\[(?P<quote>['"])(?P<quoted>.*?)(?P=quote)\]|\.(?P<bare>[^.\[]+))(?P<rest>[.\[].*)?""",
    re.DOTALL,
)


def read_descriptor(spark: SparkSession, location: str) -> list[str]:
    """Read paths from ``.json`` (``{"jsonpaths": [...]}``) or Parquet (``column_no, json_path``)."""
    if location.endswith(".json"):
        return json.loads(filesystem.read_text(spark, location))["jsonpaths"]
    descriptor_df = spark.read.schema("column_no bigint, json_path string").parquet(
        location
    )
    entries = descriptor_df.take(_MAX_PATHS + 1)
    if len(entries) > _MAX_PATHS:
        raise ValueError(f"{location} has too many rows to be a descriptor")
    return [json_path for _, json_path in sorted(entries)]


def split_path(json_path: str) -> tuple[str, str | None]:
    """Split a JSON path into its top-level key and nested path (``None`` if not nested)."""
    match = _FIRST_SEGMENT_PATTERN.fullmatch(json_path)
    if match is None:
        raise ValueError(f"{json_path!r} is not a JSON path such as $['key'] or $.key")
    key = match["bare"] if match["quoted"] is None else match["quoted"]
    return key, f"${match['rest']}" if match["rest"] else None
