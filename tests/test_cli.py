"""Tests for the CLI, from file ingestion to reports."""

from __future__ import annotations

import inspect
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playmart import cli
from playmart.report_index import REPORTS

SETTINGS = """
[warehouse]
location = "{folder}/warehouse"
shards = 2
database = "music_{name}"
event_inbox = "{folder}/inbox"

[sources]
log = {{ folder = "{folder}/delivery", prefix = "log" }}
songs = {{ folder = "{folder}/delivery", prefix = "songs" }}
log_descriptor = "{folder}/delivery/paths.json"

[spark]
"spark.sql.shuffle.partitions" = 8
"""


class CliRunner:
    def __init__(self, folder: Path):
        self.folder = folder
        self.config = folder / "warehouse.toml"
        self.config.write_text(SETTINGS.format(folder=folder, name=uuid.uuid4().hex))

    def status_of(self, *args: str) -> int:
        return cli.main(["--config", str(self.config), *args])

    def rows(self, *args: str) -> list[dict]:
        output_path = self.folder / uuid.uuid4().hex
        assert self.status_of("--output", str(output_path), *args) == 0
        return pq.read_table(output_path).to_pylist()

    def sizes(self, *args: str) -> dict[str, int]:
        return {row["table_name"]: row["stored_rows"] for row in self.rows(*args)}


@pytest.mark.parametrize("name", REPORTS)
def test_report_parameters_match_registered_tables(name):
    report, tables = REPORTS[name]
    table_aliases = {
        "staging_events": "events",
        "staging_songs": "catalogue",
        "songplays": "facts",
    }
    parameters = inspect.signature(report).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    assert required == [table_aliases.get(table.name, table.name) for table in tables]
