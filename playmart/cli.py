"""Run the warehouse that a TOML file describes."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from playmart import commands
from playmart.config import Config, ConfigError
from playmart.plans.refresh import NothingToResumeError
from playmart.quality.accounting import UnaccountedLinesError
from playmart.report_index import REPORTS
from playmart.session import start_session
from playmart.streaming.runner import HiddenFilesError
from playmart.warehouse.catalog import ForeignTableError
from playmart.warehouse.journal import ConcurrentCommitError
from playmart.warehouse.state import OutOfOrderError
from playmart.warehouse.store import MissingTableError, RejectedRowsError

_MAX_DISPLAY_ROWS = 40

# What the user can put right. These get a message instead of a traceback.
_EXPECTED_ERRORS = (
    commands.BuildFailedError,
    ConcurrentCommitError,
    ConfigError,
    FileNotFoundError,
    ForeignTableError,
    HiddenFilesError,
    MissingTableError,
    NothingToResumeError,
    OutOfOrderError,
    RejectedRowsError,
    UnaccountedLinesError,
)

_BOOLEAN_FLAGS = {
    "strict": "fail a table's write on its first bad row, instead of quarantining the row",
    "keep-going": "with --strict, try the remaining tables after a failure",
    "true-weekday": "store the day of the week in time.weekday, instead of the week number",
    "whole-files": "load a log file only if all its lines are sound, and keep a ledger",
    "resume": "finish the last refresh, instead of starting a new one",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playmart", description=__doc__)
    parser.add_argument("--config", required=True, help="the warehouse's TOML file")
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *switches: str) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for switch in switches:
            subparser.add_argument(
                f"--{switch}", action="store_true", help=_BOOLEAN_FLAGS[switch]
            )
        return subparser

    add(commands.list_files).add_argument("--limit", type=int, default=3)
    add(commands.inspect_delivery).add_argument(
        "check", choices=commands.DELIVERY_CHECKS
    )
    add(commands.reset)
    add(commands.load, "strict", "whole-files")
    add(commands.load_and_account)
    add(commands.build, "strict", "keep-going", "true-weekday")
    add(commands.refresh, "resume", "strict", "true-weekday")
    update = add(commands.update, "true-weekday")
    update.add_argument(
        "number", type=int, help="greater than that of any earlier delivery"
    )
    update.add_argument(
        "--log-prefix", help="this delivery's log files, if not all of them"
    )
    update.add_argument(
        "--song-prefix", help="its catalogue files, of which it may have none"
    )
    stream = add(commands.stream)
    stream.add_argument("job", choices=commands.STREAM_JOBS)
    stream.add_argument(
        "--checkpoint", required=True, help="the job's own shared folder"
    )
    stream.add_argument(
        "--every", help="keep running, with a batch each interval: '1 minute'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in such steps"
    )
    add(commands.withdraw).add_argument(
        "file_paths", nargs="+", help="relative to the log folder"
    )
    add(commands.erase).add_argument(
        "requests", help="a Parquet table with the column userid"
    )
    add(commands.summarize)
    add(commands.verify, "true-weekday")
    add(commands.dedup)
    add(commands.compact)
    add(commands.unused)
    add(commands.status)
    add(commands.statistics)
    add(commands.publish)
    add(commands.show).add_argument("table", choices=commands.TABLES)
    add(commands.rejected).add_argument("table", choices=commands.TABLES)
    add(commands.report).add_argument(
        "name", choices=REPORTS, metavar="NAME", help="%(choices)s"
    )
    add(commands.sql).add_argument("statement")
    return parser


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 1 if it was refused or a write failed."""
    options = vars(_build_parser().parse_args(arguments))
    command = options.pop("command")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    try:
        config = Config.from_toml(options.pop("config"))
        spark = start_session(config.spark_settings)
        _write_or_show(command(config.open(spark), config, **options), output)
    except _EXPECTED_ERRORS as error:
        print(f"playmart: {error}", file=sys.stderr)
        return 1
    return 0
