"""Jobs that load and deduplicate the two staging tables.

``lines`` always has the ``read_lines`` schema: ``(file_path, line_no, delivered_at, raw_line)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnotnull,
    min_by,
    when,
    xxhash64,
)

from playmart import scratch
from playmart.concurrency import run_concurrently
from playmart.functions.basics import integer_divide
from playmart.functions.json_lines import is_blank
from playmart.functions.times import HOUR_MS
from playmart.operators.joins import skew_join
from playmart.operators.sizing import estimate_task_count
from playmart.sources.records import event_records, parse_song_records, drop_blank_lines
from playmart.warehouse import rules
from playmart.warehouse.layout import can_shard_in_one_shuffle, repartition_by_shard
from playmart.warehouse.state import Commit, IdempotencyKey
from playmart.warehouse.statistics import refresh_statistics
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import (
    LINEAGE_FIELDS,
    STAGING_EVENTS,
    STAGING_SONGS,
    Field,
    Table,
)

LOG_FILES = Table(
    "log_files",
    (
        Field("file_path", required=True),
        Field("line_count", "bigint"),
        Field("blank_lines", "bigint"),
        Field("bad_lines", "bigint"),
        Field("first_bad_line", "bigint"),
        Field("status"),
        Field("stored_rows", "bigint"),
    ),
)

# A (session, hour) group with more events than this is split across tasks.
_SKEW_THRESHOLD_ROWS = 100_000


def stage(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    *,
    strict: bool = False,
    mark: IdempotencyKey | None = None,
    statistics: bool = True,
    sharded: bool = False,
) -> Commit:
    """Append rows to a staging table and, by default, refresh its statistics."""
    commit = warehouse.append(table, rows, strict=strict, mark=mark, sharded=sharded)
    if statistics:
        refresh_statistics(warehouse, table)
    return commit


def _hash_session_hour() -> Column:
    """Hash the session id and hour to co-locate similar events, which compress well together."""
    return xxhash64("sessionid", integer_divide("ts", HOUR_MS))


def copy_events(warehouse: Warehouse, events: DataFrame, **options) -> Commit:
    """Stage events that are already typed and have ids. ``options`` are passed to ``stage``."""
    # Ids are unique, so salting by id range caps the group size even for a skewed hour.
    salted_key = xxhash64(
        _hash_session_hour(),
        integer_divide(STAGING_EVENTS.identity, _SKEW_THRESHOLD_ROWS),
    )
    shards = warehouse.state(STAGING_EVENTS).shards
    num_tasks = estimate_task_count(events)
    partitioned = repartition_by_shard(
        events, col("sessionid"), shards, salted_key, num_tasks, source=events
    )
    return stage(
        warehouse,
        STAGING_EVENTS,
        partitioned,
        sharded=can_shard_in_one_shuffle(shards),
        **options,
    )


def load_events(
    warehouse: Warehouse, lines: DataFrame, paths: Sequence[str], **options
) -> Commit:
    """Load log lines using the descriptor's JSON ``paths``. ``options`` are passed to ``stage``."""
    return stage(
        warehouse,
        STAGING_EVENTS,
        event_records(drop_blank_lines(lines), paths),
        **options,
    )


def load_songs(warehouse: Warehouse, lines: DataFrame, **options) -> Commit:
    """Load catalogue lines by JSON key name. ``options`` are passed to ``stage``."""
    return stage(
        warehouse, STAGING_SONGS, parse_song_records(drop_blank_lines(lines)), **options
    )


def load_delivery(
    warehouse: Warehouse,
    log_lines: DataFrame,
    song_lines: DataFrame,
    log_paths: Sequence[str],
    **options,
) -> dict[Table, Commit]:
    """Load events and songs concurrently. ``options`` are passed to ``stage``."""
    events_commit, songs_commit = run_concurrently(
        warehouse.spark,
        partial(load_events, warehouse, log_lines, log_paths, **options),
        partial(load_songs, warehouse, song_lines, **options),
    )
    return {STAGING_EVENTS: events_commit, STAGING_SONGS: songs_commit}


def _build_file_ledger(flagged_lines: DataFrame, stored_rows: DataFrame) -> DataFrame:
    file_stats = flagged_lines.groupBy("file_path").agg(
        count("*").alias("line_count"),
        count_if("blank").alias("blank_lines"),
        count_if("bad").alias("bad_lines"),
        F.min(when(col("bad"), col("line_no"))).alias("first_bad_line"),
    )
    return file_stats.join(
        stored_rows.groupBy("file_path").count(), "file_path", "left"
    ).selectExpr(
        *file_stats.columns,
        "if(bad_lines > 0, 'failed', 'loaded') AS status",
        "zeroifnull(count) AS stored_rows",
    )


def load_valid_log_files(
    warehouse: Warehouse,
    lines: DataFrame,
    paths: Sequence[str],
    *,
    mark: IdempotencyKey | None = None,
    statistics: bool = True,
) -> DataFrame:
    """Load only the log files with no invalid lines, and return this load's ``LOG_FILES`` rows.

    A failed file loads no rows, so it can be resent in full; its invalid lines are quarantined.
    With an idempotency key (``mark``), rerunning an interrupted load completes the file ledger
    without loading anything twice.
    """
    records = event_records(lines.withColumn("blank", is_blank("raw_line")), paths)
    validated = rules.validate_rows(STAGING_EVENTS, records.drop("raw_line"))
    is_invalid = isnotnull(rules.REJECT_REASON) & ~col("blank")
    flagged_lines = scratch.materialize(validated.withColumn("bad", is_invalid))
    failed_files = (
        flagged_lines.filter("bad")
        .selectExpr("file_path", "true AS in_failed_file")
        .distinct()
    )
    rows_to_stage = skew_join(
        flagged_lines.filter("NOT blank"), failed_files, ["file_path"], "left"
    ).filter("bad OR in_failed_file IS NULL")
    commit = stage(
        warehouse, STAGING_EVENTS, rows_to_stage, mark=mark, statistics=statistics
    )

    warehouse.create(LOG_FILES)
    ledger = _build_file_ledger(
        flagged_lines, warehouse.read_load(STAGING_EVENTS, commit.load_id)
    )
    return warehouse.read_load(
        LOG_FILES, warehouse.append(LOG_FILES, ledger, mark=mark).load_id
    )


def _merge_duplicates(events: DataFrame, *leading_keys: Column | str) -> DataFrame:
    """Collapse duplicate events, keeping the lowest id, its lineage and a ``copies`` count.

    ``leading_keys`` are extra grouping keys determined by the data columns. The first is a hash.
    """
    id_column = STAGING_EVENTS.identity
    lineage_columns = [
        field.name for field in LINEAGE_FIELDS if field.name in events.columns
    ]
    lineage_aggs = [min_by(name, id_column).alias(name) for name in lineage_columns]
    # Aggregating a string column forces a sort aggregate, which is much faster with a leading hash.
    return (
        events.groupBy(*leading_keys, *STAGING_EVENTS.data_columns)
        .agg(
            F.min(id_column).alias(id_column), *lineage_aggs, count("*").alias("copies")
        )
        .select(id_column, *STAGING_EVENTS.data_columns, *lineage_columns, "copies")
    )


def deduplicate_events(
    events: DataFrame, shards: int = 1, crowd: int = _SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Deduplicate events on all data columns, keeping the lowest id and adding a ``copies`` count.

    Events are partitioned by session and hour within each shard, so the shuffle compresses well.
    Skewed groups (more than ``crowd`` events) are pre-aggregated before the shuffle and spread
    across all tasks.
    """
    keyed = events.withColumn("_run", _hash_session_hour())
    hot_keys = scratch.materialize(
        keyed.groupBy("_run").count().filter(col("count") > crowd)
    )
    # Safe to broadcast: there is at most one hot key per ``crowd`` events.
    regular, skewed = (
        keyed.join(broadcast(hot_keys), "_run", how) for how in ("anti", "semi")
    )
    num_tasks = estimate_task_count(events)
    partitioned = repartition_by_shard(
        regular, col("sessionid"), shards, col("_run"), num_tasks, source=regular
    )
    row_hash = xxhash64(*STAGING_EVENTS.data_columns)
    return _merge_duplicates(partitioned, "_run", "_task").union(
        _merge_duplicates(skewed, row_hash)
    )


def deduplicate_staged_events(warehouse: Warehouse, statistics: bool = True) -> Commit:
    """Deduplicate the staged events in a single commit, keeping the first occurrence of each."""
    shards = warehouse.state(STAGING_EVENTS).shards
    with scratch.scope(warehouse.spark):
        deduplicated = deduplicate_events(warehouse.read(STAGING_EVENTS), shards)
        commit = warehouse.replace(
            STAGING_EVENTS, deduplicated, sharded=can_shard_in_one_shuffle(shards)
        )
    if statistics:
        refresh_statistics(warehouse, STAGING_EVENTS)
    return commit
