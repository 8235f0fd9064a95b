"""Streaming versions of the batch jobs. Each creates its table if needed and is returned unstarted."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from playmart.plans.incremental import merge_facts
from playmart.plans.plays import PLAY_KEY
from playmart.plans.staging import load_events
from playmart.plans.star import filter_play_events
from playmart.plans.upserts import CURRENT_USERS, latest_states, extract_user_states
from playmart.sources.files import Source, read_files
from playmart.streaming.runner import StreamJob, list_batch_files, read_file_stream
from playmart.warehouse.maintenance import compact_if_fragmented
from playmart.warehouse.merging import MergedTable
from playmart.warehouse.state import IdempotencyKey
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import SONGPLAYS, STAGING_EVENTS, Table

# The event columns required to build a fact row.
FACT_INPUT_COLUMNS = [*PLAY_KEY, "page", "level", "location", "useragent"]

STREAMED_USERS = MergedTable(
    Table("streamed_users", CURRENT_USERS.fields), latest_states
)


def load_log_files(
    warehouse: Warehouse,
    source: Source,
    json_paths: Sequence[str],
    files_per_batch: int | None = None,
) -> StreamJob:
    """Stage or quarantine each line of the files arriving in ``source`` exactly once."""

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        lines = read_files(warehouse.spark, list_batch_files(batch_df, source))
        load_events(
            warehouse, lines, json_paths, mark=idempotency_key, statistics=False
        )
        compact_if_fragmented(warehouse, STAGING_EVENTS)

    warehouse.create(STAGING_EVENTS)
    return StreamJob(
        read_file_stream(warehouse.spark, source, files_per_batch), process_batch
    )


def maintain_facts(
    warehouse: Warehouse, events: DataFrame, catalogue: DataFrame
) -> StreamJob:
    """Join streaming events to a static catalogue and store the deduplicated facts."""

    def process_batch(plays: DataFrame, idempotency_key: IdempotencyKey) -> None:
        merge_facts(warehouse, plays, catalogue, idempotency_key)
        compact_if_fragmented(warehouse, SONGPLAYS)

    warehouse.create(SONGPLAYS)
    return StreamJob(
        filter_play_events(events).select(*FACT_INPUT_COLUMNS), process_batch
    )


def maintain_current_users(warehouse: Warehouse, events: DataFrame) -> StreamJob:
    """Upsert each user's latest name and plan into ``STREAMED_USERS``, regardless of event order."""
    warehouse.create(STREAMED_USERS.table)
    return StreamJob(
        extract_user_states(events), partial(STREAMED_USERS.upsert, warehouse)
    )
