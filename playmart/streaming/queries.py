"""Queries that replay a full snapshot through a streaming job and return its output table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart import scratch
from playmart.plans.plays import PLAY_KEY
from playmart.plans.upserts import USER_STATE_COLUMNS
from playmart.sources.snapshot import Snapshot
from playmart.streaming import jobs, spells, traffic
from playmart.streaming.replay import Replay
from playmart.streaming.runner import StreamJob, read_event_stream
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import SONGPLAYS, STAGING_EVENTS


def _replay_events(
    snapshot: Snapshot,
    job_factory: Callable[[Warehouse, DataFrame], StreamJob],
    columns: Sequence[str],
) -> Warehouse:
    """Replay the given ``columns`` of all events through a job and return its new warehouse."""
    warehouse = Warehouse.temporary(snapshot.spark)
    with scratch.scope(snapshot.spark):
        replay = Replay.of_events(snapshot.events, columns)
        replay.run(
            job_factory(warehouse, read_event_stream(snapshot.spark, replay.inbox))
        )
    return warehouse


def stream_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table incrementally from the event stream."""
    snapshot = Snapshot(spark, folder)
    job_factory = partial(jobs.maintain_facts, catalogue=snapshot.catalogue)
    return _replay_events(snapshot, job_factory, jobs.FACT_INPUT_COLUMNS).read(
        SONGPLAYS
    )


def stream_current_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's latest name and plan from the event stream."""
    snapshot = Snapshot(spark, folder)
    warehouse = _replay_events(
        snapshot, jobs.maintain_current_users, ["page", *USER_STATE_COLUMNS]
    )
    return jobs.STREAMED_USERS.read(warehouse)


def stream_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Count events, plays and errors per hour from the event stream, ignoring duplicates."""
    snapshot = Snapshot(spark, folder)
    warehouse = _replay_events(
        snapshot, traffic.maintain_hourly_traffic, STAGING_EVENTS.data_columns
    )
    return warehouse.read(traffic.HOURLY_TRAFFIC)


def stream_listening_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's streamed plays into spells (periods of continuous listening)."""
    snapshot = Snapshot(spark, folder)
    warehouse = _replay_events(
        snapshot, spells.maintain_listening_spells, ["page", *PLAY_KEY]
    )
    return spells.LISTENING_SPELLS.read(warehouse)
