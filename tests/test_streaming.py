"""Check that streaming jobs recover from mid-batch failures without data loss or duplicates."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from playmart import scratch
from playmart.streaming import jobs, spells, traffic
from playmart.streaming.runner import StreamJob, read_event_stream
from playmart.warehouse import maintenance
from playmart.warehouse.tables import SONGPLAYS, Table
from tests import samples
from tests.samples import MONDAY_MS, make_event, song
from tests.support import assert_valid_ids, stopping_before_commit

MINUTE_MS = 60_000


class StreamingSource:
    """A file-based event source with a checkpoint location for the job under test."""

    def __init__(self, spark, folder: Path):
        self.folder = folder / "inbox"
        self.folder.mkdir()
        self.checkpoint = folder / "checkpoint"
        self.events = read_event_stream(spark, str(self.folder))

    def deliver(self, *events: dict) -> None:
        file_count = len(list(self.folder.iterdir()))
        samples.write_events(self.folder / f"{file_count}.parquet", events)

    def run(self, job: StreamJob) -> None:
        job.catch_up(str(self.checkpoint))

    def run_until_stopped_at(self, job: StreamJob, table: Table) -> None:
        with stopping_before_commit(table), pytest.raises(StreamingQueryException):
            self.run(job)

    def run_and_stop_after_the_writes(self, job: StreamJob) -> None:
        def apply_then_fail(batch, mark) -> None:
            job.apply(batch, mark)
            raise InterruptedError

        with pytest.raises(StreamingQueryException):
            self.run(StreamJob(job.rows, apply_then_fail))


@pytest.fixture
def inbox(spark, tmp_path) -> StreamingSource:
    return StreamingSource(spark, tmp_path)


def event_at_minute(minutes: int, **overrides) -> dict:
    return make_event(ts=MONDAY_MS + minutes * MINUTE_MS, **overrides)


def test_facts_are_deduplicated_across_batches(spark, warehouse, inbox, large_tables):
    job = jobs.maintain_facts(
        warehouse, inbox.events, samples.make_songs_df(spark, [song()])
    )
    inbox.deliver(event_at_minute(0), event_at_minute(1, userid=None))
    inbox.run_and_stop_after_the_writes(job)
    inbox.deliver(event_at_minute(0, length="201"), event_at_minute(-100_000))
    inbox.run(job)
    state = warehouse.state(SONGPLAYS)
    assert (state.stored_rows, state.rejected_rows) == (2, 1)
    assert_valid_ids(warehouse.read(SONGPLAYS), "songplay_id")


def test_late_event_does_not_overwrite_a_user(warehouse, inbox):
    job = jobs.maintain_current_users(warehouse, inbox.events)
    inbox.deliver(event_at_minute(0, firstname="Kim"))
    inbox.run(job)
    inbox.deliver(
        event_at_minute(-5, level="paid"),
        event_at_minute(0, firstname=None),
        event_at_minute(9, page="Home"),
    )
    inbox.run_until_stopped_at(job, jobs.STREAMED_USERS.table)
    inbox.run(job)
    users = jobs.STREAMED_USERS.read(warehouse).collect()
    assert users == [("1", "Kim", None, None, "free", MONDAY_MS)]


@pytest.mark.parametrize(
    ("maintain", "merged"),
    [
        (jobs.maintain_current_users, jobs.STREAMED_USERS),
        (spells.maintain_listening_spells, spells.LISTENING_SPELLS),
    ],
)
def test_single_user_batch_appends_one_row_without_rewrites(
    warehouse, inbox, maintain, merged
):
    job = maintain(warehouse, inbox.events)
    inbox.deliver(
        *(event_at_minute(user_id * 5_000, userid=user_id) for user_id in range(20))
    )
    inbox.run(job)
    segments_before = warehouse.state(merged.table).segments
    inbox.deliver(event_at_minute(1, userid=0), event_at_minute(2, userid=0))
    inbox.run(job)
    *existing_segments, new_segment = warehouse.state(merged.table).segments
    assert (existing_segments, new_segment.rows, merged.read(warehouse).count()) == (
        segments_before,
        1,
        20,
    )


def test_updates_are_compacted_during_streaming(spark, warehouse, inbox, monkeypatch):
    monkeypatch.setattr(maintenance, "MANY_LOADS", 3)
    for minute in range(4):
        inbox.deliver(event_at_minute(minute))
    inbox.run(
        jobs.maintain_current_users(
            warehouse, read_event_stream(spark, str(inbox.folder), 1)
        )
    )
    assert warehouse.state(jobs.STREAMED_USERS.table).stored_rows == 2
    assert (
        jobs.STREAMED_USERS.read(warehouse).first().state_ts
        == MONDAY_MS + 3 * MINUTE_MS
    )


def test_late_file_is_processed_regardless_of_age(warehouse, inbox, tmp_path):
    job = jobs.maintain_current_users(warehouse, inbox.events)
    inbox.deliver(event_at_minute(0))
    inbox.run(job)
    late_file = tmp_path / "forgotten.parquet"
    samples.write_events(late_file, [event_at_minute(0, userid=2)])
    os.utime(late_file, (1, 1))
    late_file.rename(inbox.folder / late_file.name)
    inbox.run(job)
    assert jobs.STREAMED_USERS.read(warehouse).count() == 2


def test_loads_are_compacted_during_streaming(spark, warehouse, inbox, monkeypatch):
    monkeypatch.setattr(maintenance, "MANY_LOADS", 3)
    for minute in range(5):
        inbox.deliver(event_at_minute(0), event_at_minute(minute + 1))
    stream_df = read_event_stream(spark, str(inbox.folder), files_per_batch=1)
    inbox.run(traffic.maintain_hourly_traffic(warehouse, stream_df))
    assert len(warehouse.state(traffic.COUNTED_EVENTS).load_ids) == 3
    assert warehouse.read(traffic.HOURLY_TRAFFIC).first().event_count == 6


def test_hourly_traffic_recovers_from_failure_between_writes(
    warehouse, inbox, large_tables
):
    job = traffic.maintain_hourly_traffic(warehouse, inbox.events)
    inbox.deliver(
        event_at_minute(0),
        event_at_minute(0),
        event_at_minute(60, page="Error", status=404, userid=None),
    )
    inbox.run_until_stopped_at(job, traffic.HOURLY_TRAFFIC)
    inbox.run_and_stop_after_the_writes(job)
    inbox.deliver(
        event_at_minute(0),
        event_at_minute(0, gender=""),
        event_at_minute(59, level="paid"),
    )
    inbox.run(job)
    hourly_df = (
        warehouse.read(traffic.HOURLY_TRAFFIC).orderBy("hour_start").drop("hour_start")
    )
    assert hourly_df.collect() == [(3, 3, 1, 0, 0), (1, 0, 0, 1, 1)]


def test_late_play_merges_listening_spells_across_week_boundary(warehouse, inbox):
    def get_durations_and_play_counts() -> list[tuple]:
        rows = spells.LISTENING_SPELLS.read(warehouse).orderBy("first_ts").collect()
        return [((row.last_ts - row.first_ts) // MINUTE_MS, row.plays) for row in rows]

    job = spells.maintain_listening_spells(warehouse, inbox.events)
    inbox.deliver(
        event_at_minute(-30_000),
        event_at_minute(-20),
        event_at_minute(40, sessionid=2),
        event_at_minute(71),
    )
    inbox.run(job)
    assert get_durations_and_play_counts() == [(0, 1)] * 4
    inbox.deliver(event_at_minute(10), event_at_minute(40, sessionid=2))
    inbox.run_until_stopped_at(job, spells.LISTENING_SPELLS.table)
    inbox.run(job)
    assert get_durations_and_play_counts() == [(0, 1), (60, 3), (0, 1)]


def test_batches_use_aqe_and_clean_up_scratch_folders(spark, inbox):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    aqe_settings = []

    def process_batch(batch, mark) -> None:
        aqe_settings.append(batch.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        scratch.materialize(batch)

    paths_before = set(checkpoint_dir.iterdir())
    inbox.deliver(event_at_minute(0))
    inbox.run(StreamJob(inbox.events, process_batch))
    assert aqe_settings == ["true"] and set(checkpoint_dir.iterdir()) == paths_before
