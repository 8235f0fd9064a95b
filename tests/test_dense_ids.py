"""Tests that dense fact IDs are assigned in range partitions of bounded size as the log grows."""

from __future__ import annotations

from playmart.operators import sizing
from playmart.plans.queries import songplays_dense_ids
from playmart.sources.snapshot import Snapshot
from tests.samples import MONDAY_MS, make_event, song, write_snapshot
from tests.support import assert_same_rows


def test_range_partition_count_scales_with_log_size(spark, tmp_path, monkeypatch):
    plays = [make_event(ts=MONDAY_MS - 1000 * i, sessionid=i) for i in range(300)]
    folder = write_snapshot(tmp_path, plays, [song()])
    log_bytes = sizing.estimate_size_bytes(Snapshot(spark, folder).events)
    monkeypatch.setattr(sizing, "HELD_BYTES", log_bytes // 20)
    songplays_df = songplays_dense_ids(spark, folder)
    assert len(songplays_df.inputFiles()) >= 20
    expected = [(299 - i, str(i)) for i in range(300)]
    assert_same_rows(songplays_df.select("songplay_id", "session_id"), expected)
