"""Check that staging partitions stay balanced when events are skewed towards one session."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from playmart.functions.times import HOUR_MS
from playmart.operators import sizing
from playmart.plans import staging
from playmart.warehouse.tables import STAGING_EVENTS
from tests.samples import make_event, make_events_df

EVENT_COUNT = 4000


@pytest.fixture
def events(spark, monkeypatch) -> DataFrame:
    skewed_events = (
        make_event(sessionid=1 if i % 4 else i, ts=i * HOUR_MS)
        for i in range(EVENT_COUNT)
    )
    events_df = make_events_df(spark, skewed_events)
    monkeypatch.setattr(
        sizing, "HELD_BYTES", sizing.estimate_size_bytes(events_df) // 12
    )
    return events_df


def assert_balanced_partitions(partition_ids_df: DataFrame, task_count: int) -> None:
    sizes = [
        size
        for _, size in partition_ids_df.toDF("place").groupBy("place").count().collect()
    ]
    assert sum(sizes) == EVENT_COUNT and max(sizes) < 1.5 * EVENT_COUNT / task_count


def test_copy_events_balances_skewed_session_across_tasks(warehouse, events):
    warehouse.create(STAGING_EVENTS)
    staging.copy_events(warehouse, events, statistics=False)
    file_names_df = warehouse.read(STAGING_EVENTS).select("_metadata.file_name")
    assert_balanced_partitions(file_names_df, sizing.estimate_task_count(events))


def test_deduplicate_events_balances_skewed_session_across_tasks(events):
    partition_ids_df = staging.deduplicate_events(events, shards=4).selectExpr(
        "spark_partition_id()"
    )
    assert_balanced_partitions(partition_ids_df, sizing.estimate_task_count(events))
