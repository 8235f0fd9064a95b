"""Streaming aggregation of event, play and error counts per hour of event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from playmart.functions.digests import DIGEST_FIELDS, row_digest
from playmart.functions.times import hour_start
from playmart.plans.incremental import append_new_rows
from playmart.plans.star import IS_PLAY
from playmart.streaming.runner import StreamJob
from playmart.warehouse.maintenance import compact_if_fragmented
from playmart.warehouse.state import IdempotencyKey
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import STAGING_EVENTS, Field, Table

# Maps each count column to the SQL predicate an event must match to be counted.
_COUNT_CONDITIONS = {
    "event_count": "true",
    "play_count": IS_PLAY,
    "paid_play_count": f"{IS_PLAY} AND level = 'paid'",
    "anonymous_count": "userid IS NULL",
    "error_count": "status >= 400",
}

HOURLY_TRAFFIC = Table(
    "hourly_traffic",
    (
        Field("hour_start", "timestamp_ntz", required=True),
        *(Field(name, "bigint") for name in _COUNT_CONDITIONS),
    ),
)

COUNTED_EVENTS = Table(
    "counted_events",
    (*(Field(name, "bigint") for name in DIGEST_FIELDS), *HOURLY_TRAFFIC.fields),
    time_key="hour_start",
)


def _to_count_increments(events: DataFrame) -> DataFrame:
    """Map each event to its content digest, its hour and a 0/1 increment for each count."""
    increments = (
        when(expr(condition), 1).otherwise(0).cast("bigint").alias(name)
        for name, condition in _COUNT_CONDITIONS.items()
    )
    return events.withColumn(
        "content", row_digest(*STAGING_EVENTS.data_columns)
    ).select("content.*", hour_start("ts").alias("hour_start"), *increments)


def maintain_hourly_traffic(warehouse: Warehouse, events: DataFrame) -> StreamJob:
    """Deduplicate events across micro-batches and count them per hour of event time."""

    def process_batch(increments: DataFrame, idempotency_key: IdempotencyKey) -> None:
        load_result = append_new_rows(
            warehouse,
            COUNTED_EVENTS,
            increments.distinct(),
            DIGEST_FIELDS,
            idempotency_key,
        )
        hourly_counts = (
            warehouse.read(HOURLY_TRAFFIC)
            .unionByName(
                warehouse.read_load(COUNTED_EVENTS, load_result.load_id).drop(
                    *DIGEST_FIELDS
                )
            )
            .groupBy("hour_start")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_CONDITIONS))
        )
        warehouse.replace(HOURLY_TRAFFIC, hourly_counts, mark=idempotency_key)
        compact_if_fragmented(warehouse, COUNTED_EVENTS)

    warehouse.create(COUNTED_EVENTS, HOURLY_TRAFFIC)
    return StreamJob(_to_count_increments(events), process_batch)
