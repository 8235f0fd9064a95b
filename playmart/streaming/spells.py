"""Streaming sessionization of each user's plays into spells (periods of continuous listening)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from playmart.functions.times import MINUTE_MS, period_number, utc_date
from playmart.plans.incremental import append_new_rows
from playmart.plans.plays import PLAY_KEY, select_plays
from playmart.streaming.runner import StreamJob
from playmart.warehouse.maintenance import compact_if_fragmented
from playmart.warehouse.merging import MergedTable
from playmart.warehouse.state import IdempotencyKey
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import STAGING_EVENTS, Field, Table

SPELL_GAP_MS = 30 * MINUTE_MS

COUNTED_PLAYS = Table(
    "counted_plays",
    (
        *(field for field in STAGING_EVENTS.fields if field.name in PLAY_KEY),
        Field("play_date", "date", required=True),
    ),
    time_key="play_date",
)

_SPELL_FIELDS = tuple(
    Field(name, "bigint") for name in ("userid", "first_ts", "last_ts", "plays")
)


def _aggregate_spells(spells: DataFrame, group_column: str) -> DataFrame:
    """Aggregate spells into one row per user and ``group_column`` value."""
    aggregated = spells.groupBy("userid", group_column).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("plays").alias("plays"),
    )
    return aggregated.drop(group_column)


def merge_spells(spells: DataFrame) -> DataFrame:
    """Merge spells ``(userid, first_ts, last_ts, plays)`` at most ``SPELL_GAP_MS`` apart.

    Spells starting in the same half-hour bucket always merge, so they are pre-aggregated. This
    bounds the number of rows per day in each user's window partition.
    """
    bucketed = spells.withColumn("half_hour", period_number("first_ts", SPELL_GAP_MS))
    user_window = Window.partitionBy("userid").orderBy("first_ts")
    previous_end_ts = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_spell = col("first_ts") - previous_end_ts > SPELL_GAP_MS
    flagged = _aggregate_spells(bucketed, "half_hour").withColumn(
        "after_gap", starts_new_spell
    )
    return _aggregate_spells(
        flagged.withColumn("spell", count_if("after_gap").over(user_window)), "spell"
    )


LISTENING_SPELLS = MergedTable(Table("listening_spells", _SPELL_FIELDS), merge_spells)


def maintain_listening_spells(warehouse: Warehouse, events: DataFrame) -> StreamJob:
    """Sessionize each user's plays into ``LISTENING_SPELLS``, splitting on gaps over 30 minutes.

    Each micro-batch appends spells for its new plays without modifying existing rows. If a late
    play bridges two stored spells, they are merged on read.
    """

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        distinct_plays = batch_df.distinct().withColumn("play_date", utc_date("ts"))
        load_result = append_new_rows(
            warehouse, COUNTED_PLAYS, distinct_plays, PLAY_KEY, idempotency_key
        )
        new_plays = warehouse.read_load(COUNTED_PLAYS, load_result.load_id)
        single_play_spells = new_plays.selectExpr(
            "userid", "ts AS first_ts", "ts AS last_ts", "1L AS plays"
        )
        LISTENING_SPELLS.upsert(warehouse, single_play_spells, idempotency_key)
        compact_if_fragmented(warehouse, COUNTED_PLAYS)

    warehouse.create(COUNTED_PLAYS, LISTENING_SPELLS.table)
    return StreamJob(select_plays(events), process_batch)
