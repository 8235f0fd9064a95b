"""Replay historical data through a streaming job to backfill its tables.

Every row is delivered exactly once, unmodified. The data is split into batches of files (waves),
and the job restarts from its checkpoint for each wave.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from playmart import filesystem, scratch
from playmart.operators.sizing import repartition_small_input
from playmart.sources.archive import as_pieces, write_pieces
from playmart.streaming.runner import StreamJob

WAVES = 3


class Replay:
    """Stages files in a temporary folder until ``run`` moves them to ``inbox``."""

    def __init__(self, spark: SparkSession, num_waves: int):
        self.spark = spark
        self.waves = num_waves
        self.inbox = scratch.create_scoped_folder(spark, "inbox")
        folder = scratch.create_scoped_folder(spark, "replay")
        self.waiting = f"{folder}/waiting"
        self.checkpoint = f"{folder}/checkpoint"

    @classmethod
    def of_events(
        cls, events: DataFrame, columns: Sequence[str], num_waves: int = WAVES
    ) -> Replay:
        """Create a replay of staged events, writing ``columns`` as Parquet in evenly sized waves."""
        replay = cls(events.sparkSession, num_waves)
        wave = pmod(xxhash64("staging_events_id"), lit(num_waves))
        events_with_wave = repartition_small_input(
            events, "staging_events_id"
        ).withColumn("wave", wave)
        events_with_wave.select(*columns, "wave").write.partitionBy("wave").parquet(
            replay.waiting
        )
        return replay

    @classmethod
    def of_lines(cls, lines: DataFrame, num_waves: int = WAVES) -> Replay:
        """Create a replay of all files in an archived delivery."""
        replay = cls(lines.sparkSession, num_waves)
        wave = pmod(F.hash("piece"), lit(num_waves))
        write_pieces(as_pieces(lines).withColumn("wave", wave), replay.waiting, "wave")
        return replay

    def run(self, job: StreamJob) -> None:
        """Run ``job`` on each wave in turn. The job must read from ``inbox``."""
        for wave in range(self.waves):
            wave_path = f"{self.waiting}/wave={wave}"
            if filesystem.exists(self.spark, wave_path):
                filesystem.move(self.spark, wave_path, f"{self.inbox}/wave-{wave}")
                job.catch_up(self.checkpoint)
