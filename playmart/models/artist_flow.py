"""Rank artists by how listeners transition from one artist to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from playmart import scratch
from playmart.operators.pagerank import pagerank
from playmart.plans.plays import plays, with_next_play


def flow_rank(events: DataFrame) -> DataFrame:
    """Compute each played artist's PageRank on the graph of within-session artist transitions."""
    transitions = scratch.materialize(
        with_next_play(plays(events))
        .groupBy(col("artist").alias("source"), col("next_artist").alias("target"))
        .agg(count("*").alias("weight"))
    )
    ranked = pagerank(
        transitions.selectExpr("source AS node"), transitions.filter("source != target")
    )
    return ranked.withColumnRenamed("node", "artist")
