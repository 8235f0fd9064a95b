"""Listening activity by player, operating system and device."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    get,
    lit,
    nullif,
    regexp_extract,
    replace,
    split,
    trim,
)

from playmart import scratch
from playmart.operators.joins import skew_join


def _parse_user_agent(user_agent: Column) -> dict[str, Column]:
    """Parse a user agent like ``Player/9.6 (System 14; phone)``. Missing or empty fields are null."""
    unquoted = replace(user_agent, lit('"'))
    details = split(regexp_extract(unquoted, r"\A[^(]*+\(([^)]*+)\)", 1), ";")
    fields = {
        "player": regexp_extract(unquoted, r"\A([^/]*+)/", 1),
        "system": get(details, 0),
        "device": get(details, 1),
    }
    return {name: nullif(trim(value), lit("")) for name, value in fields.items()}


def device_mix(facts: DataFrame) -> DataFrame:
    """Count plays, listeners and sessions by plan, player, operating system and device.

    ``share`` is the group's fraction of the plan's plays. User agents are parsed once per session
    rather than once per play.
    """
    agent_fields = _parse_user_agent(col("user_agent"))
    device_counts = scratch.materialize(
        facts.groupBy("level", "user_agent", "user_id", "session_id")
        .count()
        .withColumns(agent_fields)
        .groupBy("level", *agent_fields, "user_id")
        .agg(
            F.sum("count").alias("plays"),
            count_distinct("session_id").alias("sessions"),
        )
        .groupBy("level", *agent_fields)
        .agg(
            F.sum("plays").alias("plays"),
            count("*").alias("listeners"),
            F.sum("sessions").alias("sessions"),
        )
    )
    plan_totals = device_counts.groupBy("level").agg(F.sum("plays").alias("all_plays"))
    return skew_join(device_counts, plan_totals, ["level"]).select(
        *device_counts.columns, (col("plays") / col("all_plays")).alias("share")
    )
