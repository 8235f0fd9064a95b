"""Data quality checks on the staged log for issues that row-level validation cannot detect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    isnull,
    lead,
    lit,
    median,
    sequence,
    some,
    try_divide,
    when,
    zeroifnull,
)

from playmart import scratch
from playmart.functions.aggregates import total
from playmart.functions.basics import integer_divide
from playmart.functions.numbers import integer
from playmart.functions.times import SECOND_MS, utc_date
from playmart.matching.users import with_likely_users
from playmart.operators.sequences import with_next_row
from playmart.plans.plays import PLAY_KEY, SESSION_KEY, select_plays
from playmart.plans.star import SONG_MATCH_KEY, get_fact_source_events

RETRY_WINDOW_MS = 1_000

# Event columns whose value distribution is expected to change only slowly.
DRIFT_CHECK_COLUMNS = ("auth", "gender", "level", "method", "page", "status")


def daily_volumes(events: DataFrame, weeks: int = 4, factor: float = 1.5) -> DataFrame:
    """Compare each day's row count with the median for that weekday over the preceding ``weeks``.

    If the log has no such days, the following weeks are the baseline. ``alert`` is 'missing' for a
    day with no rows, and 'low' or 'high' for one that deviates by more than ``factor``, whose
    default is halfway to a duplicated delivery. After the first aggregation, every DataFrame has
    only a few rows per day.
    """
    day_offset = col("days_later")
    row_count = col("event_rows")
    baseline = col("usual_rows")
    alert = (
        when(row_count == 0, "missing")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
    )
    fill_end_date = coalesce(lead("day").over(Window.orderBy("day")) - 1, "day")
    daily_counts = (
        events.groupBy(utc_date("ts").alias("day")).count().filter("day IS NOT NULL")
    )
    date_spine = daily_counts.withColumn("until", fill_end_date).select(
        explode(sequence("day", "until"))
    )
    median_before, median_after = (
        median(when(day_offset * sign > 0, col("count"))) for sign in (1, -1)
    )
    volumes = (
        daily_counts.withColumn(
            "days_later", explode(lit(list(range(-7 * weeks, 7 * weeks + 1, 7))))
        )
        .groupBy(date_add("day", day_offset).alias("event_date"))
        .agg(
            total("count", where=day_offset == 0).alias("event_rows"),
            coalesce(median_before, median_after).alias("usual_rows"),
        )
    )
    all_days = date_spine.toDF("event_date").join(volumes, "event_date", "left")
    return all_days.fillna(0, "event_rows").withColumn("alert", alert)


def retries(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count likely player retries per day: plays repeated in the same session within a second.

    Fact timestamps are truncated to seconds, so a play is ``counted_twice`` if its retry falls in
    the next second and both match the catalogue and pass the fact table's validation rules.
    """
    flagged_plays = (
        select_plays(events)
        .withColumn("is_fact", lit(False))
        .union(
            select_plays(get_fact_source_events(events, catalogue)).withColumn(
                "is_fact", lit(True)
            )
        )
        .groupBy(*PLAY_KEY)
        .agg(some("is_fact").alias("is_fact"))
    )
    is_retried = col("next.ts") - col("ts") <= RETRY_WINDOW_MS
    in_next_second = integer_divide("next.ts", SECOND_MS) != integer_divide(
        "ts", SECOND_MS
    )
    both_are_facts = col("is_fact") & col("next.is_fact")
    return (
        with_next_row(flagged_plays, [*SESSION_KEY, *SONG_MATCH_KEY], ["is_fact"])
        .groupBy(utc_date("ts").alias("play_date"))
        .agg(
            count("*").alias("plays"),
            count_if(is_retried).alias("retried"),
            count_if(is_retried & in_next_second & both_are_facts).alias(
                "counted_twice"
            ),
        )
    )


def numbering_gaps(events: DataFrame) -> DataFrame:
    """Count gaps in session sequence numbers, grouped by session start date.

    A player numbers a session's events from 0, so a gap indicates a lost or late-arriving event,
    unless one of the ``unnumbered_rows`` accounts for it. Users who share a session id each have
    their own sequence; anonymous events are attributed to their likely user.
    """
    sequence_number = integer(col("iteminsession"), "int")
    expected_count = F.max("position").cast("bigint") + 1
    sessions = (
        with_likely_users(events.select("sessionid", "userid", "ts", "iteminsession"))
        .withColumn("position", when(sequence_number >= 0, sequence_number))
        .groupBy("sessionid", coalesce("userid", "likely_userid"))
        .agg(
            F.min("ts").alias("first_ts"),
            zeroifnull(expected_count - count_distinct("position")).alias("skipped"),
            count_if(isnull("position")).alias("unnumbered"),
        )
    )
    return sessions.groupBy(utc_date("first_ts").alias("start_date")).agg(
        count("*").alias("sessions"),
        count_if(col("skipped") > 0).alias("sessions_with_gaps"),
        F.sum("skipped").alias("skipped_positions"),
        F.sum("unnumbered").alias("unnumbered_rows"),
    )


def detect_value_drift(
    staged: DataFrame,
    delivered: DataFrame,
    columns: Sequence[str] = DRIFT_CHECK_COLUMNS,
) -> DataFrame:
    """Compare the value counts of ``columns`` between the ``staged`` and ``delivered`` events.

    Null counts as a value. ``is_new`` flags values never staged before, such as a page renamed by a
    new player version. ``shift`` is the change in a value's share. ``column_distance`` is the total
    variation distance: the share of delivered rows that would have to change to match the column's
    staged distribution. Both are null if either input is empty.
    """
    string_columns = [col(name).cast("string") for name in columns]
    value_counts = scratch.materialize(
        staged.select(lit(True).alias("is_staged"), *string_columns)
        .union(delivered.select(lit(False), *string_columns))
        .unpivot("is_staged", list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(
            count_if("is_staged").alias("staged_rows"),
            count_if(~col("is_staged")).alias("delivered_rows"),
        )
    )
    # Each event is counted once per column, so divide by the column count to get event totals.
    totals = value_counts.agg(total("staged_rows"), total("delivered_rows")).first()
    staged_total, delivered_total = (
        lit(cell_count // len(columns)) for cell_count in totals
    )
    shift = try_divide("delivered_rows", delivered_total) - try_divide(
        "staged_rows", staged_total
    )
    value_drift = value_counts.withColumns(
        {"is_new": col("staged_rows") == 0, "shift": shift}
    )
    distance = (F.sum(F.abs("shift")) / 2).alias("column_distance")
    return value_drift.join(
        broadcast(value_drift.groupBy("column_name").agg(distance)), "column_name"
    )
