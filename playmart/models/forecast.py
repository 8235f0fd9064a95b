"""Forecast hourly play counts from daily and weekly seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, try_divide, zeroifnull

from playmart import scratch
from playmart.functions.aggregates import total
from playmart.functions.basics import integer_divide
from playmart.functions.times import HOUR_MS, from_epoch_seconds, period_number
from playmart.plans.plays import plays

_HOURS_PER_WEEK = 7 * 24
# Exponential decay factor: the weight of each week relative to the following week.
_WEEKLY_DECAY = 0.7


def _aggregate_by_hour_of_week(hourly: DataFrame, start_hour: int) -> DataFrame:
    """Sum actual and decay-weighted historical plays per hour of the week from ``start_hour``."""
    hour = col("hour")
    weight = F.pow(
        _WEEKLY_DECAY, integer_divide(start_hour - 1 - hour, _HOURS_PER_WEEK)
    )
    hour_spine = hourly.sparkSession.range(
        start_hour, start_hour + _HOURS_PER_WEEK, numPartitions=1
    )
    return (
        hourly.union(hour_spine.withColumn("count", lit(0)))
        .groupBy(pmod(hour - start_hour, _HOURS_PER_WEEK).alias("slot"))
        .agg(
            total("count", where=hour >= start_hour).alias("actual_plays"),
            total(col("count") * weight, where=hour < start_hour).alias("recent"),
        )
    )


def _with_forecast(slots: DataFrame, history_days: int) -> DataFrame:
    """Add ``forecast_plays`` to the 168 hourly slots aggregated from ``history_days`` of data."""
    week_window = Window.partitionBy()
    day_window = Window.partitionBy(integer_divide("slot", 24))
    hour_window = Window.partitionBy(col("slot") % 24)
    weighted_plays = F.sum("recent")

    # Sum the weights over calendar days so that days with no plays are included.
    history_weeks = integer_divide(history_days + integer_divide("slot", 24), 7)
    day_weight = (1 - F.pow(_WEEKLY_DECAY, history_weeks)) / (1 - _WEEKLY_DECAY)
    daily_mean = try_divide(
        weighted_plays.over(week_window), F.sum(day_weight / 24).over(week_window)
    )
    # Smooth each day of the week by adding the overall daily mean as one extra observation.
    daily_level = (weighted_plays.over(day_window) + daily_mean) / (day_weight + 1)
    hourly_share = try_divide(
        weighted_plays.over(hour_window), weighted_plays.over(week_window)
    )
    return slots.withColumn("forecast_plays", zeroifnull(daily_level * hourly_share))


def hourly_forecast(events: DataFrame) -> DataFrame:
    """Backtest on the log's last seven days, returning forecast and actual plays for each hour.

    Each forecast is the recent level for that day of the week times the typical share of daily
    plays for that hour. After the initial aggregation, all DataFrames have one row per hour.
    """
    hour = period_number("ts", HOUR_MS).alias("hour")
    hourly = scratch.materialize(plays(events).groupBy(hour).count())
    first_hour, last_hour = hourly.agg(F.min("hour"), F.max("hour")).first()
    start_hour = ((last_hour or 0) // 24 + 1) * 24 - _HOURS_PER_WEEK
    history_days = max(start_hour // 24 - (first_hour or 0) // 24, 0)
    slots = _aggregate_by_hour_of_week(hourly, start_hour).filter(
        lit(last_hour is not None)
    )
    return _with_forecast(slots, history_days).select(
        from_epoch_seconds((col("slot") + start_hour) * 3600).alias("hour_start"),
        "actual_plays",
        "forecast_plays",
    )
