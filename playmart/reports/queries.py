"""Entry points that run each report against a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.builds import build_tables
from playmart.plans.star import StarSchema
from playmart.plans.summaries import ARTIST_DAYS, store_summary
from playmart.reports import (
    analyst_sql,
    audience,
    charts,
    devices,
    estimates,
    sessions,
    subscriptions,
)
from playmart.sources.snapshot import Snapshot
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import ARTISTS, SONGPLAYS, SONGS, TIME, USERS, Table


def _build_star_frames(
    spark: SparkSession, folder: str, *tables: Table
) -> list[DataFrame]:
    star = StarSchema.of(Snapshot(spark, folder))
    return [star.rows(table) for table in tables]


def songplays_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalize the facts with the attributes of all four dimensions."""
    return charts.wide_facts(
        *_build_star_frames(spark, folder, SONGPLAYS, USERS, SONGS, ARTISTS)
    )


def weekly_song_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return each week's twenty most played songs, with their rank in the previous week."""
    return charts.weekly_chart(*_build_star_frames(spark, folder, SONGPLAYS, SONGS))


def top_artists_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most played artists in each listener location."""
    return charts.top_artists_per_location(
        *_build_star_frames(spark, folder, SONGPLAYS, ARTISTS)
    )


def plays_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays and listeners on free and paid plans by day of the week and hour."""
    return charts.weekday_hour_profile(*_build_star_frames(spark, folder, SONGPLAYS))


def plays_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays, listeners and songs by month, plan and gender, with all subtotals."""
    return charts.month_plan_gender_cube(
        *_build_star_frames(spark, folder, SONGPLAYS, USERS)
    )


def catalog_reach_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of catalogue songs played, by release decade."""
    return charts.reach_by_decade(*_build_star_frames(spark, folder, SONGPLAYS, SONGS))


def monthly_hours_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Write the star schema, register it in the Spark catalog, and sum hours started using SQL."""
    tables = (SONGPLAYS, SONGS, TIME)
    warehouse = Warehouse.temporary(spark, *tables, in_catalog=True)
    build_tables(warehouse, StarSchema.of(Snapshot(spark, folder)), tables)
    return analyst_sql.monthly_hours(warehouse)


def plays_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize free and paid listening by player, operating system and device."""
    return devices.device_mix(*_build_star_frames(spark, folder, SONGPLAYS))


def user_listening_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each user's play volume, variety, top artist and longest daily streak."""
    return audience.listening_profiles(*_build_star_frames(spark, folder, SONGPLAYS))


def active_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Count rolling 1-, 7- and 28-day active listeners and new listeners per date."""
    return audience.rolling_listeners(Snapshot(spark, folder).events)


def weekly_listener_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Count each week's new, retained, returned and lost listeners."""
    return audience.weekly_growth(Snapshot(spark, folder).events)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly retention for cohorts of listeners grouped by the week of their first play."""
    return audience.weekly_retention(Snapshot(spark, folder).events)


def shared_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts that play in several sessions at the same time."""
    return audience.simultaneous_use(Snapshot(spark, folder).events)


def user_level_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's plan history with validity periods."""
    return subscriptions.level_history(Snapshot(spark, folder).events)


def songplays_plan_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Join each fact to the user's plan period in effect at the time of the play."""
    star = StarSchema.of(Snapshot(spark, folder))
    return subscriptions.facts_in_plan_periods(star.facts, star.events)


def artist_royalty_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each artist's pro rata and user-centric share of monthly subscription fees."""
    return subscriptions.royalty_shares(*_build_star_frames(spark, folder, SONGPLAYS))


def upgrade_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the conversion funnel from free listening to upgrade offer to first paid play."""
    return subscriptions.weekly_upgrade_funnel(Snapshot(spark, folder).events)


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each session's duration, plays, and entry and exit pages."""
    return sessions.summarize_sessions(Snapshot(spark, folder).events)


def song_skip_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the skip rate for each song."""
    return sessions.skip_rates(Snapshot(spark, folder).events)


def next_song_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three songs most often played immediately after each song."""
    return sessions.top_next_songs(Snapshot(spark, folder).events)


def artists_heard_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten artists that most often co-occur in a session with each artist."""
    return sessions.companion_artists(Snapshot(spark, folder).events)


def peak_concurrent_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak number of concurrent plays for each day."""
    return sessions.daily_peak_plays(Snapshot(spark, folder).events)


def approx_artist_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each artist's monthly and all-time listeners from stored daily sketches."""
    warehouse = Warehouse.temporary(spark)
    store_summary(warehouse, StarSchema.of(Snapshot(spark, folder)), ARTIST_DAYS)
    return estimates.listeners_by_period(warehouse.read(ARTIST_DAYS))


def approx_session_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of session duration for each week."""
    return estimates.session_length_quantiles(Snapshot(spark, folder).events)


def approx_hot_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which songs account for at least 0.1% of all play events."""
    return estimates.hot_songs(Snapshot(spark, folder).events)


def approx_similar_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Find user pairs who play largely the same songs, such as duplicate or household accounts."""
    return estimates.similar_listeners(Snapshot(spark, folder).events)
