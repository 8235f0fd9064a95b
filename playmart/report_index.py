"""Registry of read-only reports, checks and models, with the warehouse tables each one reads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.matching import artists, gaps, recordings, songs, users
from playmart.models import (
    artist_flow,
    embeddings,
    forecast,
    lapse,
    recommendations,
    segments,
)
from playmart.plans.summaries import ARTIST_DAYS
from playmart.quality import log_checks, star_checks
from playmart.reports import (
    audience,
    charts,
    devices,
    estimates,
    sessions,
    subscriptions,
)
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    USERS,
)

REPORTS = {
    "star_constraint_audit": (star_checks.constraint_audit, STAGING_TABLES),
    "star_integrity_check": (star_checks.integrity_check, STAR_TABLES),
    "play_reconciliation": (star_checks.reconciliation, STAGING_TABLES),
    "distribution_key_skew": (
        star_checks.distribution_skew,
        [*STAGING_TABLES, SONGPLAYS],
    ),
    "daily_volume_alerts": (log_checks.daily_volumes, [STAGING_EVENTS]),
    "retried_plays": (log_checks.retries, STAGING_TABLES),
    "session_numbering_gaps": (log_checks.numbering_gaps, [STAGING_EVENTS]),
    "unmatched_plays": (gaps.lost_plays, STAGING_TABLES),
    "ambiguous_catalog_pairs": (gaps.ambiguous_spellings, STAGING_TABLES),
    "song_match_normalized": (songs.match_normalized, STAGING_TABLES),
    "song_match_fuzzy": (songs.match_fuzzy, STAGING_TABLES),
    "song_match_by_duration": (songs.match_by_duration, STAGING_TABLES),
    "song_match_coverage": (songs.match_coverage, STAGING_TABLES),
    "recovered_songplays": (songs.recovered_facts, [*STAGING_TABLES, SONGPLAYS]),
    "link_same_recordings": (recordings.link_recordings, STAGING_TABLES),
    "artists_one_row_each": (artists.one_row_per_artist, [STAGING_SONGS]),
    "artist_identity_groups": (artists.identity_groups, [STAGING_SONGS]),
    "nearby_artists": (artists.nearest_artists, [STAGING_SONGS]),
    "attribute_anonymous_events": (users.attribute_anonymous, [STAGING_EVENTS]),
    "songplays_wide": (charts.wide_facts, [SONGPLAYS, USERS, SONGS, ARTISTS]),
    "weekly_song_chart": (charts.weekly_chart, [SONGPLAYS, SONGS]),
    "top_artists_by_location": (charts.top_artists_per_location, [SONGPLAYS, ARTISTS]),
    "plays_by_weekday_hour": (charts.weekday_hour_profile, [SONGPLAYS]),
    "plays_cube": (charts.month_plan_gender_cube, [SONGPLAYS, USERS]),
    "catalog_reach_by_decade": (charts.reach_by_decade, [SONGPLAYS, SONGS]),
    "plays_by_device": (devices.device_mix, [SONGPLAYS]),
    "user_listening_profile": (audience.listening_profiles, [SONGPLAYS]),
    "active_listeners": (audience.rolling_listeners, [STAGING_EVENTS]),
    "weekly_listener_growth": (audience.weekly_growth, [STAGING_EVENTS]),
    "cohort_retention": (audience.weekly_retention, [STAGING_EVENTS]),
    "shared_accounts": (audience.simultaneous_use, [STAGING_EVENTS]),
    "user_level_history": (subscriptions.level_history, [STAGING_EVENTS]),
    "upgrade_funnel": (subscriptions.weekly_upgrade_funnel, [STAGING_EVENTS]),
    "songplays_plan_periods": (
        subscriptions.facts_in_plan_periods,
        [SONGPLAYS, STAGING_EVENTS],
    ),
    "artist_royalty_shares": (subscriptions.royalty_shares, [SONGPLAYS]),
    "session_summary": (sessions.summarize_sessions, [STAGING_EVENTS]),
    "song_skip_rates": (sessions.skip_rates, [STAGING_EVENTS]),
    "next_song_transitions": (sessions.top_next_songs, [STAGING_EVENTS]),
    "artists_heard_together": (sessions.companion_artists, [STAGING_EVENTS]),
    "peak_concurrent_plays": (sessions.daily_peak_plays, [STAGING_EVENTS]),
    "approx_artist_listeners": (estimates.listeners_by_period, [ARTIST_DAYS]),
    "approx_session_quantiles": (estimates.session_length_quantiles, [STAGING_EVENTS]),
    "approx_hot_songs": (estimates.hot_songs, [STAGING_EVENTS]),
    "approx_similar_listeners": (estimates.similar_listeners, [STAGING_EVENTS]),
    "artist_flow_rank": (artist_flow.flow_rank, [STAGING_EVENTS]),
    "recommend_artists": (recommendations.recommend, [STAGING_EVENTS]),
    "predict_listener_lapse": (lapse.lapse_scores, [STAGING_EVENTS]),
    "listener_segments": (segments.listening_time_segments, [STAGING_EVENTS]),
    "forecast_hourly_plays": (forecast.hourly_forecast, [STAGING_EVENTS]),
    "song_embeddings": (embeddings.song_vectors, [STAGING_EVENTS]),
}


def run_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Run the report ``name`` against the latest committed tables."""
    report, tables = REPORTS[name]
    return report(
        *(warehouse.read_sharded(table).select(*table.columns) for table in tables)
    )
