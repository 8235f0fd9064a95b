"""Check each deterministic job's schema and rows against its SQL spec."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

import pytest

from playmart.matching import queries as matching
from playmart.plans import queries as plans
from playmart.quality import queries as quality
from playmart.reports import queries as reports
from playmart.sql_specs import load_sql_spec
from playmart.streaming import queries as streaming
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    assert_valid_ids,
    get_expected_rows,
    settings,
)

QUERIES_NAMED_AFTER_SPECS = [
    plans.songplays_dense_ids,
    plans.time_with_day_of_week,
    quality.load_error_report,
    quality.song_encoding_repairs,
    quality.log_delivery_report,
    quality.log_schema_drift,
    quality.star_constraint_audit,
    quality.star_integrity_check,
    quality.play_reconciliation,
    quality.distribution_key_skew,
    quality.star_rejections,
    quality.daily_volume_alerts,
    quality.retried_plays,
    quality.star_rebuild_diff,
    quality.session_numbering_gaps,
    quality.delivery_value_drift,
    matching.unmatched_plays,
    matching.ambiguous_catalog_pairs,
    matching.song_match_normalized,
    matching.song_match_fuzzy,
    matching.song_match_by_duration,
    matching.song_match_coverage,
    matching.recovered_songplays,
    matching.artists_one_row_each,
    matching.artist_identity_groups,
    matching.nearby_artists,
    matching.attribute_anonymous_events,
    reports.plays_by_device,
    reports.songplays_wide,
    reports.weekly_song_chart,
    reports.top_artists_by_location,
    reports.plays_by_weekday_hour,
    reports.plays_cube,
    reports.catalog_reach_by_decade,
    reports.user_listening_profile,
    reports.active_listeners,
    reports.cohort_retention,
    reports.shared_accounts,
    reports.monthly_hours_by_plan,
    reports.user_level_history,
    reports.upgrade_funnel,
    reports.songplays_plan_periods,
    reports.artist_royalty_shares,
    reports.weekly_listener_growth,
    reports.session_summary,
    reports.song_skip_rates,
    reports.next_song_transitions,
    reports.artists_heard_together,
    reports.peak_concurrent_plays,
]

DETERMINISTIC_QUERIES = {
    query: query.__name__ for query in QUERIES_NAMED_AFTER_SPECS
} | {
    plans.staging_events_dedup: "first_event_copies",
    plans.build_users: "users",
    plans.build_songs: "songs",
    plans.build_artists: "artists",
    plans.build_time: "start_times",
    plans.build_star: "star_contents",
    plans.build_star_strict: "strict_build_outcomes",
    plans.star_incremental_update: "updated_star_sizes",
    plans.withdraw_log_files: "sizes_after_withdrawal",
    plans.erase_users: "contents_after_erasure",
    plans.users_upsert: "upserted_users",
    plans.songs_upsert: "upserted_songs",
    plans.daily_plays_refresh: "refreshed_daily_plays",
    streaming.stream_current_users: "current_users",
    streaming.stream_hourly_traffic: "hourly_traffic",
    streaming.stream_listening_spells: "listening_spells",
}

QUERIES_WITH_GENERATED_IDS = {
    plans.build_songplays: ("songplays", "songplay_id"),
    plans.songplays_incremental_merge: ("merged_songplays", "songplay_id"),
    plans.late_song_backfill: ("backfilled_songplays", "songplay_id"),
    streaming.stream_songplays: ("songplays", "songplay_id"),
}


def compare_with_sql(spark, folder: str, query) -> None:
    result = query(spark, folder)
    if query in DETERMINISTIC_QUERIES:
        assert_matches_sql(result, folder, load_sql_spec(DETERMINISTIC_QUERIES[query]))
    else:
        spec_name, id_column = QUERIES_WITH_GENERATED_IDS[query]
        assert_valid_ids(result, id_column)
        assert_matches_sql(result.drop(id_column), folder, load_sql_spec(spec_name))


@pytest.fixture(scope="module", params=["realistic", "awkward", "empty"])
def comparisons(request, spark, folders) -> dict[Callable, Future]:
    """Run the selected SQL comparisons concurrently, since each leaves most cores idle.

    Auto-broadcast is disabled for the "awkward" snapshot to exercise large-table query plans.
    """
    tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    selected_queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    spark_conf = (
        {"spark.sql.autoBroadcastJoinThreshold": -1}
        if request.param == "awkward"
        else {}
    )
    compare = partial(compare_with_sql, spark, folders[request.param])
    with settings(spark, spark_conf), ThreadPoolExecutor(max_workers=4) as pool:
        return {query: pool.submit(compare, query) for query in selected_queries}


@pytest.mark.parametrize("query", DETERMINISTIC_QUERIES | QUERIES_WITH_GENERATED_IDS)
def test_result_matches_sql_spec(comparisons, query):
    comparisons[query].result()


def test_second_append_duplicates_facts_with_new_ids(spark, folder):
    result = plans.songplays_second_append(spark, folder)
    assert_valid_ids(result, "songplay_id")
    expected = [
        (run, *fact)
        for fact in get_expected_rows(folder, "songplays")
        for run in (1, 2)
    ]
    assert_same_rows(result.drop("songplay_id"), expected)


def test_each_user_is_stored_in_one_sorted_shard(spark, folder):
    result = plans.songplays_user_layout(spark, folder)
    assert_matches_sql(result.drop("shard"), folder, load_sql_spec("facts_per_user"))
    assert result.filter("NOT shard <=> pmod(hash(user_id), 16)").isEmpty()


def test_column_statistics_are_exact_except_distinct_count(spark, folder):
    result = plans.staging_column_stats(spark, folder).collect()
    exact_stats = {
        row[:2]: row[2:] for row in get_expected_rows(folder, "exact_column_stats")
    }
    assert len({row[:2] for row in result}) == len(result) == 29
    for row in result:
        *expected_metrics, distinct_count = exact_stats.get(
            row[:2], (0, 0, None, None, None, 0)
        )
        assert list(row[2:-1]) == expected_metrics
        assert abs(row.distinct_estimate - distinct_count) <= 0.06 * distinct_count


def test_published_statistics_reflect_loaded_data(spark, folder):
    result = plans.publish_warehouse_statistics(spark, folder).collect()
    exact_stats = {
        row[:2]: row[2:] for row in get_expected_rows(folder, "exact_table_stats")
    }
    assert sorted(row[:2] for row in result) == sorted(exact_stats)
    for row in result:
        row_count, null_count, distinct_keys = exact_stats[row[:2]]
        assert (row.row_count, row.null_cells) == (row_count, null_count)
        assert abs(row.distinct_keys_estimate - distinct_keys) <= 0.06 * distinct_keys
        assert row.size_bytes > 0 or not row_count
