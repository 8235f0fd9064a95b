"""Entry points for the matching jobs. Each job reads from a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.matching import artists, gaps, recordings, songs, users
from playmart.plans.star import StarSchema
from playmart.sources.snapshot import Snapshot
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import STAGING_EVENTS


def _load_staged_tables(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    snapshot = Snapshot(spark, folder)
    return snapshot.events, snapshot.catalogue


def unmatched_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Report played songs missing from the fact table and why they have no catalogue match."""
    return gaps.lost_plays(*_load_staged_tables(spark, folder))


def ambiguous_catalog_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find artist and title pairs that map to multiple songs and cause join fan-out."""
    return gaps.ambiguous_spellings(*_load_staged_tables(spark, folder))


def song_match_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Match plays that differ from the catalogue only in case, whitespace or Unicode form."""
    return songs.match_normalized(*_load_staged_tables(spark, folder))


def song_match_fuzzy(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match misspelt titles in the log to catalogue songs."""
    return songs.match_fuzzy(*_load_staged_tables(spark, folder))


def song_match_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the exact match rate for plays and the coverage each fallback strategy would add."""
    return songs.match_coverage(*_load_staged_tables(spark, folder))


def recovered_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Return fact rows missing from the star schema only because of misspellings."""
    star = StarSchema.of(Snapshot(spark, folder))
    return songs.recovered_facts(star.events, star.catalogue, star.facts)


def song_match_by_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each matched play to exactly one song by closest duration."""
    return songs.match_by_duration(*_load_staged_tables(spark, folder))


def artists_one_row_each(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate artists so that joins with the fact table do not fan out."""
    return artists.one_row_per_artist(Snapshot(spark, folder).catalogue)


def artist_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group artist ids that are ambiguous when matching by name."""
    return artists.identity_groups(Snapshot(spark, folder).catalogue)


def nearby_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Find each artist's five nearest neighbours by location, for browsing by local scene."""
    return artists.nearest_artists(Snapshot(spark, folder).catalogue)


def link_same_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each catalogue record and log spelling to a canonical recording."""
    return recordings.link_recordings(*_load_staged_tables(spark, folder))


def attribute_anonymous_events(spark: SparkSession, folder: str) -> DataFrame:
    """Store events sharded by session, then attribute each anonymous event to its likely user."""
    warehouse = Warehouse.temporary(spark, STAGING_EVENTS, in_catalog=True)
    warehouse.append(STAGING_EVENTS, Snapshot(spark, folder).events)
    return users.attribute_anonymous(warehouse.read_sharded(STAGING_EVENTS))
