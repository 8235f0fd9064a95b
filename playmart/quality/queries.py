"""Entry points that run each data quality check on a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.builds import build_tables, read_staged_star
from playmart.plans.queries import build_and_stage
from playmart.plans.star import StarSchema
from playmart.quality import deliveries, log_checks, star_checks
from playmart.sources.records import delivered_events
from playmart.sources.snapshot import Snapshot
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import STAR_TABLES


def load_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid log and song lines, and return each with its reject reason and column."""
    snapshot = Snapshot(spark, folder)
    errors = deliveries.quarantine_errors(
        Warehouse.temporary(spark),
        snapshot.log_lines,
        snapshot.song_lines,
        snapshot.log_paths,
    )
    return errors.drop("raw_line")


def song_encoding_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Report the catalogue lines with invalid UTF-8 and how the load repairs them."""
    return deliveries.report_encoding_repairs(Snapshot(spark, folder).song_lines)


def log_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the size, duplicate lines, time range and late events of each delivered log file."""
    snapshot = Snapshot(spark, folder)
    return deliveries.build_delivery_report(snapshot.log_lines, snapshot.log_paths)


def log_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the JSON keys and value types in the raw log, and which of them the load ignores."""
    snapshot = Snapshot(spark, folder)
    return deliveries.detect_schema_drift(snapshot.log_lines, snapshot.log_paths)


def daily_volume_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily event counts with a weekday baseline to detect lost or duplicate deliveries."""
    return log_checks.daily_volumes(Snapshot(spark, folder).events)


def retried_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Count player retries per day, and how many of them are double-counted in the fact table."""
    snapshot = Snapshot(spark, folder)
    return log_checks.retries(snapshot.events, snapshot.catalogue)


def session_numbering_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Count each day's sessions with sequence number gaps, which indicate lost events."""
    return log_checks.numbering_gaps(Snapshot(spark, folder).events)


def delivery_value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report distribution drift and new values in the delivery's categorical columns."""
    snapshot = Snapshot(spark, folder)
    delivered = delivered_events(snapshot.log_lines, snapshot.log_paths)
    return log_checks.detect_value_drift(snapshot.events, delivered)


def star_rebuild_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema, stage the delivery, and count the rows that a rebuild would change."""
    snapshot = Snapshot(spark, folder)
    warehouse = build_and_stage(snapshot, *STAR_TABLES)
    rebuilt = StarSchema.of(snapshot).including(read_staged_star(warehouse))
    return star_checks.compare_with_rebuild(warehouse, rebuilt)


def star_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema and count its quarantined rows by table, reason and column."""
    warehouse = Warehouse.temporary(spark, *STAR_TABLES)
    build_tables(warehouse, StarSchema.of(Snapshot(spark, folder)))
    return star_checks.count_rejections(warehouse, STAR_TABLES)


def star_constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the candidate rows that would violate each declared star schema constraint."""
    snapshot = Snapshot(spark, folder)
    return star_checks.constraint_audit(snapshot.events, snapshot.catalogue)


def star_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report orphaned facts, unused keys and duplicate keys for each dimension."""
    star = StarSchema.of(Snapshot(spark, folder))
    return star_checks.integrity_check(*map(star.rows, STAR_TABLES))


def play_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile logged events with stored fact rows for each day."""
    snapshot = Snapshot(spark, folder)
    return star_checks.reconciliation(snapshot.events, snapshot.catalogue)


def distribution_key_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Report the most frequent values of the three distribution keys."""
    star = StarSchema.of(Snapshot(spark, folder))
    return star_checks.distribution_skew(star.events, star.catalogue, star.facts)
