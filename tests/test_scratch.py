"""Tests for the location and cleanup of intermediate results."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest

from playmart import scratch
from playmart.concurrency import run_concurrently
from playmart.session import clone_session, start_session
from tests.support import settings


def test_scope_uses_checkpoint_dir_and_deletes_only_its_own_folders(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_folder = Path(scratch.create_scoped_folder(spark, "lasting"))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.scope(spark):
        (materialized_file,) = scratch.materialize(
            spark.range(3).coalesce(1)
        ).inputFiles()
        assert materialized_file.startswith(checkpoint_dir.as_uri())
    assert (
        outer_folder in paths_before and set(checkpoint_dir.iterdir()) == paths_before
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_spark = mock.Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scoped_folder(cluster_spark, "table")


def test_clone_session_inherits_config_without_modifying_parent(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1234}):
        clone = clone_session(spark, {"spark.sql.shuffle.partitions": 3})
    assert clone.conf.get("spark.sql.files.maxPartitionBytes") == "1234"
    assert [
        session.conf.get("spark.sql.shuffle.partitions") for session in (spark, clone)
    ] == ["8", "3"]


def test_clone_session_skips_static_config_set_after_startup(spark):
    assert start_session({"spark.executor.memory": "3g"}) is spark
    assert clone_session(spark, {}).range(3).count() == 3


def test_failing_job_does_not_cancel_concurrent_jobs(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
