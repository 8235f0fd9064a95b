"""Scratch space on shared storage, so intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from playmart import filesystem

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="playmart-")


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_root()


def create_app_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return filesystem.make_temporary_folder(spark, _get_shared_root(spark), purpose)


def create_scoped_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir``.

    It lasts as long as the application or, within a ``scope``, as long as that.
    """
    if parent := _scope_folder.get():
        return filesystem.make_unique_folder(spark, parent, purpose)
    return create_app_folder(spark, purpose)


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created inside the ``with`` block when the block exits.

    Write any results that must persist elsewhere, such as to a warehouse opened before the block.
    """
    with filesystem.short_lived_folder(
        spark, _get_shared_root(spark), "scope"
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch space as Parquet and read it back, so it is computed only once.

    This truncates the lineage, makes generated values stable, enables column pruning and gives the
    optimizer an accurate size. Pass ``target_session`` to read the result in another session.
    """
    path = f"{create_scoped_folder(df.sparkSession, 'table')}/rows"
    df.write.parquet(path)
    return (target_session or df.sparkSession).read.schema(df.schema).parquet(path)
