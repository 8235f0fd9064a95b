"""SparkSession helpers. The library accepts any session and never modifies the caller's config."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from contextlib import suppress

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DEFAULT_SETTINGS = {
    "spark.app.name": "playmart",
    "spark.ui.enabled": False,
    # Jobs run many similar queries. These settings let each generated class compile only once.
    "spark.sql.artifact.isolation.enabled": False,
    "spark.sql.codegen.useIdInClassName": False,
    "spark.sql.codegen.cache.maxEntries": 2_000,
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": False,
}


def start_session(settings: Mapping[str, object]) -> SparkSession:
    """Get or create a session for a playmart application. ``settings`` override the defaults."""
    return SparkSession.builder.config(
        map={**DEFAULT_SETTINGS, **settings}
    ).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Create a session on the same SparkContext with the caller's config plus ``overrides``."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items() - initial_conf.items():
        # A builder can leave static configs on a session; they have no effect and cannot be set.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [[] for _ in struct_type]
    return spark.createDataFrame(
        pa.table(columns, names=struct_type.names), struct_type
    )
