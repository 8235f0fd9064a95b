"""Cluster execution helpers: run Python on Arrow batches and materialize intermediate results."""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import playmart
from playmart import filesystem, scratch
from playmart.llm.ragged import BATCH_BYTES, slices_by_bytes

Columns = Mapping[str, object]

_STEP_SETTINGS = {
    # By default Spark keeps shuffle files until the next garbage collection, so a multi-step job
    # would need disk space for every step's shuffle at once.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    # Several off-heap copies of a batch exist while it is transferred from the JVM to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": 3 * BATCH_BYTES,
}

_ARCHIVE_NAME = f"playmart-{playmart.__version__}.zip"

_shipping, _stepping = Lock(), Lock()
_running_steps: Counter[SparkSession] = Counter()
_saved_settings: dict[SparkSession, dict[str, str]] = {}


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so executors can import it without having it installed."""
    package_dir = Path(playmart.__file__).parent
    with _shipping:
        is_shipped = any(
            file.endswith(_ARCHIVE_NAME) for file in spark.sparkContext.listFiles
        )
        # If it is not a directory, it was submitted as an archive that Spark already distributed.
        if package_dir.is_dir() and not is_shipped:
            path = f"{scratch.create_app_folder(spark, 'code')}/{_ARCHIVE_NAME}"
            filesystem.write_atomic(spark, path, _zip_package(package_dir))
            spark.sparkContext.addPyFile(path)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size_col: str | None = None,
) -> DataFrame:
    """Apply ``function`` to each Arrow batch of ``df`` to produce the output columns.

    If ``size_col`` is set, batches are split to a few megabytes of it, which bounds task memory.
    """
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for rows in slices_by_bytes(batch[size_col]) if size_col else [slice(None)]:
                yield pa.RecordBatch.from_pydict(function(batch[rows]), output_schema)
        # Release memory for later steps, since the idle Python worker stays alive.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, schema)


def arrow_function(
    function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Wrap ``function`` as an Arrow UDF, shipping this package to the executors first."""
    ship_package(SparkSession.active())
    return arrow_udf(function, result_type)


def _apply_settings(spark: SparkSession, settings: Mapping[str, object]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)


@contextmanager
def _step_context(spark: SparkSession) -> Iterator[None]:
    """Override Spark settings when the first concurrent step starts; restore after the last."""
    with _stepping:
        if not _running_steps[spark]:
            _saved_settings[spark] = {
                key: spark.conf.get(key) for key in _STEP_SETTINGS
            }
            _apply_settings(spark, _STEP_SETTINGS)
        _running_steps[spark] += 1
    try:
        yield
    finally:
        with _stepping:
            _running_steps[spark] -= 1
            if not _running_steps[spark]:
                del _running_steps[spark]
                _apply_settings(spark, _saved_settings.pop(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and release its upstream shuffle files."""
    with _step_context(df.sparkSession):
        return scratch.materialize(df)


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate data it wrote."""
    path = f"{scratch.create_scoped_folder(spark, 'table')}/rows"
    with scratch.scope(spark):
        df = build_df()
        with _step_context(spark):
            df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
