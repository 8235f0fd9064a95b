"""Durable commit log, stored as immutable, sequentially numbered JSON files."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from playmart import filesystem


class ConcurrentCommitError(RuntimeError):
    """Another writer committed since this one read the journal."""


class Journal:
    """An append-only log in ``folder`` whose latest entry is the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._last_read: tuple[int, dict | None] = (0, None)

    def latest(self) -> tuple[int, dict | None]:
        """Return the latest ``(version, entry)``, or ``(0, None)`` if the journal is empty."""
        cached_version, entry = self._last_read
        version = self._last_version(cached_version)
        if version != cached_version:
            entry = json.loads(filesystem.read_text(self.spark, self._path(version)))
            self._last_read = (version, entry)
        return version, entry

    def record(self, after_version: int, entry: dict | None) -> None:
        """Atomically write ``entry`` as version ``after_version + 1``."""
        path = self._path(after_version + 1)
        try:
            filesystem.write_text_atomic(self.spark, path, json.dumps(entry))
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"another writer has committed {path}"
            ) from error

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:012d}.json"

    def _last_version(self, known_version: int) -> int:
        """Find the latest version by exponential search from ``known_version``.

        A stream adds an entry per micro-batch, so listing the folder would slow down over time.
        """
        step = 1
        while step:
            if filesystem.exists(self.spark, self._path(known_version + step)):
                known_version = known_version + step
                step = step * 2
            else:
                step //= 2
        return known_version
