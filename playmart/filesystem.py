"""Lightweight metadata operations on any Hadoop file system accessible to the Spark session."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """A file's full URI, its path relative to the listed folder, and its size in bytes."""

    uri: str
    path: str
    size: int


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that ``text`` matches literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", text)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def uri_to_glob(uri: str) -> str:
    """Convert a URI from ``walk`` to an escaped glob pattern for Spark's readers."""
    return escape_glob(unquote(uri))


def walk(spark: SparkSession, folder: str, prefix: str = "") -> Iterator[FileInfo]:
    """Recursively yield the files under ``folder`` whose relative paths start with ``prefix``.

    Results include hidden files and are sorted by relative path. Subfolders are listed lazily and
    pruned if they cannot contain a match.
    """
    fs, root = _get_fs_and_path(spark, folder)

    def walk_folder(parent, parent_path: str) -> Iterator[FileInfo]:
        entries = {}
        for entry in fs.listStatus(parent):
            # Spark formats local file URIs with a single slash after the scheme.
            uri = entry.getPath().toUri().toString().replace(":///", ":/", 1)
            name = unquote(uri.rsplit("/", 1)[1]) + ("/" if entry.isDirectory() else "")
            entries[parent_path + name] = uri, entry
        for path, (uri, entry) in sorted(entries.items()):
            if not path.endswith("/"):
                if path.startswith(prefix):
                    yield FileInfo(uri, path, entry.getLen())
            elif path.startswith(prefix) or prefix.startswith(path):
                yield from walk_folder(entry.getPath(), path)

    return walk_folder(root, "")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or ``[]`` if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return sorted(entry.getPath().getName() for entry in entries)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically, never overwriting an existing file."""
    temp_path = f"{path.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file using ``write_atomic``."""
    write_atomic(spark, path, text.encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if ``target`` already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if not fs.exists(target_path) and fs.rename(source_path, target_path):
        return
    if fs.exists(target_path):
        raise FileExistsError(target)
    raise OSError(f"could not rename {source} to {target}")


def make_unique_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    """Create a uniquely named folder in ``parent`` and return its path."""
    folder = f"{parent.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")
    return folder


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder that the caller created during this run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def make_temporary_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    """Create a temporary folder in ``parent`` that is deleted when the application exits."""
    folder = make_unique_folder(spark, parent, purpose)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Create a temporary folder in ``parent`` that is deleted when the ``with`` block exits."""
    folder = make_unique_folder(spark, parent, purpose)
    try:
        yield folder
    finally:
        remove_owned_folder(spark, folder)
