"""Folders that this process has written, and their removal.

A path is removed only if it was registered when it was made, so a wrong root or
a record from elsewhere can never delete anything.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

_made: set[str] = set()


class Folder(NamedTuple):
    """A stored folder and what it holds."""

    path: str
    changed_at: float  # seconds since 1970
    files: int
    bytes: int


def new_folder(path: str) -> str:
    """Register ``path``, which the caller is about to write for the first time."""
    _made.add(path)
    return path


def _path(spark: SparkSession, text: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(text)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of what matches ``pattern``."""
    path, fs = _path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def list_folders(spark: SparkSession, root: str, pattern: str) -> Iterator[Folder]:
    """The folders under ``root`` that match ``pattern``, named as ``root`` is."""
    top, fs = _path(spark, root)
    prefix = fs.makeQualified(top).toString()
    for status in fs.globStatus(_path(spark, f"{root}/{pattern}")[0]) or []:
        held = fs.getContentSummary(status.getPath())
        yield Folder(root + status.getPath().toString()[len(prefix):], status.getModificationTime() / 1000,
                     held.getFileCount(), held.getLength())


def remove(spark: SparkSession, path: str) -> bool:
    """Delete a folder that this process made; others stay, and False is returned."""
    if path not in _made:
        return False
    target, fs = _path(spark, path)
    _made.discard(path)
    return fs.delete(target, True)
