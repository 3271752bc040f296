"""Storage path utilities, backed by the same Hadoop file systems that Spark's readers and writers use."""

from __future__ import annotations

import re
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
    file_system, path = hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's immediate subfolders, or an empty list if it does not exist."""
    file_system, path = hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [
        status.getPath().getName()
        for status in file_system.listStatus(path)
        if status.isDirectory()
    ]


def write_marker(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a small marker file. The write is atomic only if the marker is empty."""
    file_system, path = hadoop_path(spark, location)
    with closing(file_system.create(path, True)) as output:
        output.write(text.encode())


def read_marker(spark: SparkSession, location: str) -> str:
    """Return the contents of a marker file written by ``write_marker``."""
    file_system, path = hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def child_path(folder: str, name: str) -> str:
    """Join ``folder`` and ``name``, rejecting names that would not resolve to a direct child."""
    if name in ("", ".", "..") or "/" in name:
        raise ValueError(f"{name!r} cannot name a file or folder inside {folder}")
    return f"{folder.rstrip('/')}/{name}"


def escape_glob(location: str) -> str:
    """Escape glob characters such as ``[`` and ``*`` so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if the target equals, contains or is inside the source, as overwriting it would corrupt the input."""
    source_prefix, target_prefix = (
        qualify_path(spark, location).rstrip("/") + "/" for location in (source, target)
    )
    if source_prefix.startswith(target_prefix) or target_prefix.startswith(
        source_prefix
    ):
        raise ValueError(f"the target {target} overlaps the source {source}")
