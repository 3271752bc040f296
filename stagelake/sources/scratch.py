"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They outlive any executor. Each lies in a new folder with a random name, and only those folders are ever
removed: when the application ends, or earlier with the block that made them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stagelake.sources.locations import hadoop_path, escape_glob, qualify_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _delete_on_exit(spark: SparkSession, owned_folder: str) -> None:
    file_system, path = hadoop_path(spark, owned_folder)
    file_system.deleteOnExit(path)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It must be set except in local mode, which defaults to a temp folder."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = "file:" + tempfile.mkdtemp(prefix="stagelake-")
        _delete_on_exit(spark, folder)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def _create_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    folder = qualify_path(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
    file_system, path = hadoop_path(spark, folder)
    file_system.mkdirs(path)
    return folder


@contextmanager
def temporary_folder(
    spark: SparkSession, parent: str, prefix: str = "_staging"
) -> Iterator[str]:
    """Create a temporary folder under ``parent`` and delete it when the context exits.

    The default prefix hides the folder from readers of ``parent``.
    """
    folder = _create_folder(spark, parent, prefix)
    try:
        yield folder
    finally:
        file_system, path = hadoop_path(spark, folder)
        file_system.delete(path, True)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the application or the enclosing ``scratch_scope`` exits."""
    scope_folder = _scope.get()
    folder = _create_folder(spark, scope_folder or shared_folder(spark), "stagelake")
    if not scope_folder:
        _delete_on_exit(spark, folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. Required for long-running streams."""
    with temporary_folder(spark, shared_folder(spark), "stagelake") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(
    df: DataFrame, spark: SparkSession | None = None, codec: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back using ``spark``, which defaults to its own session.

    Downstream plans avoid recomputation and repeated side effects, and get accurate size statistics.
    """
    spark = spark or df.sparkSession
    folder = create_scratch_folder(spark)
    df.write.mode("append").parquet(folder, compression=codec)
    return spark.read.schema(df.schema).parquet(escape_glob(folder))


def checkpoint(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but preserve partitioning and the row order within each partition."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
