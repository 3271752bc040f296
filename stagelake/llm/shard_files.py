"""Write each DataFrame partition as files in a custom format, safely under task retries."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stagelake.llm.texts import BatchTransform
from stagelake.sources.file_io import FileRow, publish_file, stage_file
from stagelake.sources.files import map_files
from stagelake.sources.locations import hadoop_path, qualify_path
from stagelake.sources.scratch import materialize, temporary_folder

_BATCH_ROWS = 256

FileWriter = Callable[[Iterator[dict], dict], Iterable[bytes]]
"""Consumes one file's worth of rows, yields the file's bytes and records summary fields in the dict."""


def require_empty_folder(spark: SparkSession, location: str) -> str:
    """Return the qualified output path. Raise if the folder is not empty, to avoid mixing files from two writes."""
    file_system, path = hadoop_path(spark, location)
    if file_system.exists(path) and file_system.listStatusIterator(path).hasNext():
        raise FileExistsError(f"{location} is not empty")
    return qualify_path(spark, location)


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def write_shards(
    df: DataFrame,
    folder: str,
    suffix: str,
    writer: FileWriter,
    summary_schema: str,
    prepare: BatchTransform = iter,
) -> DataFrame:
    """Write ``df`` as files whose names sort in row order; return each file's ``file_name`` and summary.

    Each task attempt stages its own files. Only files from attempts that Spark accepted are moved into
    ``folder``, so executor loss leaves no partial or duplicate files. ``prepare`` transforms the batches
    before they reach the writer.
    """
    schema = StructType.fromDDL(
        f"file_name string, staged string, size_bytes bigint, {summary_schema}"
    )
    arrow_schema = to_arrow_schema(schema)

    def stage_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _iter_records(prepare(batches))
        for shard_index, first_record in enumerate(records):
            metadata = {
                "file_name": f"{TaskContext.get().partitionId():08d}-{shard_index:06d}{suffix}"
            }
            staged = stage_file(
                writer(chain([first_record], records), metadata), staging_dir
            )
            yield pa.RecordBatch.from_pylist([staged | metadata], arrow_schema)

    def publish_shard(file: FileRow) -> Iterator[FileRow]:
        path = f"{folder}/{file['file_name']}"
        publish_file(file["staged"], path)
        yield {"path": path}

    with temporary_folder(df.sparkSession, folder) as staging_dir:
        staged_files = materialize(df.mapInArrow(stage_partition, schema))
        return materialize(
            map_files(staged_files, publish_shard, "path string").drop("staged")
        )
