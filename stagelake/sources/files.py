"""Create, process and write file tables.

A file table has one row per file. The content is either in storage, referenced by a ``path`` column, or
inline in a binary ``body`` column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, substring_index
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stagelake.functions.names import dataset_folder_name, storable_name
from stagelake.operators.partitioning import repartition_by_keys
from stagelake.sources.file_io import FileRow, publish_file, stage_file
from stagelake.sources.locations import escape_glob, qualify_path
from stagelake.sources.scratch import materialize, temporary_folder


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively list the data files in ``folder`` whose names match a glob pattern, as a file table.

    Columns: ``file_id`` and ``path`` (both the file path), ``file_name``, ``size_bytes`` and ``landed_at``.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return reader.load(escape_glob(folder)).select(
        col("path").alias("file_id"),
        "path",
        substring_index("path", "/", -1).alias("file_name"),
        col("length").alias("size_bytes"),
        col("modificationTime").alias("landed_at"),
    )


def map_files(
    files_df: DataFrame,
    func: Callable[[FileRow], Iterable[FileRow]],
    schema: str,
    keep: Iterable[str] | None = None,
    rows_per_batch: int = 1000,
) -> DataFrame:
    """Flat-map ``func`` over the files. Output rows have the ``keep`` columns, then the ``schema`` fields.

    ``keep`` defaults to all columns except ``body``. Fields missing from a yielded row are null.
    """
    passthrough_cols = (
        [name for name in files_df.columns if name != "body"]
        if keep is None
        else list(keep)
    )
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = (
                (index, row)
                for index, file in enumerate(batch.to_pylist())
                for row in func(file)
            )
            while chunk := list(islice(results, rows_per_batch)):
                source_indices, rows = zip(*chunk)
                passthrough_batch = batch.select(passthrough_cols).take(
                    pa.array(source_indices)
                )
                result_batch = pa.RecordBatch.from_pylist(rows, arrow_schema)
                yield pa.RecordBatch.from_arrays(
                    passthrough_batch.columns + result_batch.columns,
                    passthrough_cols + arrow_schema.names,
                )

    return files_df.mapInArrow(
        process_batches,
        StructType(
            [files_df.schema[name] for name in passthrough_cols] + result_schema.fields
        ),
    )


def store_files(
    files_df: DataFrame, root: str, dataset: Column | str, file_name: Column | str
) -> DataFrame:
    """Write each ``body`` in a file table to ``<root>/<dataset folder>/<file_name>``.

    Returns the same table with a ``path`` in place of the body.
    """
    root = qualify_path(files_df.sparkSession, root)
    target_path = concat_ws(
        "/", lit(root), dataset_folder_name(dataset), storable_name(file_name)
    )
    with temporary_folder(files_df.sparkSession, root) as staging_dir:

        def write_file(file: FileRow) -> Iterator[FileRow]:
            file_info = stage_file([file["body"] or b""], staging_dir)
            publish_file(file_info["staged"], file["path"])
            yield file_info

        with_paths_df = repartition_by_keys(files_df, "file_id").withColumn(
            "path", target_path
        )
        return materialize(map_files(with_paths_df, write_file, "size_bytes bigint"))
