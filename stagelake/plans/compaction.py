"""Compaction of small Parquet files.

``combine_schemas`` and ``compact_files`` handle schema drift and take a file table with ``file_id`` and
``dataset``. ``compact_partitions`` compacts a partitioned table fragmented by frequent appends.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    inline,
    input_file_name,
    lit,
    map_from_arrays,
    pmod,
    substring_index,
    try_element_at,
)
from pyspark.sql.types import StructType

from stagelake.functions.paths import parent_folder, partition_value
from stagelake.operators.joins import broadcast_if_small, join_null_safe
from stagelake.plans.inventory import SMALL_FILE_BYTES
from stagelake.sources.files import list_files
from stagelake.sources.locations import exists, qualify_path
from stagelake.sources.parquet_files import decode_files
from stagelake.sources.results import report_findings
from stagelake.sources.rewrites import RewritableTable
from stagelake.sources.scratch import materialize
from stagelake.sources.tables import (
    scan_parquet_or_empty,
    create_small_df,
    write_empty_partitions,
)

ROWS_PER_FILE = 2_000_000


def _find_type_conflicts(footers: DataFrame, schema: StructType) -> DataFrame:
    type_names = [field.dataType.simpleString() for field in schema]
    expected_types = map_from_arrays(lit(schema.names), lit(type_names))
    return (
        footers.select("dataset", inline("columns"))
        .withColumn("wanted_type", try_element_at(expected_types, "column_name"))
        .filter(
            "data_type != wanted_type AND NOT (data_type = 'int' AND wanted_type = 'bigint')"
        )
        .distinct()
    )


def _validate_and_read_files(
    files: DataFrame, schema: StructType, report_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Report unreadable files and datasets with type conflicts. Return the remaining rows and file footers."""
    footers, df = decode_files(files, schema, keep=["dataset"])
    report_findings(
        footers.select("dataset", "file_id", "error").dropna(subset="error"),
        report_dir,
        "unreadable_files",
    )
    readable = footers.filter("error IS NULL")
    conflicts = report_findings(
        _find_type_conflicts(readable, schema), report_dir, "conflicting_columns"
    )
    rejected_datasets = broadcast_if_small(conflicts.select("dataset"))
    return df.join(rejected_datasets, "dataset", "left_anti"), readable.join(
        rejected_datasets, "dataset", "left_anti"
    )


def combine_schemas(files: DataFrame, schema: StructType, report_dir: str) -> DataFrame:
    """Read all files into one DataFrame with ``dataset``, ``file_id`` and the columns of ``schema``.

    Columns may be missing, reordered or widened from int to bigint. Any other type mismatch in any file
    rejects its entire dataset. Rejected datasets and unreadable files are reported and excluded.
    """
    return _validate_and_read_files(files, schema, report_dir)[0].drop("row_index")


def _assign_file_ranges(
    footers: DataFrame, rows_per_file: int
) -> tuple[DataFrame, int]:
    """Assign each dataset a range of output file indices. Return the ranges and the total file count."""
    dataset_sizes = footers.groupBy("dataset").agg(count("*"), F.sum("row_count"))
    ranges, total_files = [], 0
    for dataset, files_before, row_count in sorted(dataset_sizes.collect()):
        file_count = math.ceil(row_count / rows_per_file)
        ranges.append((dataset, files_before, total_files, file_count))
        total_files += file_count
    schema = "dataset string, files_before bigint, first_file int, file_count int"
    return create_small_df(footers.sparkSession, ranges, schema), total_files


def _require_sources_outside_target(files: DataFrame, target: str) -> None:
    is_under_target = col("path").startswith(
        qualify_path(files.sparkSession, target) + "/"
    )
    if "path" in files.columns and not files.filter(is_under_target).isEmpty():
        raise ValueError(f"the target {target} holds some of the source files")


def compact_files(
    files: DataFrame,
    schema: StructType,
    target: str,
    report_dir: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> tuple[DataFrame, DataFrame]:
    """Compact each dataset that ``combine_schemas`` accepts into one file per ``rows_per_file`` rows.

    Each dataset overwrites ``<target>/dataset=<name>`` once fully written, even if empty; source files are kept.
    All datasets share one shuffle, which distributes each source file's rows round-robin over its dataset's
    output files. Returns the written rows with their ``file`` path, and each dataset's ``files_before``.
    """
    _require_sources_outside_target(files, target)
    valid_rows, footers = _validate_and_read_files(files, schema, report_dir)
    ranges, total_files = _assign_file_ranges(footers, rows_per_file)

    df = valid_rows.join(broadcast_if_small(ranges.drop("files_before")), "dataset")
    partition_id = col("first_file") + pmod(
        F.hash("file_id") + col("row_index"), col("file_count")
    )
    repartitioned = df.repartitionById(max(total_files, 1), partition_id.cast("int"))
    repartitioned = repartitioned.drop(
        "file_id", "first_file", "file_count", "row_index"
    )
    writer = repartitioned.write.partitionBy("dataset").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(target)
    empty_datasets = [row.dataset for row in ranges.filter("file_count = 0").collect()]
    if empty_datasets and exists(files.sparkSession, target):
        is_empty_dataset = coalesce("dataset", lit("")).isin(empty_datasets)
        write_empty_partitions(
            files.sparkSession,
            target,
            repartitioned.schema,
            "dataset",
            is_empty_dataset,
        )

    compacted = scan_parquet_or_empty(files.sparkSession, target, repartitioned.schema)
    # An empty-string dataset name is written as a null partition value and read back as null.
    compacted = compacted.withColumn("file", input_file_name()).fillna("", "dataset")
    return compacted, ranges.select("dataset", "files_before")


def _partition_file_stats(table: RewritableTable) -> DataFrame:
    value = partition_value(substring_index(parent_folder("path"), "=", -1))
    return (
        list_files(table.spark, table.location)
        .groupBy(value.alias(table.by))
        .agg(count("*").alias("files"), avg("size_bytes").alias("mean_bytes"))
    )


def compact_partitions(
    spark: SparkSession,
    location: str,
    partition_col: str,
    small_file_bytes: int = SMALL_FILE_BYTES,
) -> DataFrame:
    """Compact, in place, each partition with multiple files averaging less than ``small_file_bytes``.

    Other partitions are not read. An interrupted compaction loses no data and is completed by the next run.
    Returns every partition with its ``files_before`` and ``files_after``.
    """
    table = RewritableTable.open(
        spark, location, StructType().add(partition_col, "string"), partition_col
    )
    before = materialize(_partition_file_stats(table))
    fragmented = before.filter(
        (col("files") > 1) & (col("mean_bytes") < small_file_bytes)
    )
    if partitions := [row[partition_col] for row in fragmented.collect()]:
        table.rewrite(partitions, table.read().filter(table.within(partitions)))

    after = _partition_file_stats(table).select(
        partition_col, col("files").alias("files_after")
    )
    file_counts = join_null_safe(
        before.select(partition_col, col("files").alias("files_before")),
        after,
        [partition_col],
        "left",
    )
    return file_counts.fillna(0, "files_after")
