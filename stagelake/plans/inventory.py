"""Lake maintenance jobs that use the storage listing without reading file contents.

``objects`` has ``object_path`` (``<stage>/<dataset>/...``), ``size_bytes`` and ``modified_at``.
``registered`` lists the catalog's gold partitions: ``partition_id``, ``dataset``, ``country``, ``folder``.
The listing is aggregated to one row per folder before any join, to avoid skew from folders with many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    split,
    substr,
    when,
)

from stagelake.functions.conversion import matches
from stagelake.functions.paths import (
    is_data_file,
    parent_folder,
    partition_value,
    path_segment,
    strip_trailing_slash,
)
from stagelake.operators.aggregates import sum_or_zero
from stagelake.operators.joins import prepare_lookup_table
from stagelake.operators.ranking import append_with_ids
from stagelake.sources.results import report_findings
from stagelake.sources.scratch import materialize
from stagelake.sources.tables import write_parquet

SMALL_FILE_BYTES = 10_000_000

_STAGES = ("raw", "silver", "gold")
_PARTITION_PREFIX = "country="


def _is_data_object() -> Column:
    return is_data_file("object_path", "size_bytes")


def _gold_partition_stats(objects: DataFrame) -> DataFrame:
    """Return the count, size and last modified time of the data files directly in each gold country partition."""
    in_country_partition = matches(
        "object_path", f"gold/[^/]*+/{_PARTITION_PREFIX}[^/]*+/[^/]*+"
    )
    escaped_country = substr(path_segment("folder", 2), lit(len(_PARTITION_PREFIX) + 1))
    return (
        objects.filter(_is_data_object() & in_country_partition)
        .groupBy(parent_folder("object_path").alias("folder"))
        .agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("modified_at").alias("last_modified"),
        )
        .select(
            "folder",
            path_segment("folder", 1).alias("dataset"),
            partition_value(escaped_country).alias("country"),
            "file_count",
            "total_bytes",
            "last_modified",
        )
    )


def discover_partitions(
    objects: DataFrame, registered: DataFrame, target: str
) -> DataFrame:
    """Return the gold country partitions that contain data, flagging unregistered ones with ``is_new``.

    Writes ``registered`` plus the new partitions to ``target``, which may be the path it was read from.
    """
    known_folders = registered.select(
        strip_trailing_slash("folder").alias("folder"), lit(False).alias("is_new")
    )
    partitions = materialize(
        _gold_partition_stats(objects)
        .join(known_folders.distinct(), "folder", "left")
        .fillna(True, "is_new")
    )
    new_partitions = partitions.filter("is_new").select("dataset", "country", "folder")
    write_parquet(
        append_with_ids(materialize(registered), new_partitions, "partition_id"), target
    )
    return partitions


def missing_partitions(
    objects: DataFrame, registered: DataFrame, reports_path: str
) -> DataFrame:
    """Report registered partitions that have no data files. Nothing is deleted.

    ``leftover_objects`` counts the objects remaining in the folder, and ``dataset_gone`` is true if the
    dataset has no data files anywhere in gold.
    """
    folder_stats = objects.groupBy(
        parent_folder("object_path").alias("stored_folder")
    ).agg(count("*").alias("objects"), bool_or(_is_data_object()).alias("has_data"))
    gold_files = objects.filter(
        _is_data_object() & col("object_path").startswith("gold/")
    )
    datasets = gold_files.select(
        path_segment("object_path", 1).alias("dataset"), lit(True).alias("present")
    )
    missing_df = (
        registered.withColumn("stored_folder", strip_trailing_slash("folder"))
        .join(prepare_lookup_table(folder_stats), "stored_folder", "left")
        .filter("has_data IS NOT TRUE")
        .join(prepare_lookup_table(datasets.distinct()), "dataset", "left")
        .select(
            *registered.columns,
            coalesce("objects", lit(0)).alias("leftover_objects"),
            col("present").isNull().alias("dataset_gone"),
        )
    )
    return report_findings(missing_df, reports_path, "missing_partitions")


def stage_storage_report(
    objects: DataFrame, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Summarize data files, small files, other objects and job completion markers per stage and dataset."""
    segments = col("segments")
    is_data = col("is_data")
    size = col("size_bytes")
    return (
        objects.select(
            split("object_path", "/").alias("segments"),
            _is_data_object().alias("is_data"),
            size,
        )
        .filter(array_size(segments) >= 3)
        .groupBy(segments[0].alias("stage"), segments[1].alias("dataset"))
        .agg(
            count_if(is_data).alias("data_files"),
            sum_or_zero(when(is_data, size)).alias("data_bytes"),
            count_if(is_data & (size < small_file_bytes)).alias("small_files"),
            count_if(~is_data).alias("other_objects"),
            sum_or_zero(when(~is_data, size)).alias("other_bytes"),
            bool_or((array_size(segments) == 3) & (segments[2] == "_SUCCESS")).alias(
                "has_success"
            ),
            bool_or(array_contains(segments, "_temporary")).alias("has_leftovers"),
        )
    )


def stale_stages(objects: DataFrame) -> DataFrame:
    """Return each dataset's latest data file timestamp per stage, and the stage to ``rerun_from``, if any.

    A stage is stale if its upstream stage has data and its own data is either older or missing.
    """
    stage = path_segment("object_path", 0)
    is_in_dataset = stage.isin(*_STAGES) & path_segment("object_path", 2).isNotNull()
    last_modified_cols = [
        F.max(when(stage == name, col("modified_at"))).alias(f"{name}_at")
        for name in _STAGES
    ]

    def is_stale(name: str, upstream: str) -> Column:
        modified_at = col(f"{name}_at")
        upstream_modified_at = col(f"{upstream}_at")
        return upstream_modified_at.isNotNull() & (
            modified_at.isNull() | (modified_at < upstream_modified_at)
        )

    rerun_from = when(is_stale("silver", "raw"), "silver").when(
        is_stale("gold", "silver"), "gold"
    )
    return (
        objects.filter(_is_data_object() & is_in_dataset)
        .groupBy(path_segment("object_path", 1).alias("dataset"))
        .agg(*last_modified_cols)
        .withColumn("rerun_from", rerun_from)
    )


def partition_scan_sizes(
    objects: DataFrame, min_scan_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Compare the bytes read by a full scan and a single-country query for each gold dataset.

    Services that bill by bytes scanned charge at least ``min_scan_bytes`` per query. ``saved_share`` is the share
    of billed bytes that partition pruning saves for an average country; near 0, partitioning is not worthwhile.
    """

    def billed_bytes(size_col: str) -> Column:
        return greatest(size_col, lit(min_scan_bytes))

    sizes = (
        _gold_partition_stats(objects)
        .groupBy("dataset")
        .agg(
            count("*").alias("partition_count"),
            F.sum("total_bytes").alias("table_bytes"),
            F.max("total_bytes").alias("largest_partition_bytes"),
            F.sum(billed_bytes("total_bytes")).alias("counted_bytes"),
        )
    )
    avg_billed_bytes = col("counted_bytes") / col("partition_count")
    return sizes.withColumn(
        "saved_share", 1 - avg_billed_bytes / billed_bytes("table_bytes")
    ).drop("counted_bytes")
