"""Raw file checks: headers, malformed lines, duplicate files and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_remove,
    array_size,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    octet_length,
    posexplode,
    sort_array,
    struct,
    when,
)

from stagelake.functions.names import fingerprint
from stagelake.operators.components import with_component_id
from stagelake.operators.joins import prepare_lookup_table
from stagelake.operators.ranking import ascending, add_global_row_number
from stagelake.operators.similarity import set_similarity_edges
from stagelake.sources.csv_files import CsvFiles
from stagelake.sources.packed_csv import PackedCsv
from stagelake.sources.scratch import materialize


def normalize_header_names(files: CsvFiles) -> DataFrame:
    """Return each header field's normalized ``column_name``, flagging collisions within a file in ``clashes``."""
    name = col("column_name")
    return files.headers.select(
        "*", posexplode("names").alias("place", "column_name")
    ).select(
        "file_id",
        (col("place") + 1).alias("position"),
        get("header", "place").alias("raw_name"),
        name,
        (array_size("names") - array_size(array_remove("names", name)) > 1).alias(
            "clashes"
        ),
    )


def find_malformed_lines(files: PackedCsv) -> DataFrame:
    """Find lines the reader would pad (``short``), truncate (``long``) or mistake for data (``repeated_header``)."""
    expected_count = array_size("header")
    actual_count = array_size("fields")
    error_type = (
        when(actual_count < expected_count, "short")
        .when(actual_count > expected_count, "long")
        .when(~col("is_header") & (col("fields") == col("header")), "repeated_header")
    )
    classified_lines = files.lines(
        "file_id", "header", of_files=col("header").isNotNull()
    ).select(
        "file_id",
        "line_number",
        error_type.alias("fault"),
        expected_count.alias("expected_fields"),
        actual_count.alias("found_fields"),
        col("line").alias("line_text"),
    )
    return classified_lines.dropna(subset="fault")


def duplicate_files(files: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file's ``content``, with the original file ID and the copy count.

    Only SHA-256 fingerprints are shuffled, never file contents. Empty files are not treated as duplicates.
    """
    fingerprints = materialize(
        files.filter(col("content") != "").select(
            "file_id",
            "landed_at",
            fingerprint("content").alias("fingerprint"),
            octet_length("content").cast("bigint").alias("size_bytes"),
        )
    )
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min(struct("landed_at", "file_id"))["file_id"].alias("original_file_id"),
        count("*").alias("copies"),
    )
    return (
        fingerprints.join(
            prepare_lookup_table(groups.filter("copies > 1")), "fingerprint"
        )
        .filter("file_id != original_file_id")
        .select("file_id", "original_file_id", "copies", "size_bytes")
    )


def _column_sets_per_file(files: CsvFiles, *extra_cols: str) -> DataFrame:
    """Return the set of column names for each file with a header, materialized so the files are read only once."""
    column_set = sort_array(array_distinct("names")).alias("layout")
    return materialize(files.headers.select("file_id", *extra_cols, column_set)).dropna(
        subset="layout"
    )


def schema_drift_history(files: CsvFiles) -> DataFrame:
    """Return the columns each file ``added`` or ``dropped`` relative to the previous file in its dataset.

    A self-join on a global row number finds each file's predecessor. Unlike a window partitioned by
    dataset, this distributes a dataset with many files across the cluster.
    """
    file_schemas = _column_sets_per_file(files, "dataset", "landed_at")
    ordered = add_global_row_number(
        file_schemas, ascending("dataset", "landed_at", "file_id")
    )
    previous = ordered.select(
        "dataset",
        (col("position") + 1).alias("position"),
        col("file_id").alias("previous_file_id"),
        col("layout").alias("previous_layout"),
    )
    changed_cols = concat(
        array_except("layout", "previous_layout"),
        array_except("previous_layout", "layout"),
    )
    change_type = when(array_contains("layout", col("column_name")), "added").otherwise(
        "dropped"
    )
    return (
        ordered.join(previous, ["dataset", "position"])
        .withColumn("column_name", explode(changed_cols))
        .select(
            "dataset",
            "file_id",
            "previous_file_id",
            "column_name",
            change_type.alias("change"),
        )
    )


def group_compatible_files(
    files: CsvFiles, min_similarity_percent: int = 70
) -> DataFrame:
    """Group files that could form one table, using the connected components of similar headers.

    Two headers are similar if the Jaccard similarity of their column names is at least
    ``min_similarity_percent``. Only distinct column sets are compared, regardless of how many files share them.
    """
    file_schemas = _column_sets_per_file(files)
    distinct_schemas = materialize(
        file_schemas.groupBy("layout").agg(
            F.min("file_id").alias("first_file"), count("*").alias("files")
        )
    )
    edges = set_similarity_edges(
        distinct_schemas.select("first_file", "layout"), min_similarity_percent
    )
    clustered = with_component_id(distinct_schemas, "first_file", edges)

    is_first_column = col("place") == 0
    group_stats = (
        clustered.select("*", posexplode("layout").alias("place", "name"))
        .groupBy("component")
        .agg(
            F.min("first_file").alias("group_id"),
            F.sum(when(is_first_column, col("files"))).alias("file_count"),
            count_if(is_first_column).alias("layout_count"),
            count_distinct("name").cast("int").alias("column_count"),
        )
    )
    schema_groups = (
        clustered.select("layout", "component")
        .join(group_stats, "component")
        .drop("component")
    )
    return file_schemas.join(prepare_lookup_table(schema_groups), "layout").drop(
        "layout"
    )
