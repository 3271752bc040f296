"""Read and write partitioned and unpartitioned Parquet tables, and create small metadata DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from typing import Literal

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    nullif,
    raise_error,
    split,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stagelake.functions.paths import (
    is_valid_partition_value,
    parent_folder,
    partition_value,
)
from stagelake.functions.quoting import column, sql_name
from stagelake.sources.files import list_files
from stagelake.sources.locations import (
    exists,
    list_subfolders,
    escape_glob,
    qualify_path,
)
from stagelake.sources.parquet_files import merge_columns, read_footers
from stagelake.sources.scratch import materialize, scratch_scope


def scan_parquet(
    spark: SparkSession, location: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table.

    For a partitioned table, pass the schema it was written with. Otherwise Spark moves the partition
    columns to the end, infers a country ``008`` as the integer 8 and cannot read an empty table.
    """
    if schema is None:
        return spark.read.parquet(escape_glob(location))
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.read.schema(schema)
        .parquet(escape_glob(location))
        .select(*map(sql_name, schema.names))
    )


def _widened_schema(spark: SparkSession, location: str) -> StructType:
    footers = read_footers(list_files(spark, location)).withColumn(
        "dataset", lit(location)
    )
    columns = sorted(
        merge_columns(footers).select("place", "column_name", "data_type").collect()
    )
    if conflicts := [name for _, name, data_type in columns if data_type == "conflict"]:
        raise ValueError(
            f"the files of {location} disagree on the type of {', '.join(conflicts)}"
        )
    return StructType.fromDDL(
        ", ".join(f"{sql_name(name)} {data_type}" for _, name, data_type in columns)
    )


def read_merged_schema(spark: SparkSession, location: str) -> StructType:
    """Return the schema merged from all of a table's Parquet footers, or an empty schema if it has no files.

    A column that is int in some files and bigint in others is widened to bigint.
    """
    if not exists(spark, location):
        return StructType()
    try:
        return spark.read.parquet(
            escape_glob(location), mergeSchema=True, recursiveFileLookup=True
        ).schema
    except (Py4JJavaError, PySparkException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        ):
            return StructType()
        if "CANNOT_MERGE_SCHEMAS" in str(error):
            return _widened_schema(spark, location)
        raise


def partition_columns(spark: SparkSession, location: str) -> list[str]:
    """Infer a table's partition columns from its ``key=value`` folders, outermost first."""
    columns = []
    while folder := next(
        (name for name in list_subfolders(spark, location) if "=" in name), None
    ):
        columns.append(folder.partition("=")[0])
        location = f"{location}/{folder}"
    return columns


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame whose size is known to the query planner."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimizer detect it is empty and prune downstream work."""
    return spark.createDataFrame([], schema).limit(0)


def scan_parquet_or_empty(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    return (
        scan_parquet(spark, location, schema)
        if exists(spark, location)
        else empty_table(spark, schema)
    )


def write_parquet(
    rows: DataFrame, location: str, num_files: int | None = None
) -> DataFrame:
    """Overwrite ``location`` with ``rows`` and return the written table.

    ``num_files`` sets the number of output files. It adds a shuffle, so that upstream stages
    stay parallel even when writing a single file.
    """
    output_df = rows.repartition(num_files) if num_files else rows
    output_df.write.mode("overwrite").parquet(location)
    return scan_parquet(rows.sparkSession, location, rows.schema)


@contextmanager
def _materialize_if_needed(rows: DataFrame, is_needed: bool) -> Iterator[DataFrame]:
    """Yield ``rows``, temporarily materialized if needed so that a query failure cannot destroy an existing table."""
    with scratch_scope(rows.sparkSession) if is_needed else nullcontext():
        yield materialize(rows) if is_needed else rows


def replace_parquet(
    rows: DataFrame, location: str, num_files: int | None = None
) -> DataFrame:
    """Like ``write_parquet``, but materialize ``rows`` before overwriting an existing table."""
    with _materialize_if_needed(rows, exists(rows.sparkSession, location)) as output_df:
        return write_parquet(output_df, location, num_files)


def _validated_partition_column(name: str) -> Column:
    """Return a partition column expression that raises on, and reports, any value invalid in a folder name."""
    error_message = concat(
        lit(f"no folder can be named after this {name}: "), column(name)
    )
    return when(is_valid_partition_value(name, name), column(name)).otherwise(
        raise_error(error_message)
    )


def _overwrites_all_partitions(
    rows: DataFrame, location: str, by: Sequence[str]
) -> bool:
    """Return whether all existing data at ``location`` is in partitions that ``rows`` would overwrite."""
    spark = rows.sparkSession
    if not by or any(
        not name.startswith(f"{by[0]}=") for name in list_subfolders(spark, location)
    ):
        return False
    relative_path = substr(
        parent_folder("path"), lit(len(qualify_path(spark, location)) + 2)
    )
    folders = (
        list_files(spark, location)
        .select(split(relative_path, "/").alias("levels"))
        .distinct()
    )

    def parse_segment(segment: Column) -> Column:
        return array(
            substring_index(segment, "=", 1),
            partition_value(substring_index(segment, "=", -1)),
        )

    new_spec = array(
        *(array(lit(name), nullif(column(name).cast("string"), lit(""))) for name in by)
    )
    return (
        folders.select(transform("levels", parse_segment))
        .subtract(rows.select(new_spec).distinct())
        .isEmpty()
    )


def write_partitioned(
    rows: DataFrame,
    location: str,
    by: Sequence[str],
    replace: Literal["table", "partitions", "nothing"] = "table",
) -> None:
    """Write a Parquet table partitioned into ``key=value`` folders on the ``by`` columns.

    ``replace`` selects a full overwrite, a dynamic partition overwrite or an append. Rows are rebalanced,
    so a small partition gets a single file and a large one is split across tasks according to its size.

    Empty strings in a ``by`` column are stored as null, and a value that is invalid in a folder name fails the
    write. Neither that nor a failure to compute the rows corrupts an existing table: Spark swaps in partitions
    only once they are fully written, and if partitions must be dropped, the rows are materialized first.
    """
    validated_df = rows.withColumns(
        {name: _validated_partition_column(name) for name in by}
    )
    truncates_table = replace == "table" and exists(rows.sparkSession, location)
    if truncates_table and _overwrites_all_partitions(validated_df, location, by):
        replace, truncates_table = "partitions", False
    with _materialize_if_needed(validated_df, truncates_table) as output_df:
        (
            (output_df.hint("rebalance", *map(column, by)) if by else output_df)
            .write.partitionBy(*by)
            .option(
                "partitionOverwriteMode",
                "dynamic" if replace == "partitions" else "static",
            )
            .mode("append" if replace == "nothing" else "overwrite")
            .parquet(location)
        )


def write_empty_partitions(
    spark: SparkSession,
    location: str,
    schema: StructType,
    by: str,
    partition_filter: Column,
) -> None:
    """Truncate the partitions matching ``partition_filter``, which a dynamic overwrite cannot do."""
    table = spark.read.schema(schema).parquet(escape_glob(location))
    empty_df = empty_table(spark, table.drop(by).schema)
    statement = f"INSERT OVERWRITE {{table}} PARTITION ({sql_name(by)} = :value) TABLE {{no_rows}}"
    for (value,) in (
        table.where(partition_filter).select(column(by)).distinct().collect()
    ):
        spark.sql(statement, {"value": value}, table=table, no_rows=empty_df)
