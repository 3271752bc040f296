"""Schemas and loaders for the query input tables, each stored as ``<tables>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagelake import sales
from stagelake.sources.locations import escape_glob
from stagelake.sources.packed_csv import PackedCsv
from stagelake.sources.web import Web

SCHEMAS = {
    "raw_sales": sales.TEXT_SCHEMA,
    "sales_updates": f"update_id long, sent_at timestamp_ntz, received_at timestamp_ntz, {sales.TEXT_SCHEMA}",
    "source_urls": "source_id long, url string, listed_at timestamp_ntz",
    "remote_files": "url string, http_status int, body binary",
    "raw_files": "file_id long, file_name string, landed_at timestamp_ntz, content string",
    "parquet_files": "file_id long, dataset string, body binary",
    "stage_objects": "object_path string, size_bytes long, modified_at timestamp_ntz",
    "catalog_partitions": "partition_id long, dataset string, country string, folder string",
    "catalog_columns": "column_id long, dataset string, column_name string, data_type string",
    "country_names": "spelling string, country string, region string",
}

# Output type for monetary totals in query results.
MONEY_TOTAL_TYPE = "decimal(20,2)"


def input_table_path(tables: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or a directory of Parquet files."""
    return f"{tables}/{name}.parquet"


def load(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(input_table_path(tables, name))
    )


def load_cleaned_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Load and clean ``raw_sales``, returning the rows for silver and gold without writing them."""
    return sales.clean_sales(load(spark, tables, "raw_sales"))


def raw_files(spark: SparkSession, tables: str) -> PackedCsv:
    """Load the CSV files embedded in the ``raw_files`` table."""
    return PackedCsv(
        load(spark, tables, "raw_files"), input_table_path(tables, "raw_files")
    )


def load_recorded_web(spark: SparkSession, tables: str) -> Web:
    """Return a ``Web`` that replays the HTTP responses recorded in ``remote_files``."""
    return Web(responses=load(spark, tables, "remote_files"))


def cast_columns(df: DataFrame, **types: str) -> DataFrame:
    """Cast result columns to their output types; the jobs use wider types internally."""
    return df.withColumns(
        {name: df[name].cast(data_type) for name, data_type in types.items()}
    )
