"""Queries that read and validate CSV and Parquet files across datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import StructType

from stagelake import sales
from stagelake.plans import compaction, deliveries
from stagelake.plans.lake import Lake
from stagelake.queries.inputs import load, raw_files
from stagelake.sources.formats import detect_formats
from stagelake.sources.results import report_findings

# Newer silver files widen units_sold to bigint and add a sales_channel column.
EVOLVED_TYPES = {**sales.TYPES, "units_sold": "bigint", "sales_channel": "string"}


def _evolved_schema() -> StructType:
    return StructType.fromDDL(", ".join(map(" ".join, EVOLVED_TYPES.items())))


def scan_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Read all raw files into one table of strings using each file's own header, and report rejected files."""
    files = raw_files(spark, tables)
    report_findings(files.refused(), Lake.scratch(spark).reports, "refused_files")
    return files.table(sales.COLUMNS, keep=["file_id"])


def normalize_names(spark: SparkSession, tables: str) -> DataFrame:
    """Return each file's normalized column names and flag name collisions."""
    return deliveries.normalize_header_names(raw_files(spark, tables))


def malformed_csv_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Find malformed CSV lines that the clean job would silently pad, truncate or misread as data."""
    return deliveries.find_malformed_lines(raw_files(spark, tables))


def duplicate_files(spark: SparkSession, tables: str) -> DataFrame:
    """Find the raw files that were delivered more than once."""
    return deliveries.duplicate_files(load(spark, tables, "raw_files"))


def schema_drift_history(spark: SparkSession, tables: str) -> DataFrame:
    """Report the deliveries in which each column was added to or dropped from a dataset."""
    return deliveries.schema_drift_history(raw_files(spark, tables))


def group_compatible_files(spark: SparkSession, tables: str) -> DataFrame:
    """Group raw files into tables by header similarity."""
    return deliveries.group_compatible_files(raw_files(spark, tables))


def detect_file_formats(spark: SparkSession, tables: str) -> DataFrame:
    """Classify all downloaded, raw and silver files by content: format, compression, encoding, dialect."""

    def load_file_contents(source: str, id_col: str, body: Column) -> DataFrame:
        file_id = col(id_col).cast("string").alias("file_id")
        return load(spark, tables, source).select(
            lit(source).alias("source"), file_id, body.alias("body")
        )

    return detect_formats(
        load_file_contents("remote_files", "url", col("body"))
        .union(
            load_file_contents("raw_files", "file_id", col("content").cast("binary"))
        )
        .union(load_file_contents("parquet_files", "file_id", col("body")))
    )


def combine_schemas(spark: SparkSession, tables: str) -> DataFrame:
    """Read the silver files as one table, handling schema evolution (added, reordered or widened columns)."""
    files = load(spark, tables, "parquet_files")
    return compaction.combine_schemas(
        files, _evolved_schema(), Lake.scratch(spark).reports
    )


def compact_files(spark: SparkSession, tables: str) -> DataFrame:
    """Compact each dataset's small files into one file per two million rows, and summarize the output."""
    lake = Lake.scratch(spark)
    files = load(spark, tables, "parquet_files")
    compacted_df, stats_before = compaction.compact_files(
        files, _evolved_schema(), lake.silver, lake.reports
    )
    stats_after = compacted_df.groupBy("dataset").agg(
        count_distinct("file").alias("files_after"),
        count("*").alias("row_count"),
        F.sum("units_sold").alias("units_sold"),
        F.sum("total_profit").alias("total_profit"),
    )
    return stats_before.join(stats_after, "dataset")
