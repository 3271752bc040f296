"""CSV files packed into a table, one file per row. Splitting and parsing run in the JVM."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    expr,
    lit,
    posexplode,
    sequence,
    transform,
    when,
)

from stagelake.functions import csv_text
from stagelake.functions.names import dataset_name
from stagelake.operators.partitioning import repartition_by_keys
from stagelake.sources.catalog import Database
from stagelake.sources.csv_files import CsvFiles, describe_headers
from stagelake.sources.scratch import create_scratch_folder
from stagelake.sources.tables import scan_parquet

LINES_PER_BLOCK = 2000


@dataclass(frozen=True)
class PackedCsv(CsvFiles):
    """A table of CSV files with columns ``file_id``, ``file_name`` and ``content`` (the file's text).

    Registering the table in the catalog requires a ``location``.
    """

    files: DataFrame
    location: str | None = None

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> PackedCsv:
        """Read packed CSV files from a Parquet table."""
        return cls(scan_parquet(spark, location), location)

    @property
    def headers(self) -> DataFrame:
        return self._described().drop("content")

    def _described(self) -> DataFrame:
        return describe_headers(
            self.files.withColumn("header_line", expr(csv_text.header_line("content")))
        )

    def lines(self, *file_columns: Column | str, of_files: Column) -> DataFrame:
        """Like ``records``, but for files matching ``of_files``, and with ``line`` and ``line_number`` columns.

        Files are split into blocks of lines so that a large file can be parsed by multiple tasks.
        """
        files_with_headers = self._described()
        column_names = files_with_headers.select(*file_columns).columns
        files = files_with_headers.select(
            *file_columns,
            col("file_id").alias("_file"),
            expr(csv_text.header_line_number("content")).alias("_header_number"),
            when(of_files, expr(csv_text.lines("content"))).alias("_lines"),
        )
        starts = sequence(lit(1), array_size("_lines"), lit(LINES_PER_BLOCK))
        exploded_blocks = posexplode(
            transform(starts, lambda start: F.slice("_lines", start, LINES_PER_BLOCK))
        )
        blocks = files.select(
            *column_names,
            "_file",
            "_header_number",
            exploded_blocks.alias("_block", "_block_lines"),
        )
        blocks = repartition_by_keys(blocks, "_file", "_block")

        offset_from_header = col("_block").cast("bigint") * LINES_PER_BLOCK + col(
            "_in_block"
        )
        return (
            blocks.select("*", posexplode("_block_lines").alias("_in_block", "line"))
            .filter(csv_text.is_filled("line"))
            .select(
                *column_names,
                (offset_from_header == 0).alias("is_header"),
                expr(csv_text.fields("line")).alias("fields"),
                "line",
                (col("_header_number") + offset_from_header).alias("line_number"),
            )
        )

    def records(self, *file_columns: Column | str) -> DataFrame:
        return self.lines(*file_columns, of_files=col("problem").isNull()).drop(
            "line", "line_number"
        )

    def records_sql(self, database: Database, name: str) -> str:
        if self.location is None:
            raise ValueError(
                "only stored files can be registered; open them with PackedCsv.read"
            )
        files_table = database.register_table(
            f"{name}_files", self.location, self.files.schema, stage="raw"
        )
        names_sql = csv_text.normalized_names(csv_text.fields("header_line"))
        lines_sql = f"if({csv_text.header_error('names')} IS NULL, {csv_text.lines('content')}, NULL)"
        return f"""
            WITH headed AS (SELECT *, {csv_text.header_line("content")} AS header_line FROM {files_table}),
            named AS (
                SELECT substring_index(file_name, '.', 1) AS dataset, {names_sql} AS names, content FROM headed
            )
            SELECT dataset, names, {csv_text.fields("line")} AS fields
            FROM named LATERAL VIEW posexplode({lines_sql}) file_lines AS line_index, line
            WHERE line_index > 0 AND {csv_text.is_filled("line")}
        """

    def by_dataset(self, datasets: Sequence[str]) -> list[CsvFiles]:
        spark = self.files.sparkSession
        position = array_position(
            lit(list(datasets)).cast("array<string>"), dataset_name("file_name")
        )
        indexed_df = self.files.withColumn("dataset_number", position - 1)
        folder = create_scratch_folder(spark)
        indexed_df.write.mode("append").partitionBy("dataset_number").parquet(folder)
        partitioned_df = scan_parquet(spark, folder, indexed_df.schema)
        return [
            PackedCsv(partitioned_df.filter(col("dataset_number") == index))
            for index in range(len(datasets))
        ]
