"""Read CSV files with all columns as strings.

``scan_csv`` wraps Spark's reader, for files that share a header. Spark matches columns across files by
position, so files with different headers need ``CsvFiles``, which parses each file using its own
header. It has two implementations: ``StoredCsv`` for a directory and ``PackedCsv`` for a table that holds
the files' text. The CSV dialect is described in ``stagelake.functions.csv_text``.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    replace,
    sort_array,
    struct,
    when,
)

from stagelake.functions import csv_text
from stagelake.functions.names import dataset_name
from stagelake.functions.quoting import column
from stagelake.sources.catalog import Database
from stagelake.sources.locations import escape_glob

# Escapes that preserve line breaks in files with one record per line. The escape character must come first.
LINE_BREAK_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D"}


def _replace_in_string_columns(
    df: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    string_cols = {
        name: column(name) for name, data_type in df.dtypes if data_type == "string"
    }
    for old, new in replacements:
        string_cols = {
            name: replace(col, lit(old), lit(new)) for name, col in string_cols.items()
        }
    return df.withColumns(string_cols)


def escape_line_breaks(df: DataFrame) -> DataFrame:
    """Escape line breaks in string columns so the CSV output is splittable across tasks."""
    return _replace_in_string_columns(df, LINE_BREAK_ESCAPES.items())


def scan_csv(
    spark: SparkSession,
    location: str,
    escaped_breaks: bool = False,
    **options: str | bool,
) -> DataFrame:
    """Read a CSV file, or a directory of files that share a header, with all columns as strings.

    A mismatched header fails the read instead of being matched by position. ``escaped_breaks`` reverses
    ``escape_line_breaks``. ``options`` are passed to Spark's reader: ``multiLine=True`` supports unescaped
    line breaks in values, but prevents Spark from splitting large files.
    """
    reader_options = {"header": True, "escape": '"', "enforceSchema": False, **options}
    df = spark.read.options(**reader_options).csv(escape_glob(location))
    if not escaped_breaks:
        return df
    return _replace_in_string_columns(
        df, ((escaped, char) for char, escaped in reversed(LINE_BREAK_ESCAPES.items()))
    )


def describe_headers(files_df: DataFrame) -> DataFrame:
    """Replace each file's ``header_line`` with the metadata columns of ``CsvFiles.headers``."""
    has_header = expr(csv_text.is_filled("header_line"))
    return (
        files_df.withColumn("dataset", dataset_name("file_name"))
        .withColumn("header", when(has_header, expr(csv_text.fields("header_line"))))
        .withColumn("names", expr(csv_text.normalized_names("header")))
        .withColumn("problem", expr(csv_text.header_error("names")))
        .drop("header_line")
    )


class CsvFiles(ABC):
    """A collection of CSV files whose headers may differ in order, case and content.

    ``headers`` has one row per file: ``file_id``, ``file_name``, ``dataset``, the ``header`` fields,
    their normalized ``names``, and a ``problem`` if the file's columns cannot be resolved by name.
    """

    headers: DataFrame

    @abstractmethod
    def records(self, *file_cols: Column | str) -> DataFrame:
        """Return one row per line of each valid file: ``file_cols``, ``is_header`` and ``fields``.

        ``file_cols`` are expressions over ``headers``, evaluated once per file.
        """

    @abstractmethod
    def records_sql(self, database: Database, name: str) -> str:
        """Register the files as ``name`` and return SQL selecting each data row's dataset, names and fields."""

    @abstractmethod
    def by_dataset(self, datasets: Sequence[str]) -> list[CsvFiles]:
        """Split the files by dataset so that reading one dataset does not scan the others."""

    def refused(self) -> DataFrame:
        """Return the rejected files, which produce no rows, with their ``problem``."""
        return self.headers.select("file_id", "file_name", "problem").dropna(
            subset="problem"
        )

    def columns(self, first: Sequence[str] = ()) -> list[str]:
        """Return ``first``, then the remaining column names from valid headers, ordered by lowest position."""
        valid_names = when(F.col("problem").isNull(), F.col("names"))
        names_df = self.headers.select(posexplode(valid_names).alias("place", "name"))
        min_positions_df = (
            names_df.groupBy("name")
            .agg(F.min("place").alias("place"))
            .select("place", "name")
        )
        return [
            *first,
            *(
                name
                for _, name in sorted(min_positions_df.collect())
                if name not in first
            ),
        ]

    def datasets(self) -> DataFrame:
        """Return ``columns``, ``file_count`` and ``row_count`` for each ``dataset`` with a valid file."""
        header_names = when(
            F.col("is_header"), expr(csv_text.normalized_names("fields"))
        )
        # Data rows group under the null name. Each file has exactly one name at position 0, so those count files.
        column_stats_df = (
            self.records("dataset")
            .select("dataset", posexplode_outer(header_names).alias("place", "name"))
            .groupBy("dataset", "name")
            .agg(
                F.min("place").alias("place"),
                count_if(F.col("place") == 0).alias("files"),
                count("*").alias("lines"),
            )
        )
        is_header_name = F.col("name").isNotNull()
        return column_stats_df.groupBy("dataset").agg(
            sort_array(collect_list(when(is_header_name, struct("place", "name"))))[
                "name"
            ].alias("columns"),
            F.sum("files").alias("file_count"),
            F.sum(when(is_header_name, 0).otherwise(F.col("lines"))).alias("row_count"),
        )

    def table(self, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
        """Return the data rows: the file's ``keep`` columns, then ``columns`` as strings, matched by name."""
        column_indices = expr(
            f"array({', '.join(csv_text.column_index('names', name) for name in columns)})"
        )
        value_exprs = (
            csv_text.value("fields", f"slots[{index}]") for index in range(len(columns))
        )
        records_df = self.records(*keep, column_indices.alias("slots")).filter(
            "NOT is_header"
        )
        return records_df.selectExpr(*keep, *value_exprs).toDF(*keep, *columns)
