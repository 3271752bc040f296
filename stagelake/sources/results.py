"""Save query results and reports on data that a job rejected or skipped."""

from __future__ import annotations

import logging
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stagelake.sources.locations import child_path, escape_glob
from stagelake.sources.tables import write_parquet

log = logging.getLogger(__name__)

# Standard CSV, with quotes escaped by doubling. Disable the whitespace trimming Spark's writer does by default.
_LOSSLESS_CSV = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_LOGGED_EXAMPLES = 3


def write_csv(df: DataFrame, location: str) -> None:
    """Overwrite ``location`` with CSV files that include a header and preserve values exactly."""
    # In single-column output, an unquoted null would produce a blank line, which readers skip.
    df.write.mode("overwrite").options(**_LOSSLESS_CSV).csv(
        location, quoteAll=len(df.columns) == 1
    )


def read_csv(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_csv``. Empty strings are read as null."""
    reader = spark.read.schema(schema).options(**_LOSSLESS_CSV)
    return reader.csv(escape_glob(location), multiLine=True, mode="FAILFAST")


def save_result(
    df: DataFrame,
    results_folder: str,
    name: str,
    file_format: Literal["csv", "parquet"] = "csv",
) -> DataFrame:
    """Write ``df`` to ``<results_folder>/<name>``, overwriting only that result, and return the saved copy.

    Sort order is preserved across up to 100,000 files when they are read in file name order; beyond that, use
    ``stagelake.plans.gold.export_sorted``.
    """
    location = child_path(results_folder, name)
    if file_format == "parquet":
        return write_parquet(df, location)
    if file_format != "csv":
        raise ValueError(f"file_format must be 'csv' or 'parquet', not {file_format!r}")
    write_csv(df, location)
    return read_csv(df.sparkSession, location, df.schema)


def log_findings(findings: DataFrame, message: str) -> None:
    """Log a warning with a few sample rows if a saved table of findings is not empty."""
    examples = findings.take(_LOGGED_EXAMPLES)
    if examples:
        log.warning("%s, for example: %s", message, [tuple(row) for row in examples])


def report_findings(findings: DataFrame, reports_folder: str, name: str) -> DataFrame:
    """Write all findings to ``<reports_folder>/<name>``, warn if there are any, and return the saved copy."""
    saved_df = save_result(findings, reports_folder, name, "parquet")
    log_findings(
        saved_df,
        f"{name.replace('_', ' ')} are listed in {child_path(reports_folder, name)}",
    )
    return saved_df
