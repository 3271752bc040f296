"""Silver layer cleaning jobs that convert raw text to typed, deduplicated Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import bool_or, col

from stagelake import sales
from stagelake.functions.names import dataset_folder_name
from stagelake.functions.quoting import column
from stagelake.operators.cleaning import (
    TypeRules,
    bad_columns,
    clean,
    enforce_types,
    normalize_names,
)
from stagelake.operators.partitioning import run_concurrently
from stagelake.plans.extract import read_current_outcomes, open_landed_files
from stagelake.sources.csv_files import CsvFiles, scan_csv
from stagelake.sources.files import list_files
from stagelake.sources.locations import (
    child_path,
    exists,
    list_subfolders,
    escape_glob,
    require_disjoint_paths,
)
from stagelake.sources.results import log_findings, report_findings
from stagelake.sources.tables import replace_parquet


def get_dataset_name(raw_file_name: str) -> str:
    """Return a raw file's dataset name: the file name up to the first dot."""
    return raw_file_name.partition(".")[0]


def dataset_folder(stage_path: str, raw_file_name: str) -> str:
    """Return the path of a raw file's dataset under ``stage_path``."""
    return child_path(stage_path, get_dataset_name(raw_file_name))


def _read_raw_by_name(
    spark: SparkSession, raw_file_name: str, source: str, csv_options: dict
) -> DataFrame:
    """Read all files named ``raw_file_name`` at any depth in a raw stage.

    Checks the extract job's manifests first, as they cover files that Spark treats as hidden and files whose
    names storage rejected. The manifest-based reader supports only one CSV dialect and takes no options.
    """
    paths = (
        []
        if csv_options
        else [source, *(f"{source}/{name}" for name in list_subfolders(spark, source))]
    )
    if manifests := [
        manifest for path in paths if (manifest := read_current_outcomes(spark, path))
    ]:
        files = open_landed_files(
            reduce(DataFrame.union, manifests).filter(
                col("file_name") == raw_file_name
            ),
            source,
        )
        if column_names := files.columns():
            log_findings(
                files.refused(), f"some files named {raw_file_name} cannot be read"
            )
            return replace(files, visible_only=True).table(column_names)
    pattern = escape_glob(raw_file_name)
    if list_files(spark, source, pattern).isEmpty():
        raise FileNotFoundError(f"{source} holds no file named {raw_file_name}")
    return scan_csv(
        spark,
        source,
        **{"recursiveFileLookup": True, "pathGlobFilter": pattern, **csv_options},
    )


def build_silver(
    spark: SparkSession,
    raw_file_name: str,
    source: str,
    target: str,
    rules: TypeRules = sales.TYPE_RULES,
    num_files: int | None = None,
    **csv_options: str | bool,
) -> DataFrame:
    """Clean a raw file from ``source`` and overwrite its dataset folder in ``target``.

    ``<source>/<raw_file_name>`` may be a file or a folder of part files with the same header. If it does not exist,
    ``source`` is searched recursively for that name, since the extract job lands files in subfolders.

    ``num_files=1`` produces a single output file; by default the write keeps the parallelism of the cleaning step.
    Returns the written table.
    """
    input_path = child_path(source, raw_file_name)
    output_path = dataset_folder(target, raw_file_name)
    is_top_level = exists(spark, input_path)
    require_disjoint_paths(spark, input_path if is_top_level else source, output_path)
    if is_top_level:
        raw_df = scan_csv(spark, input_path, **csv_options)
    else:
        raw_df = _read_raw_by_name(spark, raw_file_name, source, csv_options)
    return replace_parquet(clean(raw_df, rules), output_path, num_files)


def quarantine_bad_rows(
    raw_df: DataFrame,
    silver: str,
    quarantine: str,
    rules: TypeRules = sales.TYPE_RULES,
    required: Sequence[str] = ("country", "order_id"),
) -> tuple[DataFrame, DataFrame]:
    """Clean only the rows that cast without data loss and have values in all ``required`` columns.

    Invalid rows are written to ``quarantine`` with their raw values and ``bad_columns``. Both tables are
    overwritten and returned as ``(silver, quarantine)``.
    """
    require_disjoint_paths(raw_df.sparkSession, silver, quarantine)
    normalized_df = normalize_names(raw_df)
    flagged_df = normalized_df.withColumn(
        "bad_columns", bad_columns(normalized_df.columns, rules, required)
    )
    quarantined_df = replace_parquet(flagged_df.filter("bad_columns != ''"), quarantine)
    # Filtering before the groupBy would cast each value twice: once for validation and once for the output.
    valid_df = (
        enforce_types(flagged_df, rules)
        .groupBy(*map(column, normalized_df.columns))
        .agg(bool_or(col("bad_columns").isNull()).alias("_is_sound"))
        .filter("_is_sound")
        .drop("_is_sound")
    )
    return replace_parquet(valid_df, silver), quarantined_df


@dataclass(frozen=True)
class CleanedDataset:
    """A dataset's silver table, with the file and row counts of its raw input."""

    dataset: str
    file_count: int
    raw_rows: int
    location: str
    table: DataFrame


def clean_datasets(
    files: CsvFiles, silver: str, reports_path: str, rules: TypeRules = sales.TYPE_RULES
) -> list[CleanedDataset]:
    """Clean each dataset and overwrite its silver table, using the union of its files' columns.

    Files with a missing header or conflicting column names are skipped and reported.
    """
    spark = files.headers.sparkSession
    report_findings(files.refused(), reports_path, "refused_files")
    datasets = (
        files.datasets()
        .withColumn("folder", dataset_folder_name("dataset"))
        .orderBy("dataset")
        .collect()
    )

    def clean_dataset(summary: Row, dataset_files: CsvFiles) -> CleanedDataset:
        output_path = child_path(silver, summary.folder)
        silver_df = replace_parquet(
            clean(dataset_files.table(summary.columns), rules), output_path
        )
        return CleanedDataset(
            summary.dataset,
            summary.file_count,
            summary.row_count,
            output_path,
            silver_df,
        )

    files_by_dataset = files.by_dataset([summary.dataset for summary in datasets])
    return run_concurrently(
        spark,
        (partial(clean_dataset, *args) for args in zip(datasets, files_by_dataset)),
    )
