"""Extract job that ingests CSV files from a list of URLs into the raw stage.

The raw location contains ``archives/`` (unmodified downloads), ``csv/`` (extracted CSV files), ``current/``
(the manifest of the dataset's current files) and ``ledger/run=<n>/`` (each run's outcomes per URL). A run is
recorded in the ledger only after its files are fully written, so URLs marked as landed need no recheck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, lit, max_by

from stagelake.functions.names import url_file_name
from stagelake.sources.archives import unzip_archives
from stagelake.sources.locations import exists, list_subfolders
from stagelake.sources.results import log_findings
from stagelake.sources.stored_csv import StoredCsv
from stagelake.sources.tables import scan_parquet, scan_parquet_or_empty, write_parquet
from stagelake.sources.web import LIVE_WEB, Web, fetch_files

_OUTCOME_TYPES = {
    "url": "string",
    "archive_name": "string",
    "status": "string",
    "file_name": "string",
    "size_bytes": "bigint",
    "sha256": "string",
    "path": "string",
    "error": "string",
}
_OUTCOME_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _OUTCOME_TYPES.items()
)


def _read_ledger(spark: SparkSession, raw: str) -> DataFrame:
    return scan_parquet_or_empty(spark, f"{raw}/ledger", f"{_OUTCOME_SCHEMA}, run int")


def _next_ledger_path(spark: SparkSession, raw: str) -> str:
    subfolders = list_subfolders(spark, f"{raw}/ledger")
    run_ids = [
        int(name.removeprefix("run=")) for name in subfolders if name.startswith("run=")
    ]
    return f"{raw}/ledger/run={max(run_ids, default=0) + 1}"


def _ingest_urls(urls: DataFrame, raw: str, web: Web) -> DataFrame:
    downloads = fetch_files(urls, f"{raw}/archives", web)
    extracted = unzip_archives(
        downloads.filter("status = 'ok'"), f"{raw}/csv", nested=False
    )
    failed_downloads = downloads.filter("status != 'ok'").withColumn(
        "status", lit("fetch_failed")
    )
    outcomes = (
        extracted.unionByName(failed_downloads, allowMissingColumns=True)
        .withColumn("archive_name", url_file_name("url"))
        .select(*_OUTCOME_TYPES)
    )
    run_path = _next_ledger_path(urls.sparkSession, raw)
    saved_outcomes = write_parquet(outcomes.hint("rebalance"), run_path)
    log_findings(failed_urls(saved_outcomes), f"failed URLs are listed in {run_path}")
    renamed = saved_outcomes.filter(
        "status = 'landed' AND NOT endswith(path, '/' || file_name)"
    )
    log_findings(
        renamed.select("file_name", "path"),
        f"storage refused some file names; their paths are in {run_path}",
    )
    return saved_outcomes


def is_outage(outcomes: DataFrame) -> bool:
    """Return True if there is at least one URL and all of them failed."""
    return outcomes.agg(every(col("status") != "landed")).first()[0] is True


def _update_current_manifest(outcomes: DataFrame, raw: str) -> DataFrame:
    """Overwrite the manifest with the landed files. An existing manifest is preserved during an outage."""
    manifest_path = f"{raw}/current"
    if not (exists(outcomes.sparkSession, manifest_path) and is_outage(outcomes)):
        write_parquet(outcomes.filter("status = 'landed'"), manifest_path)
    return outcomes


def ingest_raw(urls: DataFrame, raw: str, web: Web = LIVE_WEB) -> DataFrame:
    """Download each distinct ``url``, keep the archive and extract its top-level ``.csv`` members into ``raw``.

    Returns the outcomes: one ``landed`` row per file, and one row per failed URL with an ``error`` and
    the status ``fetch_failed``, ``bad_archive``, ``no_csv`` or ``name_clash``. A failed URL does not
    block the others, and a rerun overwrites the same files.
    """
    return _update_current_manifest(_ingest_urls(urls, raw, web), raw)


def ingest_new_sources(urls: DataFrame, raw: str, web: Web = LIVE_WEB) -> DataFrame:
    """Ingest incrementally: like ``ingest_raw``, but skip URLs that have already landed in ``raw``.

    The returned outcomes cover all input URLs, including the skipped ones.
    """
    requested = urls.select("url").distinct()
    ledger = _read_ledger(urls.sparkSession, raw)
    latest_runs = (
        ledger.groupBy("url").agg(F.max("run").alias("run")).join(requested, "url")
    )
    landed = (
        ledger.filter("status = 'landed'")
        .join(latest_runs, ["url", "run"], "left_semi")
        .drop("run")
    )
    return _update_current_manifest(
        _ingest_urls(requested.join(landed, "url", "left_anti"), raw, web).unionByName(
            landed
        ),
        raw,
    )


def failed_urls(outcomes: DataFrame) -> DataFrame:
    """Return the URLs that failed to ingest, with their status and error."""
    return outcomes.filter("status != 'landed'").select("url", "status", "error")


def open_landed_files(outcomes: DataFrame, raw: str) -> StoredCsv:
    """Open the landed files listed in ``outcomes``, ignoring files left in ``raw`` by other runs."""
    landed = outcomes.filter("status = 'landed'")
    files = landed.select(col("path").alias("file_id"), "path", "file_name", "url")
    return StoredCsv.read(outcomes.sparkSession, f"{raw}/csv", files)


def read_current_outcomes(spark: SparkSession, raw: str) -> DataFrame | None:
    """Read the current files' outcomes from the stored manifest, or return None if no extract job has run."""
    return (
        scan_parquet(spark, f"{raw}/current", _OUTCOME_SCHEMA)
        if exists(spark, f"{raw}/current")
        else None
    )


def source_history(spark: SparkSession, raw: str) -> DataFrame:
    """Summarize the ledger per URL: ``first_run``, ``attempts``, and the latest ``status`` and ``file_count``."""
    attempts = (
        _read_ledger(spark, raw)
        .groupBy("url", "run", "status")
        .agg(count("file_name").alias("files"))
    )
    return attempts.groupBy("url").agg(
        F.min("run").alias("first_run"),
        count("*").cast("int").alias("attempts"),
        max_by("status", "run").alias("status"),
        max_by("files", "run").alias("file_count"),
    )
