"""Queries that download files and extract archives, using the HTTP responses recorded in ``remote_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from stagelake.functions.names import url_file_name
from stagelake.operators.joins import broadcast_if_small
from stagelake.plans import audits, extract
from stagelake.plans.lake import Lake
from stagelake.queries.inputs import (
    MONEY_TOTAL_TYPE,
    load,
    load_recorded_web,
    cast_columns,
)
from stagelake.sources import archives, web
from stagelake.sources.results import report_findings

FIRST_RUN_AT = "TIMESTAMP_NTZ '2025-02-15 00:00:00'"


def fetch_files(spark: SparkSession, tables: str) -> DataFrame:
    """Download the source files unmodified to the raw stage and return the status of each source entry."""
    sources = load(spark, tables, "source_urls")
    downloads = web.fetch_files(
        sources, f"{Lake.scratch(spark).raw}/archives", load_recorded_web(spark, tables)
    )
    status_df = broadcast_if_small(
        downloads.select("url", "status", "size_bytes", "sha256")
    )
    return sources.join(status_df, "url", "left").select(
        "source_id",
        "url",
        url_file_name("url").alias("file_name"),
        coalesce("status", lit("no_url")).alias("status"),
        "size_bytes",
        "sha256",
    )


def select_members(spark: SparkSession, tables: str) -> DataFrame:
    """List each archive's members, whether they are selected for extraction, and their output file names."""
    downloads = (
        load(spark, tables, "remote_files")
        .filter("http_status = 200")
        .select("url", "body")
    )
    members = archives.list_members(downloads).filter(~col("member").endswith("/"))
    return archives.select_members(members).drop("pack", "error")


def unzip_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Save all downloads, extract their CSV files at any depth to the raw stage, and report rejected archives."""
    lake = Lake.scratch(spark)
    responses = load(spark, tables, "remote_files").filter("http_status = 200")
    downloads = web.fetch_files(
        responses, f"{lake.raw}/archives", web.Web(responses=responses)
    )
    status_df = archives.unzip_archives(downloads, f"{lake.raw}/csv")
    report_findings(extract.failed_urls(status_df), lake.reports, "rejected_archives")
    return status_df.filter("status = 'landed'").select(
        "url", "member", "file_name", "size_bytes", "sha256"
    )


def _ingest(spark: SparkSession, tables: str, raw: str) -> DataFrame:
    return extract.ingest_raw(
        load(spark, tables, "source_urls"), raw, load_recorded_web(spark, tables)
    )


def ingest_raw(spark: SparkSession, tables: str) -> DataFrame:
    """Run the extract job and return one row per ingested file, plus one per source URL that produced no files."""
    return _ingest(spark, tables, Lake.scratch(spark).raw).drop("path", "error")


def ingest_new_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest URLs listed before ``FIRST_RUN_AT``, then only new or failed ones, and return each URL's history."""
    raw_path = Lake.scratch(spark).raw
    sources = load(spark, tables, "source_urls")
    responses = load_recorded_web(spark, tables)
    extract.ingest_new_sources(
        sources.filter(f"listed_at < {FIRST_RUN_AT}"), raw_path, responses
    )
    extract.ingest_new_sources(sources, raw_path, responses)
    return extract.source_history(spark, raw_path)


def source_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Report the rows and profit unique to each source to identify redundant sources."""
    raw_path = Lake.scratch(spark).raw
    files = extract.open_landed_files(_ingest(spark, tables, raw_path), raw_path)
    return cast_columns(audits.source_overlap(files), own_profit=MONEY_TOTAL_TYPE)
