"""Streaming queries that replay an input table in micro-batches and run until all input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagelake import sales
from stagelake.plans.lake import Lake
from stagelake.queries.inputs import (
    MONEY_TOTAL_TYPE,
    SCHEMAS,
    input_table_path,
    cast_columns,
)
from stagelake.sources.tables import scan_parquet, scan_parquet_or_empty
from stagelake.streaming import reports, stages
from stagelake.streaming.runtime import StreamSettings, replay_as_stream


def _replay_input_table(
    spark: SparkSession, tables: str, name: str
) -> tuple[Lake, DataFrame, StreamSettings]:
    lake = Lake.scratch(spark)
    return lake, *replay_as_stream(
        spark, input_table_path(tables, name), SCHEMAS[name], f"{lake.root}/stream"
    )


def stream_archives_to_gold(spark: SparkSession, tables: str) -> DataFrame:
    """Extract, clean and publish downloads as they arrive, and return the gold table from the catalog."""
    lake, downloads, settings = _replay_input_table(spark, tables, "remote_files")
    for query in stages.stream_archives_to_gold(downloads, lake, settings):
        query.awaitTermination()
    return spark.table(lake.table("gold", sales.DATASET)).select(*sales.COLUMNS)


def stream_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Clean streaming updates and write them to silver, deduplicating across micro-batches."""
    lake, updates, settings = _replay_input_table(spark, tables, "sales_updates")
    silver_path = lake.folder("silver", sales.DATASET)
    stages.stream_silver(updates, silver_path, settings).awaitTermination()
    return scan_parquet_or_empty(spark, silver_path, sales.SCHEMA)


def stream_upsert_gold(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the latest version of each order line into gold, handling out-of-order updates."""
    lake, updates, settings = _replay_input_table(spark, tables, "sales_updates")
    gold_path = lake.folder("gold", sales.DATASET)
    stages.stream_upsert_gold(
        updates, gold_path, f"{lake.reports}/rejected", settings
    ).awaitTermination()
    return scan_parquet_or_empty(
        spark, gold_path, f"{sales.SCHEMA}, update_id bigint, deliveries bigint"
    )


def stream_profit_by_region(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain total profit per region as raw sales arrive in micro-batches."""
    lake, raw_df, settings = _replay_input_table(spark, tables, "raw_sales")
    report_path = f"{lake.results}/profit_by_region"
    reports.stream_profit_by_region(raw_df, report_path, settings).awaitTermination()
    return cast_columns(
        scan_parquet(spark, report_path),
        total_profit=MONEY_TOTAL_TYPE,
        profit_billions="int",
    )


def stream_top_countries(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain the top three countries per region as updates supersede earlier order lines."""
    lake, updates, settings = _replay_input_table(spark, tables, "sales_updates")
    report_path = f"{lake.results}/top_countries"
    reports.stream_top_countries(updates, report_path, settings).awaitTermination()
    return cast_columns(scan_parquet(spark, report_path), profit_millions="int")


def stream_delivery_monitor(spark: SparkSession, tables: str) -> DataFrame:
    """Monitor update volume, late arrivals and cast failures per send date."""
    lake, updates, settings = _replay_input_table(spark, tables, "sales_updates")
    report_path = f"{lake.results}/deliveries"
    reports.stream_delivery_monitor(updates, report_path, settings).awaitTermination()
    return scan_parquet(spark, report_path)
