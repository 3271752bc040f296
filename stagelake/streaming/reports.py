"""Streaming reports, written as Parquet and overwritten after every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, when
from pyspark.sql.streaming import StreamingQuery

from stagelake import sales
from stagelake.operators.cleaning import bad_columns
from stagelake.plans.incremental import get_keyed_updates
from stagelake.plans.reports import region_totals, top_countries_by_region
from stagelake.sources.tables import write_parquet
from stagelake.streaming.distinct import deduplicate_stream
from stagelake.streaming.runtime import StreamSettings, get_or_init_state_buckets, start
from stagelake.streaming.versions import build_version_changelog


def _start_report_stream(
    aggregated_df: DataFrame, report_path: str, settings: StreamSettings
) -> StreamingQuery:
    return start(
        aggregated_df,
        lambda batch_df, _: write_parquet(batch_df, report_path),
        settings,
        "complete",
    )


def stream_profit_by_region(
    raw_df: DataFrame, report_path: str, settings: StreamSettings
) -> StreamingQuery:
    """Start a streaming report of line count and profit per region, ignoring duplicates however late they arrive."""
    deduped_df = deduplicate_stream(
        sales.cast_sales(raw_df), keep=["region", "total_profit"]
    )
    return _start_report_stream(region_totals(deduped_df), report_path, settings)


def stream_top_countries(
    updates: DataFrame, report_path: str, settings: StreamSettings, n: int = 3
) -> StreamingQuery:
    """Start a streaming report of the top ``n`` countries per region, using the latest version of each order line.

    Each new version is added to its country's totals and the superseded version is retracted from its own.
    A batch therefore emits only deltas, and the report is built from one row per region and country.
    """
    num_buckets = get_or_init_state_buckets(updates.sparkSession, settings)
    changelog = build_version_changelog(
        get_keyed_updates(updates), ["region", "country", "total_profit"], num_buckets
    )
    sign = col("sign")
    profit = col("total_profit")
    totals = changelog.groupBy("region", "country").agg(
        F.sum(sign).alias("lines"),
        F.sum(when(profit.isNotNull(), sign)).alias("profits"),
        F.sum(when(sign > 0, profit).otherwise(-profit)).alias("total_profit"),
    )

    def save_report(country_totals: DataFrame, _: int) -> None:
        current_df = country_totals.filter("lines > 0").withColumn(
            "total_profit", when(col("profits") > 0, profit)
        )
        write_parquet(top_countries_by_region(current_df, n), report_path)

    return start(totals, save_report, settings, "complete")


def stream_delivery_monitor(
    updates: DataFrame,
    report_path: str,
    settings: StreamSettings,
    late_after_seconds: int = 3600,
) -> StreamingQuery:
    """Start a streaming report of line count, late arrivals, maximum lag and unparseable lines per send date."""
    lag_seconds = floor(
        (col("received_at") - col("sent_at"))
        .cast("interval second")
        .cast("decimal(24,6)")
    )
    daily_metrics = updates.groupBy(col("sent_at").cast("date").alias("sent_day")).agg(
        count("*").alias("line_count"),
        count_if(lag_seconds > late_after_seconds).alias("late_lines"),
        F.max(lag_seconds.cast("bigint")).alias("max_lag_seconds"),
        count_if(bad_columns(sales.COLUMNS, sales.TYPE_RULES) != "").alias(
            "unreadable_lines"
        ),
    )
    return _start_report_stream(daily_metrics, report_path, settings)
