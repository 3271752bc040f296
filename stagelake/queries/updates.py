"""Apply ``sales_updates`` to the tables built from the full export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stagelake import sales
from stagelake.operators.changes import apply_updates
from stagelake.operators.cleaning import enforce_types
from stagelake.plans import history, incremental
from stagelake.plans.gold import BY_COUNTRY
from stagelake.plans.lake import Lake
from stagelake.queries.inputs import load_cleaned_sales, load
from stagelake.sources.scratch import materialize
from stagelake.sources.tables import write_partitioned

FIRST_LOAD_AT = "TIMESTAMP_NTZ '2025-02-15 00:00:00'"


def append_new_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Write the silver table, then append updates in two incremental batches split at ``FIRST_LOAD_AT``."""
    silver_path = Lake.scratch(spark).folder("silver", sales.DATASET)
    updates_df = load(spark, tables, "sales_updates")
    is_first_batch = col("received_at") < expr(FIRST_LOAD_AT)
    incremental.append_new_rows(
        load_cleaned_sales(spark, tables), silver_path, batch_number=0
    )
    incremental.append_new_rows(
        sales.clean_sales(updates_df.filter(is_first_batch)),
        silver_path,
        batch_number=1,
    )
    return incremental.append_new_rows(
        sales.clean_sales(updates_df.filter(~is_first_batch)),
        silver_path,
        batch_number=2,
    )


def upsert_gold(spark: SparkSession, tables: str) -> DataFrame:
    """Write the gold table, then upsert the updates, rewriting only the affected country partitions."""
    lake = Lake.scratch(spark)
    gold_path = lake.folder("gold", sales.DATASET)
    write_partitioned(load_cleaned_sales(spark, tables), gold_path, BY_COUNTRY)
    merged_df = incremental.upsert_gold(
        load(spark, tables, "sales_updates"), gold_path, f"{lake.reports}/rejected"
    )
    return merged_df.drop("sent_at")


def snapshot_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Compare gold snapshots before and after the updates to show where rows and profit were restated."""
    before_df = materialize(load_cleaned_sales(spark, tables))
    updates_df = enforce_types(load(spark, tables, "sales_updates"), sales.TYPE_RULES)
    after_df = apply_updates(
        before_df, updates_df, sales.LINE_KEY, sales.VERSION_COLUMNS
    )
    return incremental.snapshot_diff(before_df, after_df)


def order_line_history(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return every version of each order line with its validity period (SCD Type 2)."""
    lake = Lake.scratch(spark)
    gold_df = materialize(load_cleaned_sales(spark, tables))
    target_path = lake.folder("gold", "sales_history")
    rejected_path = f"{lake.reports}/rejected"
    return history.order_line_history(
        gold_df, load(spark, tables, "sales_updates"), target_path, rejected_path
    )
