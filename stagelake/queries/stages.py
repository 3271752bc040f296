"""Queries that build silver and gold, one stage at a time or as an end-to-end workflow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from stagelake import sales
from stagelake.operators.ranking import ascending
from stagelake.plans import gold, silver, workflow
from stagelake.plans.crawl import partition_folders
from stagelake.plans.lake import Lake
from stagelake.plans.reports import line_profit_sort_order
from stagelake.queries.inputs import (
    MONEY_TOTAL_TYPE,
    load_cleaned_sales,
    load,
    raw_files,
    load_recorded_web,
)
from stagelake.sources.csv_files import escape_line_breaks
from stagelake.sources.results import write_csv
from stagelake.sources.scratch import materialize
from stagelake.sources.tables import empty_table, write_parquet

EXPORT_NAME = "sales.csv"

# Line breaks in exported values are escaped so that large exports are splittable and can be read in parallel.
_EXPORT_OPTIONS = {"escaped_breaks": True, "lineSep": "\n"}

_SUMMARY_SCHEMA = (
    "dataset string, file_count bigint, column_count int, raw_rows bigint, silver_rows bigint, "
    f"units_sold bigint, total_profit {MONEY_TOTAL_TYPE}"
)


def _export_raw_csv(df: DataFrame, lake: Lake) -> None:
    write_csv(
        escape_line_breaks(df.select(*sales.COLUMNS)).toDF(*sales.HEADER),
        f"{lake.raw}/{EXPORT_NAME}",
    )


def build_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Export ``raw_sales`` to the raw stage as CSV, run the clean job on it, and return the silver table."""
    lake = Lake.scratch(spark)
    _export_raw_csv(load(spark, tables, "raw_sales"), lake)
    return silver.build_silver(
        spark, EXPORT_NAME, lake.raw, lake.silver, **_EXPORT_OPTIONS
    )


def build_gold(spark: SparkSession, tables: str) -> DataFrame:
    """Write silver, rewrite it to gold partitioned by country, and return the gold table."""
    lake = Lake.scratch(spark)
    write_parquet(
        load_cleaned_sales(spark, tables),
        silver.dataset_folder(lake.silver, EXPORT_NAME),
    )
    return gold.build_gold(spark, EXPORT_NAME, lake.silver, lake.gold)


def run_workflow(spark: SparkSession, tables: str) -> DataFrame:
    """Process the source URLs through raw, silver and gold, and return the gold table from the catalog."""
    lake = Lake.scratch(spark)
    sources = load(spark, tables, "source_urls")
    run = workflow.run_workflow(
        sources, lake.root, lake.database.name, web=load_recorded_web(spark, tables)
    )
    return spark.table(run.tables["gold"]).select(*sales.COLUMNS)


def full_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Publish ``raw_sales``, run a full refresh from ``sales_updates``, and compare row counts per country."""
    lake = Lake.scratch(spark)

    def export_and_refresh(source_table: str) -> dict[str, str]:
        _export_raw_csv(load(spark, tables, source_table), lake)
        return workflow.full_refresh(lake, EXPORT_NAME, **_EXPORT_OPTIONS)

    def count_by_country(table: str, count_col: str) -> DataFrame:
        return spark.table(table).groupBy("country").agg(count("*").alias(count_col))

    counts_before = materialize(
        count_by_country(export_and_refresh("raw_sales")["gold"], "rows_before")
    )
    refreshed_tables = export_and_refresh("sales_updates")
    partitions = partition_folders(
        spark, silver.dataset_folder(lake.gold, EXPORT_NAME), "country"
    )
    return (
        counts_before.unionByName(
            count_by_country(refreshed_tables["silver"], "silver_rows"),
            allowMissingColumns=True,
        )
        .unionByName(
            count_by_country(refreshed_tables["gold"], "gold_rows"),
            allowMissingColumns=True,
        )
        .unionByName(partitions, allowMissingColumns=True)
        .fillna(0)
        .groupBy("country")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("rows_before", "silver_rows", "gold_rows")
            ),
            (count("folder") > 0).alias("has_folder"),
        )
    )


def _summarize_dataset(cleaned: silver.CleanedDataset) -> DataFrame:
    columns = cleaned.table.columns
    return cleaned.table.agg(
        lit(cleaned.dataset).alias("dataset"),
        lit(cleaned.file_count).alias("file_count"),
        lit(len(columns)).alias("column_count"),
        lit(cleaned.raw_rows).alias("raw_rows"),
        count("*").alias("silver_rows"),
        *(
            F.sum(name).alias(name)
            for name in ("units_sold", "total_profit")
            if name in columns
        ),
    )


def clean_datasets(spark: SparkSession, tables: str) -> DataFrame:
    """Clean each dataset in ``raw_files`` into its own silver table and return a summary per table."""
    lake = Lake.scratch(spark)
    summaries = empty_table(spark, _SUMMARY_SCHEMA)
    for cleaned in silver.clean_datasets(
        raw_files(spark, tables), lake.silver, lake.reports
    ):
        summaries = summaries.unionByName(
            _summarize_dataset(cleaned), allowMissingColumns=True
        )
    return summaries


def quarantine_bad_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Write only valid rows to silver and return the quarantined rows, each listing its invalid columns."""
    lake = Lake.scratch(spark)
    _, quarantine_df = silver.quarantine_bad_rows(
        load(spark, tables, "raw_sales"),
        silver=lake.folder("silver", sales.DATASET),
        quarantine=lake.folder("quarantine", sales.DATASET),
    )
    return quarantine_df


def repartition_by_period(spark: SparkSession, tables: str) -> DataFrame:
    """Publish gold partitioned by order year and month, and return a summary per partition."""
    target_path = Lake.scratch(spark).folder("gold", "sales_by_period")
    gold_df = gold.repartition_by_period(load_cleaned_sales(spark, tables), target_path)
    return gold_df.groupBy("order_year", "order_month").agg(
        count("*").alias("row_count"),
        count_distinct("country").alias("country_count"),
        F.sum("total_profit").alias("total_profit"),
    )


def sorted_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export all cleaned rows with row numbers, sorted by region and then by profit descending."""
    sort_order = ascending("region") + line_profit_sort_order()
    target_path = f"{Lake.scratch(spark).results}/sorted_sales"
    return gold.export_sorted(
        load_cleaned_sales(spark, tables), target_path, sort_order
    )
