"""Queries for schema discovery, partition discovery and catalog tables."""

from __future__ import annotations

from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string

from stagelake import sales
from stagelake.functions.names import dataset_name
from stagelake.functions.paths import parent_folder
from stagelake.functions.quoting import column
from stagelake.operators.joins import join_null_safe
from stagelake.operators.partitioning import run_concurrently
from stagelake.plans import crawl, inventory
from stagelake.plans.extract import ingest_raw
from stagelake.plans.gold import BY_COUNTRY, publish_gold
from stagelake.plans.lake import Lake
from stagelake.queries.inputs import (
    load_cleaned_sales,
    load,
    raw_files,
    load_recorded_web,
)
from stagelake.sources import catalog
from stagelake.sources.files import store_files
from stagelake.sources.tables import create_small_df, write_partitioned

_COUNTS_SCHEMA = "row_count bigint, filled_count bigint"
_COLUMN_STATS_SCHEMA = f"column_name string, data_type string, {_COUNTS_SCHEMA}"
_LAKE_COLUMNS_SCHEMA = f"stage string, dataset string, column_name string, data_type string, is_partition boolean, {_COUNTS_SCHEMA}"

TWO_COUNTRY_SALES_SQL = """
    SELECT country, item_type, count(*) AS line_count, sum(units_sold) AS units_sold,
           sum(total_revenue) AS total_revenue, sum(total_profit) AS total_profit
    FROM IDENTIFIER(:table)
    WHERE country IN (:first_country, :second_country) AND order_date BETWEEN :first_day AND :last_day
    GROUP BY country, item_type
"""


def _store_gold(
    spark: SparkSession, tables: str
) -> tuple[Lake, str, crawl.TableLayout]:
    lake = Lake.scratch(spark)
    sales_df = load_cleaned_sales(spark, tables)
    gold_path = lake.folder("gold", sales.DATASET)
    write_partitioned(sales_df, gold_path, BY_COUNTRY)
    return lake, gold_path, crawl.TableLayout(sales_df.schema, BY_COUNTRY)


def crawl_raw(spark: SparkSession, tables: str) -> DataFrame:
    """Infer each raw dataset's schema from a full scan and register the dataset as a table."""
    return crawl.crawl_raw(raw_files(spark, tables), Lake.scratch(spark).database)


def _store_silver(spark: SparkSession, tables: str, lake: Lake) -> DataFrame:
    file_name = format_string("part-%d.parquet", "file_id")
    return store_files(
        load(spark, tables, "parquet_files"), lake.silver, "dataset", file_name
    )


def crawl_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the schemas of each dataset in ``parquet_files`` and register datasets with no schema conflicts."""
    lake = Lake.scratch(spark)
    files = _store_silver(spark, tables, lake).withColumns(
        {"file_id": col("path"), "folder": parent_folder("path")}
    )
    return crawl.crawl_silver(files, lake.database, lake.reports)


def _collect_column_stats(spark: SparkSession, table: str) -> list[tuple]:
    """Return (name, data type, row count, non-null count) for each column of a catalog table."""
    df = spark.table(table)
    row_count, *non_null_counts = df.agg(
        F.count("*"), *(F.count(column(name)) for name in df.columns)
    ).first()
    return [
        (name, data_type, row_count, count)
        for (name, data_type), count in zip(df.dtypes, non_null_counts)
    ]


def crawl_lake(spark: SparkSession, tables: str) -> DataFrame:
    """Write all three stages, crawl them from the lake root, and describe every dataset's columns."""
    lake, _, _ = _store_gold(spark, tables)
    _store_silver(spark, tables, lake)
    raw_files = load(spark, tables, "raw_files").selectExpr(
        "file_id", "file_name", "CAST(content AS binary) AS body"
    )
    store_files(
        raw_files,
        lake.raw,
        dataset_name("file_name"),
        format_string("part-%d.csv", "file_id"),
    )

    def describe_dataset(crawled: crawl.CrawledDataset) -> list[tuple]:
        columns = (
            _collect_column_stats(spark, crawled.table)
            if crawled.table
            else crawled.types.items()
        )
        return [
            (
                crawled.stage,
                crawled.dataset,
                name,
                data_type,
                name in crawled.partition_by,
                *counts,
            )
            for name, data_type, *counts in columns
        ]

    column_stats = run_concurrently(
        spark,
        (partial(describe_dataset, crawled) for crawled in crawl.crawl_lake(lake)),
    )
    return create_small_df(
        spark, chain.from_iterable(column_stats), _LAKE_COLUMNS_SCHEMA
    )


def extract_and_crawl(spark: SparkSession, tables: str) -> DataFrame:
    """Run only the extract job, register its output as a typed raw table, and return column statistics."""
    lake = Lake.scratch(spark)
    raw_path = lake.folder("raw", sales.DATASET)
    ingest_raw(
        load(spark, tables, "source_urls"), raw_path, load_recorded_web(spark, tables)
    )
    table, columns = crawl.crawl_raw_folder(
        lake, sales.DATASET, catalog.table_name(sales.DATASET, "raw")
    )
    stats_df = create_small_df(
        spark,
        _collect_column_stats(spark, table) if table else [],
        _COLUMN_STATS_SCHEMA,
    )
    joined_df = stats_df.join(
        columns.select("column_name", "file_count"), "column_name"
    )
    return joined_df.select(
        "column_name", "data_type", "file_count", "row_count", "filled_count"
    )


def crawl_gold(spark: SparkSession, tables: str) -> DataFrame:
    """Register gold by crawling its files and directories, and return row count and profit per catalog partition."""
    lake, gold_path, layout = _store_gold(spark, tables)
    table = crawl.crawl_table(
        lake.database, "sales_gold", gold_path, "gold", when_empty=layout
    )
    totals = (
        spark.table(table)
        .groupBy("country")
        .agg(
            F.count("*").alias("row_count"), F.sum("total_profit").alias("total_profit")
        )
    )
    partitions = catalog.list_partitions(spark, table, BY_COUNTRY).drop("folder")
    return join_null_safe(partitions, totals, BY_COUNTRY, "left").fillna(0, "row_count")


def discover_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Infer the gold schema from Parquet footers and partition directory names, without a catalog."""
    _, gold_path, layout = _store_gold(spark, tables)
    return (crawl.discover_layout(spark, gold_path) or layout).describe(spark)


def register_table(spark: SparkSession, tables: str) -> DataFrame:
    """Register gold with the declared sales schema and return column metadata with non-null counts."""
    lake, _, _ = _store_gold(spark, tables)
    table = lake.register("gold", sales.DATASET, sales.SCHEMA, BY_COUNTRY)
    counts = spark.table(table).agg(
        *(F.count(name).alias(name) for name in sales.COLUMNS)
    )
    columns = catalog.describe_columns(spark, table)
    non_null_counts = counts.unpivot([], None, "column_name", "filled_count")
    return columns.join(non_null_counts, "column_name").select(
        *columns.columns, "filled_count"
    )


def query_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Query the gold table for two countries' 2023 sales, using parameterized SQL and partition pruning."""
    parameters = {
        "table": publish_gold(load_cleaned_sales(spark, tables), Lake.scratch(spark)),
        "first_country": "Valdravia",
        "second_country": "Isle d'Orvane",
        "first_day": date(2023, 1, 1),
        "last_day": date(2023, 12, 31),
    }
    return catalog.query_tables(spark, TWO_COUNTRY_SALES_SQL, parameters)


def refresh_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Recrawl the raw datasets, save their schemas, and list the changes against ``catalog_columns``."""
    lake = Lake.scratch(spark)
    registered = load(spark, tables, "catalog_columns")
    target_path = f"{lake.root}/catalog_columns"
    return crawl.refresh_schema(
        raw_files(spark, tables), registered, lake.database, target_path
    )


def discover_partitions(spark: SparkSession, tables: str) -> DataFrame:
    """Discover gold partitions from a storage listing and save the partition list with the new ones added."""
    objects = load(spark, tables, "stage_objects")
    registered = load(spark, tables, "catalog_partitions")
    target_path = f"{Lake.scratch(spark).root}/catalog_partitions"
    return inventory.discover_partitions(objects, registered, target_path)


def missing_partitions(spark: SparkSession, tables: str) -> DataFrame:
    """Report registered partitions whose files are missing, without dropping them from the catalog."""
    objects = load(spark, tables, "stage_objects")
    registered = load(spark, tables, "catalog_partitions")
    return inventory.missing_partitions(
        objects, registered, Lake.scratch(spark).reports
    )


def stage_storage_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report storage size, small files and leftover files per stage and dataset to guide compaction and cleanup."""
    return inventory.stage_storage_report(load(spark, tables, "stage_objects"))


def stale_stages(spark: SparkSession, tables: str) -> DataFrame:
    """Report per dataset whether silver or gold is stale relative to its upstream stage and must be rebuilt."""
    return inventory.stale_stages(load(spark, tables, "stage_objects"))


def partition_scan_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Report per gold dataset how much partition pruning by country saves compared with a full scan."""
    return inventory.partition_scan_sizes(load(spark, tables, "stage_objects"))
