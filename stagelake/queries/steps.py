"""Queries that demonstrate individual job steps by running each in isolation on a full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, when

from stagelake import sales
from stagelake.functions import conversion, names
from stagelake.functions.paths import is_valid_partition_value
from stagelake.operators import cleaning, ranking
from stagelake.operators.aggregates import sum_by
from stagelake.operators.profiling import count_distinct_strings
from stagelake.operators.ranking import ascending, descending
from stagelake.plans.lake import Lake
from stagelake.queries.inputs import (
    MONEY_TOTAL_TYPE,
    load_cleaned_sales,
    load,
    input_table_path,
    cast_columns,
)
from stagelake.sources import tables as parquet
from stagelake.sources.archives import list_members

_AMOUNT_COLUMNS = [
    name for name, data_type in sales.TYPES.items() if data_type.startswith("decimal")
]


def scan_parquet(spark: SparkSession, tables: str) -> DataFrame:
    """Read the updates by path with an explicit schema, pruning all other columns."""
    schema = (
        "update_id bigint, received_at timestamp_ntz, order_id string, item_type string"
    )
    return parquet.scan_parquet(
        spark, input_table_path(tables, "sales_updates"), schema
    )


def write_parquet(spark: SparkSession, tables: str) -> DataFrame:
    """Write the typed updates as a Parquet table and read it back."""
    updates = cleaning.enforce_types(
        load(spark, tables, "sales_updates"), sales.TYPE_RULES
    )
    return parquet.write_parquet(updates, f"{Lake.scratch(spark).silver}/updates")


def write_partitioned(spark: SparkSession, tables: str) -> DataFrame:
    """Write the cleaned sales partitioned by region and read the table back.

    Regions are free text and may be too long for a directory name, so invalid partition values are hashed.
    """
    target_path = Lake.scratch(spark).folder("gold", "sales_by_region")
    region_folder = when(
        is_valid_partition_value("region_folder", "region"), col("region")
    )
    df = load_cleaned_sales(spark, tables).withColumn(
        "region_folder", region_folder.otherwise(sha2("region", 256))
    )
    parquet.write_partitioned(df, target_path, ["region_folder"])
    return parquet.scan_parquet(spark, target_path, df.schema).drop("region_folder")


def enforce_types(spark: SparkSession, tables: str) -> DataFrame:
    """Cast the raw sales columns to their declared types without deduplicating."""
    return cleaning.enforce_types(load(spark, tables, "raw_sales"), sales.TYPE_RULES)


def drop_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the sales rows after casting."""
    return cleaning.drop_duplicates(enforce_types(spark, tables))


def to_int(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each distinct ``units_sold`` string as an integer."""
    distinct_df = count_distinct_strings(
        load(spark, tables, "raw_sales"), ["units_sold"], "units_text"
    )
    return distinct_df.withColumn("units", conversion.to_int("units_text"))


def to_decimal(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each distinct string in the monetary columns as a decimal."""
    distinct_df = count_distinct_strings(
        load(spark, tables, "raw_sales"), _AMOUNT_COLUMNS, "amount_text"
    )
    return distinct_df.withColumn("amount", conversion.to_decimal("amount_text"))


def parse_date(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each distinct date string using the sales export's date format."""
    distinct_df = count_distinct_strings(
        load(spark, tables, "raw_sales"), ["order_date", "ship_date"], "date_text"
    )
    return distinct_df.withColumn(
        "parsed_date", conversion.parse_date("date_text", sales.DATE_FORMAT)
    )


def scale_to_int(spark: SparkSession, tables: str) -> DataFrame:
    """Return each order's profit in whole thousands, both rounded and truncated."""
    return sum_by(
        load_cleaned_sales(spark, tables), ["order_id"], "total_profit"
    ).select(
        "order_id",
        conversion.scale_to_int("total_profit", 1000).alias("profit_thousands"),
        conversion.scale_to_int("total_profit", 1000, "truncate").alias(
            "profit_thousands_cut"
        ),
    )


def url_file_name(spark: SparkSession, tables: str) -> DataFrame:
    """Derive the download file name for each source URL."""
    sources = load(spark, tables, "source_urls")
    return sources.select(
        "source_id", "url", names.url_file_name("url").alias("file_name")
    )


def safe_file_name(spark: SparkSession, tables: str) -> DataFrame:
    """Sanitize each archive member's name by replacing spaces, as is done during ingestion."""
    members = list_members(
        load(spark, tables, "remote_files").select("url", "body")
    ).dropna(subset="member")
    return members.select(
        "url", "position", "member", names.safe_file_name("member").alias("safe_name")
    )


def dataset_name(spark: SparkSession, tables: str) -> DataFrame:
    """Derive the dataset name from each raw file's name."""
    files = load(spark, tables, "raw_files")
    return files.select(
        "file_id", "file_name", names.dataset_name("file_name").alias("dataset")
    )


def project_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Add the margin per unit to each cleaned sales row."""
    margin = col("unit_price") - col("unit_cost")
    return load_cleaned_sales(spark, tables).select("*", margin.alias("unit_margin"))


def filter_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the order lines with negative profit."""
    return load_cleaned_sales(spark, tables).filter(col("total_profit") < 0)


def _profit_by(spark: SparkSession, tables: str, *keys: str) -> DataFrame:
    return cast_columns(
        sum_by(load_cleaned_sales(spark, tables), keys, "total_profit"),
        total_profit=MONEY_TOTAL_TYPE,
    )


def sum_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Return the exact total profit per region."""
    return _profit_by(spark, tables, "region")


def sum_by_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Return the exact total profit per region and country."""
    return _profit_by(spark, tables, "region", "country")


def sort_descending(spark: SparkSession, tables: str) -> DataFrame:
    """Return all orders sorted by profit descending."""
    return _profit_by(spark, tables, "order_id").orderBy(
        descending("total_profit") + ascending("order_id")
    )


def sort_multi_key(spark: SparkSession, tables: str) -> DataFrame:
    """Return all countries sorted by region and then by profit descending."""
    sort_order = ascending("region") + descending("total_profit") + ascending("country")
    return _profit_by(spark, tables, "region", "country").orderBy(sort_order)


def top_n_per_group(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top three item types by units sold for each country."""
    totals = sum_by(
        load_cleaned_sales(spark, tables), ["country", "item_type"], "units_sold"
    )
    return ranking.top_n_per_group(
        totals, ["country"], descending("units_sold") + ascending("item_type")
    )
