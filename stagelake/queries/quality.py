"""Data quality queries that report the effects of cleaning the sales data and any remaining issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagelake import sales
from stagelake.operators import profiling
from stagelake.plans import audits, countries
from stagelake.plans.gold import build_gold
from stagelake.plans.lake import Lake
from stagelake.queries.inputs import (
    MONEY_TOTAL_TYPE,
    load_cleaned_sales,
    load,
    cast_columns,
)
from stagelake.sources.results import save_result
from stagelake.sources.scratch import materialize
from stagelake.sources.tables import write_parquet


def parse_date_any(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each distinct date string by trying the known formats in order."""
    raw_df = load(spark, tables, "raw_sales")
    return profiling.profile_date_formats(
        raw_df, ["order_date", "ship_date"], sales.KNOWN_DATE_FORMATS
    )


def conversion_losses(spark: SparkSession, tables: str) -> DataFrame:
    """Count the values in each typed column that silently become null when cast."""
    return profiling.conversion_losses(
        load(spark, tables, "raw_sales"), sales.TYPE_RULES
    )


def duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report groups of duplicate rows, identifying those that match only after casting."""
    return profiling.find_duplicate_groups(
        load(spark, tables, "raw_sales"), sales.TYPE_RULES
    )


def profile_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Profile every silver column: null count, distinct count, range and maximum string length."""
    return profiling.profile_columns(load_cleaned_sales(spark, tables))


def partition_key_skew(spark: SparkSession, tables: str) -> DataFrame:
    """Compare candidate partition keys for gold by partition count and skew."""
    sales_df = load_cleaned_sales(spark, tables).selectExpr(
        "*", "year(order_date) AS order_year"
    )
    candidates = [
        ["country"],
        ["region"],
        ["item_type"],
        ["order_year"],
        ["country", "order_year"],
    ]
    return profiling.partition_key_skew(sales_df, candidates)


def quality_checks(spark: SparkSession, tables: str) -> DataFrame:
    """Validate silver against the consistency rules and save the check results."""
    checks = audits.quality_checks(
        load_cleaned_sales(spark, tables), load(spark, tables, "country_names")
    )
    return save_result(checks, Lake.scratch(spark).reports, "quality_checks")


def conflicting_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Find order lines that are counted more than once because conflicting versions remain after cleaning."""
    return audits.conflicting_order_lines(
        materialize(load_cleaned_sales(spark, tables))
    )


def price_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Find price outliers relative to the median per item type and year, such as misplaced decimal points."""
    return audits.price_outliers(materialize(load_cleaned_sales(spark, tables)))


def reconcile_stages(spark: SparkSession, tables: str) -> DataFrame:
    """Write silver and gold, and reconcile them with raw per country to check that only duplicates were dropped."""
    lake = Lake.scratch(spark)
    raw_df = load(spark, tables, "raw_sales")
    silver_df = write_parquet(
        sales.clean_sales(raw_df), lake.folder("silver", sales.DATASET)
    )
    gold_df = build_gold(spark, sales.DATASET, lake.silver, lake.gold)
    metrics = audits.reconcile_stages(raw_df, silver_df, gold_df)
    return cast_columns(
        metrics,
        **{
            name: MONEY_TOTAL_TYPE
            for name in metrics.columns
            if name.endswith("_profit")
        },
    )


def standardize_countries(spark: SparkSession, tables: str) -> DataFrame:
    """Publish gold with canonical country names and regions so that each country has one partition."""
    lake = Lake.scratch(spark)
    sales_df = sales.cast_sales(load(spark, tables, "raw_sales"))
    lookup_df = load(spark, tables, "country_names")
    return countries.standardize_countries(
        sales_df, lookup_df, lake.folder("gold", sales.DATASET), lake.reports
    )


def match_country_names(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest a canonical country name for each spelling missing from the lookup table."""
    return countries.match_country_names(
        load(spark, tables, "raw_sales"), load(spark, tables, "country_names")
    )


def cluster_country_spellings(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster country spellings linked by small typos to suggest gold partitions to merge."""
    return countries.cluster_country_spellings(load(spark, tables, "raw_sales"))
