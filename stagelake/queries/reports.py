"""Reports on the cleaned sales data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagelake.operators.ranking import ascending
from stagelake.plans import reports
from stagelake.plans.gold import publish_gold
from stagelake.plans.lake import Lake
from stagelake.queries.inputs import MONEY_TOTAL_TYPE, load_cleaned_sales, cast_columns
from stagelake.sources import results


def profit_by_region(spark: SparkSession, tables: str) -> DataFrame:
    """Publish gold, then query and save the profit per region in whole billions, in descending order."""
    lake = Lake.scratch(spark)
    gold_df = spark.table(publish_gold(load_cleaned_sales(spark, tables), lake))
    saved_df = results.save_result(
        reports.profit_by_region(gold_df), lake.results, "profit_by_region"
    )
    return cast_columns(saved_df, profit_billions="int").orderBy(
        reports.region_profit_sort_order()
    )


def top_countries_by_region(spark: SparkSession, tables: str) -> DataFrame:
    """Publish gold, then query and save each region's top three countries by profit, in whole millions."""
    lake = Lake.scratch(spark)
    gold_df = spark.table(publish_gold(load_cleaned_sales(spark, tables), lake))
    report = reports.top_countries_by_region(gold_df)
    saved_df = results.save_result(report, lake.results, "top_countries_by_region")
    return cast_columns(saved_df, profit_millions="int").orderBy(
        ascending("region", "n")
    )


def save_result(spark: SparkSession, tables: str) -> DataFrame:
    """Save per-order totals as CSV and read them back."""
    totals = reports.order_totals(load_cleaned_sales(spark, tables))
    return results.save_result(totals, Lake.scratch(spark).results, "order_totals")


def number_in_group(spark: SparkSession, tables: str) -> DataFrame:
    """Assign row numbers to orders by profit within each country, and add a running total."""
    return cast_columns(
        reports.rank_orders(load_cleaned_sales(spark, tables)),
        running_profit="decimal(30,2)",
    )


def top_lines_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top three order lines by profit for each country and year."""
    return reports.top_lines_by_country(load_cleaned_sales(spark, tables))


def profit_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up profit by region, country and item type, including the grand total."""
    rollup = reports.profit_rollup(load_cleaned_sales(spark, tables))
    return cast_columns(
        rollup, total_revenue=MONEY_TOTAL_TYPE, total_profit=MONEY_TOTAL_TYPE
    )


def monthly_profit_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Return monthly profit per country, with year-to-date totals and year-over-year change."""
    return reports.monthly_profit_trend(load_cleaned_sales(spark, tables))


def shipping_delays(spark: SparkSession, tables: str) -> DataFrame:
    """Report shipping times per region and priority."""
    return reports.shipping_delays(load_cleaned_sales(spark, tables))
