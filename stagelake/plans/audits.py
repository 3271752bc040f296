"""Read-only data quality audits of the sales data."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    grouping,
    lit,
    when,
    year,
)

from stagelake import sales
from stagelake.functions.quoting import column
from stagelake.operators.aggregates import with_cumulative_counts, quantile, sum_or_zero
from stagelake.operators.cleaning import enforce_types
from stagelake.operators.joins import prepare_lookup_table
from stagelake.operators.profiling import check_rules, find_conflicting_versions
from stagelake.sources.csv_files import CsvFiles

# Maximum rounding error allowed in totals.
ROUNDING_TOLERANCE = Decimal("0.01")

# Prices are within +/-10**8 with cent precision, so both the number of buckets and the number of
# distinct prices per bucket are at most 200,000.
_PRICE_BAND_WIDTH = 1000

_STAGES = ("raw", "duplicate", "silver", "gold")


def quality_checks(
    silver: DataFrame, country_names: DataFrame, max_failed_percent: int = 1
) -> DataFrame:
    """Validate dates, amounts and countries in one pass. Each rule skips rows where any of its inputs is null."""
    region_lookup = prepare_lookup_table(
        country_names.groupBy("country").agg(
            collect_set("region").alias("listed_regions")
        )
    )
    units = col("units_sold")

    def is_within_tolerance(total_col: str, expected: Column) -> Column:
        return F.abs(col(total_col) - expected) <= ROUNDING_TOLERANCE

    rules = {
        "ship_after_order": col("ship_date") >= col("order_date"),
        "units_positive": units > 0,
        "revenue_matches": is_within_tolerance(
            "total_revenue", units * col("unit_price")
        ),
        "cost_matches": is_within_tolerance("total_cost", units * col("unit_cost")),
        "profit_matches": is_within_tolerance(
            "total_profit", col("total_revenue") - col("total_cost")
        ),
        "country_known": when(
            col("country").isNotNull(), col("listed_regions").isNotNull()
        ),
        "region_matches": array_contains("listed_regions", col("region")),
    }
    return check_rules(
        silver.join(region_lookup, "country", "left"), rules, max_failed_percent
    )


def conflicting_order_lines(silver: DataFrame) -> DataFrame:
    """Find order lines with conflicting versions in silver, and the profit they contribute.

    ``silver`` is scanned twice, so it should be a materialized table.
    """
    return find_conflicting_versions(
        silver,
        sales.LINE_KEY,
        F.min("total_profit").alias("min_profit"),
        F.max("total_profit").alias("max_profit"),
        F.sum("total_profit").alias("counted_profit"),
    )


def price_outliers(silver: DataFrame, factor: int = 3, min_rows: int = 5) -> DataFrame:
    """Find rows priced more than ``factor`` times above or below the exact median for their item type and year.

    Groups with fewer than ``min_rows`` rows or without a positive median are skipped. ``silver`` is scanned
    twice, so it should be a materialized table.
    """
    keys = ["item_type", "order_year"]
    price = col("unit_price")
    median = col("median_price")
    priced_rows = silver.withColumn("order_year", year("order_date")).dropna(
        subset=[*keys, "unit_price"]
    )
    medians = (
        with_cumulative_counts(
            priced_rows.groupBy(*keys, "unit_price").count(),
            keys,
            "unit_price",
            _PRICE_BAND_WIDTH,
        )
        .filter(col("total") >= min_rows)
        .groupBy(*keys)
        .agg(quantile("unit_price", 50).alias("median_price"))
        .filter(median > 0)
    )
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        priced_rows.join(prepare_lookup_table(medians), keys)
        .select(*map(column, silver.columns), median, direction.alias("direction"))
        .dropna(subset="direction")
    )


def reconcile_stages(raw: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Reconcile row counts and profit per country across stages, checking that only duplicates were dropped."""

    def aggregate_metrics(df: DataFrame, weights: dict[str, Column]) -> DataFrame:
        profit = col("total_profit")
        return df.groupBy("country").agg(
            *(
                F.sum(weight).alias(f"{stage}_rows")
                for stage, weight in weights.items()
            ),
            *(
                F.sum(profit * weight).alias(f"{stage}_profit")
                for stage, weight in weights.items()
            ),
        )

    occurrences = col("count")
    distinct_raw = sales.cast_sales(raw).groupBy(*sales.COLUMNS).count()
    stage_metrics = (
        aggregate_metrics(
            distinct_raw, {"raw": occurrences, "duplicate": occurrences - 1}
        )
        .unionByName(
            aggregate_metrics(silver, {"silver": lit(1)}), allowMissingColumns=True
        )
        .unionByName(
            aggregate_metrics(gold, {"gold": lit(1)}), allowMissingColumns=True
        )
    )
    metric_cols = [
        f"{stage}_{metric}" for metric in ("rows", "profit") for stage in _STAGES
    ]

    def is_balanced(metric: str) -> Column:
        raw_total, duplicate_total, silver_total, gold_total = (
            col(f"{stage}_{metric}") for stage in _STAGES
        )
        return (raw_total - duplicate_total == silver_total) & (
            silver_total == gold_total
        )

    totals = stage_metrics.groupBy("country").agg(
        *(sum_or_zero(name).alias(name) for name in metric_cols)
    )
    return totals.withColumn("balanced", is_balanced("rows") & is_balanced("profit"))


def source_overlap(files: CsvFiles) -> DataFrame:
    """Return total and distinct row counts per source ``url``, plus the count and profit of its exclusive rows.

    The files are scanned once. Grouping sets aggregate the distinct (source, row) pairs by source and by
    row together. The sources of a heavily duplicated row are only counted, never self-joined or collected.
    """
    df = enforce_types(
        files.table(sales.COLUMNS, keep=["url"]), {**sales.TYPE_RULES, "url": column}
    )
    pairs = df.groupBy("url", *sales.COLUMNS).count().withColumn("source", col("url"))
    groups = pairs.groupingSets(
        [["source"], list(sales.COLUMNS)], "source", *sales.COLUMNS
    ).agg(
        (grouping("source") == 0).alias("is_source"),
        F.min("url").alias("url"),
        F.sum("count").alias("copies"),
        count("*").alias("pairs"),
    )
    is_source = col("is_source")
    is_exclusive_row = ~is_source & (col("pairs") == 1)
    return (
        groups.unionByName(files.headers.select("url"), allowMissingColumns=True)
        .groupBy("url")
        .agg(
            sum_or_zero(when(is_source, col("copies"))).alias("row_count"),
            sum_or_zero(when(is_source, col("pairs"))).alias("distinct_rows"),
            count_if(is_exclusive_row).alias("own_rows"),
            sum_or_zero(when(is_exclusive_row, col("total_profit"))).alias(
                "own_profit"
            ),
        )
    )
