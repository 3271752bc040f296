"""Reports over cleaned sales data. Strings are compared exactly, and null keys form their own group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    month,
    trunc,
    try_divide,
    when,
)

from stagelake import sales
from stagelake.functions.conversion import scale_to_int
from stagelake.operators.aggregates import (
    with_cumulative_counts,
    quantile,
    rollup_depth,
    sum_by,
    sum_or_zero,
    wide_sum,
)
from stagelake.operators.ranking import (
    ascending,
    descending,
    add_group_row_number,
    top_n_per_group,
)

MILLION = 10**6
BILLION = 10**9


def region_profit_sort_order() -> list[Column]:
    """Return the sort order used by ``profit_by_region``."""
    return descending("profit_billions") + ascending("region")


def region_totals(rows: DataFrame) -> DataFrame:
    """Compute ``line_count``, exact ``total_profit`` and ``profit_billions`` per region for a table or stream."""
    totals = rows.groupBy("region").agg(
        count("*").alias("line_count"), wide_sum(rows, "total_profit")
    )
    return totals.withColumn("profit_billions", scale_to_int("total_profit", BILLION))


def profit_by_region(rows: DataFrame) -> DataFrame:
    """Return total profit per region in whole billions, in descending order."""
    return (
        region_totals(rows)
        .select("region", "profit_billions")
        .orderBy(region_profit_sort_order())
    )


def top_countries_by_region(rows: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` countries per region, ranked by profit in whole millions and then by name."""
    totals = sum_by(rows, ["region", "country"], "total_profit")
    rounded_df = totals.select(
        "region",
        "country",
        scale_to_int("total_profit", MILLION).alias("profit_millions"),
    )
    ranked_df = top_n_per_group(
        rounded_df, ["region"], descending("profit_millions") + ascending("country"), n
    )
    return ranked_df.orderBy(ascending("region", "n"))


def profit_rollup(rows: DataFrame) -> DataFrame:
    """Roll up revenue and profit: grand total (``depth`` 0), region (1), country (2) and item type (3).

    Pre-aggregates to the finest grain so that the rollup does not expand every input row into four.
    """
    keys = ["region", "country", "item_type"]
    measures = ["line_count", "total_revenue", "total_profit"]
    preaggregated_df = sum_by(rows.withColumn("line_count", lit(1)), keys, *measures)
    totals = preaggregated_df.rollup(*keys).agg(
        rollup_depth(keys), *(F.sum(name).alias(name) for name in measures)
    )
    return totals.select(
        "depth",
        *keys,
        *measures,
        scale_to_int("total_profit", MILLION).alias("profit_millions"),
        scale_to_int("total_profit", MILLION, "truncate").alias("profit_millions_cut"),
    )


def order_totals(rows: DataFrame) -> DataFrame:
    """Return each order's line count, earliest date, lexicographically first item type and total profit."""
    return rows.groupBy("order_id").agg(
        count("*").alias("line_count"),
        F.min("order_date").alias("first_order_date"),
        F.min("item_type").alias("first_item"),
        F.sum("total_profit").alias("total_profit"),
    )


def rank_orders(rows: DataFrame) -> DataFrame:
    """Rank orders by profit within each country, adding the cumulative ``running_profit``."""
    order_lines = rows.dropna(subset="order_id")
    orders = order_lines.groupBy("country", "order_id").agg(
        F.sum("total_profit").alias("order_profit")
    )
    sort_order = descending("order_profit") + ascending("order_id")
    return add_group_row_number(
        orders,
        ["country"],
        sort_order,
        running_totals={"running_profit": "order_profit"},
    )


def line_profit_sort_order() -> list[Column]:
    """Return a deterministic sort order for cleaned rows: profit descending, then all other columns."""
    return descending("total_profit") + ascending(
        *(name for name in sales.COLUMNS if name != "total_profit")
    )


def top_lines_by_country(rows: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` order lines by profit per country and ``order_year``, excluding null dates and profits."""
    dated_df = rows.dropna(subset=["order_date", "total_profit"]).withColumn(
        "order_year", F.year("order_date")
    )
    return top_n_per_group(
        dated_df, ["country", "order_year"], line_profit_sort_order(), n
    )


def monthly_profit(rows: DataFrame) -> DataFrame:
    """Return ``profit`` per country and ``order_month``, omitting months with no rows."""
    dated_df = rows.dropna(subset="order_date").withColumn(
        "order_month", trunc("order_date", "month")
    )
    return dated_df.groupBy("country", "order_month").agg(
        sum_or_zero("total_profit").alias("profit")
    )


def monthly_profit_trend(rows: DataFrame) -> DataFrame:
    """Return monthly profit per country with the year-to-date total, prior-year value and year-over-year growth."""
    year = F.year("order_month")
    month_index = year * 12 + month("order_month")
    prior_year_window = (
        Window.partitionBy("country").orderBy(month_index).rangeBetween(-12, -12)
    )
    ytd_window = Window.partitionBy("country", year).orderBy("order_month")
    # Apply the windows in this order so that the second reuses the shuffle of the first.
    trend_df = (
        monthly_profit(rows)
        .withColumn("year_before", F.max("profit").over(prior_year_window))
        .withColumn("year_to_date", F.sum("profit").over(ytd_window))
        .select("country", "order_month", "profit", "year_to_date", "year_before")
    )
    yoy_change = (col("profit") - col("year_before")).cast("double")
    return trend_df.withColumn(
        "growth", try_divide(yoy_change, F.abs("year_before").cast("double"))
    )


def shipping_delays(rows: DataFrame) -> DataFrame:
    """Count undated, implausible and timed lines per region and priority, with mean, median and p95 days to ship.

    Quantiles are exact, computed from a histogram with one row per distinct number of days.
    """
    keys = ["region", "order_priority"]
    is_undated = col("undated")
    days = col("days")
    line_count = col("lines")
    histogram = (
        rows.withColumns(
            {
                "undated": isnull("order_date") | isnull("ship_date"),
                "days": sales.shipping_days(),
            }
        )
        .groupBy(*keys, "undated", "days")
        .agg(count("*").alias("lines"))
        .withColumn("count", when(days.isNotNull(), line_count))
    )
    return (
        with_cumulative_counts(histogram, keys, "days")
        .groupBy(*keys)
        .agg(
            sum_or_zero(when(is_undated, line_count)).alias("undated_lines"),
            sum_or_zero(when(~is_undated & days.isNull(), line_count)).alias(
                "implausible_lines"
            ),
            sum_or_zero("count").alias("timed_lines"),
            (F.sum(days * line_count) / F.sum("count")).alias("mean_days"),
            quantile("days", 50).alias("median_days"),
            quantile("days", 95).alias("p95_days"),
        )
    )
