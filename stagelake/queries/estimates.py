"""Queries for approximate aggregations, forecasts and predictions."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, day, isnull, when, year

from stagelake import sales
from stagelake.models import forecast, item_types
from stagelake.models.shipping import FEATURES, ShippingModel
from stagelake.operators import sketches
from stagelake.plans.lake import Lake
from stagelake.queries.inputs import load_cleaned_sales, load
from stagelake.sources.results import save_result
from stagelake.sources.scratch import materialize

log = logging.getLogger(__name__)

PERCENTILES = (1, 25, 50, 75, 99)

# The shipping model trains on orders before this date and scores orders on or after it.
RECENT_ORDERS_START = date(2024, 1, 1)

# The item type model trains on orders through this day of each month; later days form the holdout set.
LAST_TRAINING_DAY = 24


def approx_distinct_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Save distinct-count sketches of orders per country and year, and merge them to estimate rollup totals."""
    group_cols = ["country", "order_year"]
    sales_df = sales.cast_sales(load(spark, tables, "raw_sales")).withColumn(
        "order_year", year("order_date")
    )
    order_sketches = sketches.build_distinct_sketches(sales_df, group_cols, "order_id")
    saved_sketches = save_result(
        order_sketches, Lake.scratch(spark).results, "order_sketches", "parquet"
    )
    return sketches.rollup_distinct(saved_sketches, group_cols, "order_count")


def approx_profit_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate quantiles of order line profit for each region."""
    quantiles = sketches.approx_quantiles(
        load_cleaned_sales(spark, tables), ["region"], "total_profit", PERCENTILES
    )
    return quantiles.selectExpr(
        "region", "percentile_rank", "count AS line_count", "total_profit AS profit"
    )


def approx_frequent_values(spark: SparkSession, tables: str) -> DataFrame:
    """Find values with a frequency of at least 1% in a raw column to detect hot keys and placeholders."""
    return sketches.frequent_values(load(spark, tables, "raw_sales"), min_share=0.01)


def forecast_monthly_profit(spark: SparkSession, tables: str) -> DataFrame:
    """Fit trend and seasonality to each country's profit from 2019 to 2024, and forecast 2025."""
    return forecast.forecast_monthly_profit(
        load_cleaned_sales(spark, tables), first_year=2019, last_year=2024
    )


def predict_shipping_days(spark: SparkSession, tables: str) -> DataFrame:
    """Train the shipping model on historical orders, save it, and predict shipping days for recent orders."""
    lake = Lake.scratch(spark)
    is_recent = col("order_date") >= RECENT_ORDERS_START
    silver_df = materialize(
        load_cleaned_sales(spark, tables).select(
            "order_id", "order_date", "ship_date", *FEATURES
        )
    )
    model = ShippingModel.train(silver_df.filter(~is_recent))
    model.save(spark, f"{lake.root}/models/shipping")

    predictions = model.predict(silver_df.filter(is_recent)).select(
        "order_id",
        "item_type",
        "region",
        "order_priority",
        "order_date",
        sales.shipping_days().alias("actual_days"),
        "predicted_days",
    )
    report = save_result(model.errors(predictions), lake.reports, "shipping_errors")
    log.info("shipping model: %s", report.first())
    return predictions


def impute_item_type(spark: SparkSession, tables: str) -> DataFrame:
    """Train a classifier on unit price and cost, and predict the item type of holdout and unlabelled rows."""
    columns = ["order_id", "order_date", "unit_price", "unit_cost", "item_type"]
    silver_df = materialize(load_cleaned_sales(spark, tables).select(*columns))
    valid_df = silver_df.filter(
        "order_date IS NOT NULL AND unit_price > 0 AND unit_cost > 0"
    )
    split_col = when(isnull("item_type"), "missing").when(
        day("order_date") > LAST_TRAINING_DAY, "held_out"
    )
    split_df = valid_df.withColumn("row_role", split_col)

    model = item_types.ItemTypeModel.train(split_df.filter("row_role IS NULL"))
    predictions = materialize(model.predict(split_df.dropna(subset="row_role")))
    report = save_result(
        item_types.accuracy(predictions),
        Lake.scratch(spark).reports,
        "item_type_accuracy",
    )
    log.info("item type model: %s", report.first())
    return predictions
