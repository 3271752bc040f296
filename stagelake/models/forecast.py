"""Forecast monthly profit per country with a linear trend and annual seasonality."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    get,
    lit,
    month,
    sequence,
    year,
)

from stagelake.plans.reports import monthly_profit

_TERMS = ("level", "monthly_trend", "sine", "cosine")


def _design_matrix(month_count: int) -> np.ndarray:
    months = np.arange(month_count)
    angles = 2 * np.pi * months / 12
    return np.column_stack(
        [np.ones(month_count), months, np.sin(angles), np.cos(angles)]
    )


def _lookup_by_month(values: np.ndarray) -> Column:
    return get(lit(np.ascontiguousarray(values)), "month_number")


def forecast_monthly_profit(
    df: DataFrame, first_year: int, last_year: int, months_ahead: int = 12
) -> DataFrame:
    """Fit each country's monthly profit over the given years by least squares and forecast the following months.

    Months without data count as 0. All countries therefore share one design matrix, so each coefficient is
    a fixed weighted sum of the monthly profits, and a single aggregation fits every country.
    """
    train_months = 12 * (last_year - first_year + 1)
    design = _design_matrix(train_months + months_ahead)
    weights = np.linalg.pinv(design[:train_months])

    train_df = df.filter(
        col("country").isNotNull() & year("order_date").between(first_year, last_year)
    )
    coefficients_df = (
        monthly_profit(train_df)
        .withColumn(
            "month_number",
            (year("order_month") - first_year) * 12 + month("order_month") - 1,
        )
        .groupBy("country")
        .agg(
            *(
                F.sum(col("profit") * _lookup_by_month(row)).alias(term)
                for term, row in zip(_TERMS, weights)
            )
        )
    )
    forecast_months = explode(
        sequence(lit(train_months), lit(train_months + months_ahead - 1))
    )
    prediction = sum(
        col(term) * _lookup_by_month(values) for term, values in zip(_TERMS, design.T)
    )
    return coefficients_df.withColumn("month_number", forecast_months).select(
        "country",
        add_months(lit(date(first_year, 1, 1)), "month_number").alias("forecast_month"),
        prediction.alias("forecast_profit"),
        "monthly_trend",
    )
