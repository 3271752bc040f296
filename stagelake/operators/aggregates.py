"""Exact sums and exact quantiles per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, grouping, lit, when
from pyspark.sql.types import DecimalType

from stagelake.functions.quoting import column
from stagelake.operators.joins import join_null_safe

# The maximum decimal precision that Spark can store in a 64-bit long.
_WORD_PRECISION = 18


def wide_sum(df: DataFrame, name: str) -> Column:
    """Sum a column, keeping its name and ignoring nulls. Decimals are widened to fit trillions of rows."""
    data_type = df.schema[name].dataType
    value = column(name)
    if isinstance(data_type, DecimalType) and data_type.precision < _WORD_PRECISION:
        value = value.cast(DecimalType(_WORD_PRECISION, data_type.scale))
    return F.sum(value).alias(name)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column(value)), lit(0))


def sum_by(df: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """Compute exact sums of the measures, grouped by ``keys``. Null keys are grouped like any other value."""
    return df.groupBy(*map(column, keys)).agg(
        *(wide_sum(df, measure) for measure in measures)
    )


def rollup_depth(keys: Sequence[str]) -> Column:
    """Return the number of keys that a rollup row is grouped by."""
    return sum((1 - grouping(column(key)) for key in keys), lit(0)).alias("depth")


def with_cumulative_counts(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    bucket_width: int | None = None,
) -> DataFrame:
    """Prepare a histogram (``group_cols``, ``value_col``, ``count``) for ``quantile``.

    Adds ``reached``, the group's cumulative count including the current value, and ``total``, its total count.
    Without ``bucket_width``, one task processes all distinct values of a group, which suits low-cardinality
    values such as days. With it, a task processes the values in one bucket, or one row per bucket.
    """
    keys = [column(key) for key in group_cols]
    if bucket_width is None:
        window = Window.partitionBy(*keys)
        running_count = F.sum("count").over(window.orderBy(column(value_col)))
        return histogram_df.withColumns(
            {"reached": running_count, "total": F.sum("count").over(window)}
        )

    bucketed_df = histogram_df.withColumn(
        "_band", floor(column(value_col) / bucket_width)
    )
    offsets_df = with_cumulative_counts(
        bucketed_df.groupBy(*keys, "_band").agg(F.sum("count").alias("count")),
        group_cols,
        "_band",
    )
    offsets_df = offsets_df.select(
        *keys, "_band", (col("reached") - col("count")).alias("_below"), "total"
    )
    bucket_running_count = F.sum("count").over(
        Window.partitionBy(*keys, "_band").orderBy(column(value_col))
    )
    return (
        join_null_safe(
            bucketed_df.withColumn("reached", bucket_running_count),
            offsets_df,
            [*group_cols, "_band"],
        )
        .withColumn("reached", col("_below") + col("reached"))
        .drop("_band", "_below")
    )


def quantile(value_col: str, percentile: int) -> Column:
    """Aggregate a cumulative histogram to the smallest value that covers ``percentile`` percent of the rows.

    There is no interpolation, so the median of an even number of rows is the lower middle value.
    """
    return F.min(
        when(col("reached") * 100 >= col("total") * percentile, column(value_col))
    )
