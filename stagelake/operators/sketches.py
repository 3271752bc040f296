"""Approximate aggregations using mergeable sketches, whose size is independent of the row count."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
)

from stagelake.functions.quoting import column, sql_name
from stagelake.operators.aggregates import rollup_depth

# 2**14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# A frequent-items sketch with m counters has an error below 3/m of the row count. This many counters
# per potentially frequent value keep the error below a tenth of the threshold.
_COUNTERS_PER_FREQUENT_VALUE = 30

# Per-task sketches are first merged into at most this many groups, so no single task receives them all.
_MERGE_GROUPS = 512


def build_distinct_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the non-null values per group. Sketches can be stored and merged."""
    sketch = hll_sketch_agg(column(value_col), DISTINCT_SKETCH_BITS).alias("sketch")
    return (
        df.filter(column(value_col).isNotNull())
        .groupBy(*map(column, group_cols))
        .agg(sketch)
    )


def rollup_distinct(
    sketches: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Estimate the distinct count at every rollup level of ``group_cols`` by merging sketches."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias(output_col)
    keys = [column(key) for key in group_cols]
    return (
        sketches.rollup(*keys)
        .agg(rollup_depth(group_cols), estimate)
        .select("depth", *keys, column(output_col))
    )


def approx_quantiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the approximate quantile and non-null ``count`` for each group and ``percentile_rank``."""
    keys = [column(key) for key in group_cols]
    quantiles = percentile_approx(
        column(value_col), [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    return (
        df.filter(column(value_col).isNotNull())
        .groupBy(*keys)
        .agg(
            count("*").alias("count"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("_found"),
        )
        .select(*keys, "count", explode("_found").alias("percentile_rank", value_col))
    )


def frequent_values(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the frequent non-empty strings in each column, with their ``estimated_rows``, in a single scan.

    Every value with a relative frequency of at least ``min_share`` is reported, and none below half of it.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(_COUNTERS_PER_FREQUENT_VALUE / min_share)

    def build_sketch(name: str) -> Column:
        return expr(f"approx_top_k_accumulate({sql_name(name)}, {num_counters})").alias(
            name
        )

    merged_sketch_sql = f"approx_top_k_combine(sketch, {num_counters})"
    top_values = expr(f"approx_top_k_estimate({merged_sketch_sql}, {top_k})")
    # The cutoff is midway between min_share / 2 and min_share, so sketch error cannot violate either bound.
    is_frequent = col("estimated_rows") >= 0.75 * min_share * col("_rows")
    return (
        df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(count("*").alias("_rows"), *map(build_sketch, df.columns))
        .unpivot(
            "_rows", [column(name) for name in df.columns], "column_name", "sketch"
        )
        .groupBy("column_name")
        .agg(F.sum("_rows").alias("_rows"), top_values.alias("top"))
        .select(
            "_rows", "column_name", inline("top").alias("value_text", "estimated_rows")
        )
        .filter((col("value_text") != "") & is_frequent)
        .drop("_rows")
    )
