"""Skew-resistant row numbering, running totals and top-N per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from stagelake.functions.quoting import column
from stagelake.operators.joins import join_null_safe
from stagelake.sources.scratch import checkpoint
from stagelake.sources.tables import create_small_df

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

# monotonically_increasing_id stores the row index within a partition in its low 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def ascending(*names: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [column(name).asc_nulls_last() for name in names]


def descending(*names: str) -> list[Column]:
    """Return descending sort expressions with nulls last."""
    return [column(name).desc_nulls_last() for name in names]


def _range_partition_and_sort(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Range-partition and sort, adding the partition ID ``_slice`` and its 0-based row index ``_place``.

    Range boundaries are sampled, so the result is checkpointed to keep them stable for downstream steps.
    """
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpoint(
        sorted_df.withColumns({"_slice": spark_partition_id(), "_place": row_index})
    )


def add_global_row_number(
    df: DataFrame, order: Sequence[Column], output_col: str = "position"
) -> DataFrame:
    """Sort globally and add a 1-based row number. The output partitions preserve the sort order."""
    partitioned = _range_partition_and_sort(df, order)
    sizes = sorted(partitioned.groupBy("_slice").count().collect())
    starts = zip(
        (index for index, _ in sizes),
        accumulate((size for _, size in sizes), initial=1),
    )
    # Safe to broadcast: one row per shuffle partition, regardless of input size.
    offsets = broadcast(
        create_small_df(df.sparkSession, starts, "_slice int, _start bigint")
    )
    row_number = (col("_start") + col("_place")).alias(output_col)
    return partitioned.join(offsets, "_slice").select(
        row_number, *map(column, df.columns)
    )


def append_with_ids(
    existing: DataFrame, new_rows: DataFrame, id_column: str
) -> DataFrame:
    """Append ``new_rows``, which lack ``id_column``, assigning sequential IDs after the existing maximum."""
    max_id = existing.agg(F.max(column(id_column))).first()[0] or 0
    numbered = add_global_row_number(new_rows, ascending(*new_rows.columns), id_column)
    return existing.unionByName(
        numbered.withColumn(id_column, column(id_column) + max_id)
    )


def add_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    output_col: str = "n",
    running_totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. ``order`` should leave no ties.

    ``running_totals`` maps output column names to the columns to sum cumulatively, treating null as 0.

    A large group spans several range partitions. Each partition computes local totals, then adds the
    group's totals from the preceding partitions as an offset.
    """
    keys = [column(key) for key in group_cols]
    deltas = {output_col: lit(1)}
    for name, source_col in (running_totals or {}).items():
        deltas[name] = coalesce(column(source_col), lit(0))
    offset_cols = {name: f"_carry_{index}" for index, name in enumerate(deltas)}
    partitioned = _range_partition_and_sort(df, [*keys, *order])

    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_slice", *keys)
        .agg(*(F.sum(delta).alias(offset_cols[name]) for name, delta in deltas.items()))
        .withColumns(
            {
                offset: F.sum(offset).over(offset_window)
                for offset in offset_cols.values()
            }
        )
        .filter(col(offset_cols[output_col]).isNotNull())
    )

    local_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = partitioned.withColumns(
        {name: F.sum(delta).over(local_window) for name, delta in deltas.items()}
    )
    totals = [
        (column(name) + coalesce(offset, lit(0))).alias(name)
        for name, offset in offset_cols.items()
    ]
    # Only a partition's first group can have preceding rows, so at most one row per partition is broadcast.
    joined = join_null_safe(
        local_totals, broadcast(offsets), ["_slice", *group_cols], "left"
    )
    return joined.select(*map(column, df.columns), *totals)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int = 3,
    output_col: str = "n",
) -> DataFrame:
    """Return the first ``n`` rows of each group with their row number. Ties do not add extra rows.

    Spark applies the window group limit before the shuffle, so a hot key shuffles ``n`` rows per task.
    Above the optimizer's threshold for ``n``, this falls back to range-partitioned row numbering.
    """
    if n <= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        window = Window.partitionBy(*map(column, group_cols)).orderBy(*order)
        return df.withColumn(output_col, F.row_number().over(window)).filter(
            column(output_col) <= n
        )
    numbered = add_group_row_number(df, group_cols, order, output_col).filter(
        column(output_col) <= n
    )
    return numbered.withColumn(output_col, column(output_col).cast("int"))
