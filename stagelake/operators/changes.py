"""Find new rows, select the latest versions, upsert records and diff table snapshots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, xxhash64
from pyspark.sql.types import StructType

from stagelake.functions.quoting import column
from stagelake.operators.joins import join_null_safe, split_by_keys
from stagelake.sources.scratch import materialize


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add the columns of ``schema`` that are missing from ``df`` as typed nulls."""
    missing_fields = [field for field in schema if field.name not in df.columns]
    return df.select(
        "*",
        *(lit(None).cast(field.dataType).alias(field.name) for field in missing_fields),
    )


def rows_not_in(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the rows of ``batch_df`` not in ``existing_df``, using null-safe equality on all batch columns.

    The existing table is prefiltered to rows whose hash occurs in the batch, so it is scanned without a full
    shuffle. ``batch_df`` is scanned twice.
    """
    columns = [column(name) for name in batch_df.columns]
    row_hash = xxhash64(*columns).alias("_row_hash")
    candidates_df, _ = split_by_keys(
        existing_df.select(*columns, row_hash), materialize(batch_df.select(row_hash))
    )
    return join_null_safe(batch_df, candidates_df, batch_df.columns, "left_anti")


def latest_versions(
    df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_cols`` with nulls lowest.

    ``aggregates`` are computed over all rows of each key and added as extra columns. Partial aggregation runs
    before the shuffle, so a key with many versions does not cause skew.
    """
    aggregates = aggregates or {}
    value_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    latest_df = df.groupBy(*map(column, keys)).agg(
        F.max(struct(*map(column, [*version_cols, *value_cols]))).alias("_latest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return latest_df.select("*", "_latest.*").select(
        *map(column, [*df.columns, *aggregates])
    )


def apply_updates(
    df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Upsert the latest update per key, replacing all of that key's rows. Updates with a null key are ignored."""
    updates_df = updates_df.dropna(subset=list(keys))
    _, unchanged_df = split_by_keys(
        df, materialize(updates_df.select(*keys).distinct())
    )
    latest_df = latest_versions(updates_df, keys, version_cols)
    return unchanged_df.select(*map(column, df.columns)).unionByName(
        latest_df, allowMissingColumns=True
    )


def compare_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows of both tables, using ``old_df``'s columns, with ``in_old`` and ``in_new`` flags."""
    columns = [column(name) for name in old_df.columns]
    combined_df = old_df.select(*columns, lit(True).alias("_is_old")).union(
        new_df.select(*columns, lit(False))
    )
    is_old = col("_is_old")
    return combined_df.groupBy(*columns).agg(
        bool_or(is_old).alias("in_old"), bool_or(~is_old).alias("in_new")
    )
