"""Incremental loads that update stored tables without a full rebuild."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    inline,
    lit,
    struct,
    when,
    year,
)

from stagelake import sales
from stagelake.functions.quoting import column
from stagelake.operators.aggregates import sum_or_zero
from stagelake.operators.changes import (
    add_missing_columns,
    compare_rows,
    latest_versions,
    rows_not_in,
)
from stagelake.operators.cleaning import bad_columns, enforce_types
from stagelake.operators.joins import split_by_keys
from stagelake.sources.rewrites import RewritableTable
from stagelake.sources.scratch import materialize, scratch_scope
from stagelake.sources.tables import scan_parquet, read_merged_schema, write_parquet


def append_new_rows(
    cleaned_batch: DataFrame, silver_path: str, batch_number: int
) -> DataFrame:
    """Append rows not yet in ``silver_path``, tagged with their ``first_batch``, and return the table.

    Existing files are never rewritten. Rows are deduplicated against the table itself, so rerunning an
    interrupted or completed load is idempotent. Columns missing from either side are treated as null.
    """
    spark = cleaned_batch.sparkSession
    existing_schema = read_merged_schema(spark, silver_path)
    df = add_missing_columns(cleaned_batch, existing_schema).drop("first_batch")
    with scratch_scope(spark):
        if existing_schema.fields:
            df = rows_not_in(
                materialize(df), scan_parquet(spark, silver_path, df.schema)
            )
        tagged_df = df.withColumn("first_batch", lit(batch_number))
        tagged_df.write.mode("append").parquet(silver_path)
    return scan_parquet(spark, silver_path, tagged_df.schema)


def _resolve_latest_versions(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
    partition_col: str,
    counter: str | None,
) -> DataFrame:
    """Return the latest row per key, with the ``_partitions`` holding rows it supersedes (null if unchanged)."""
    is_stored = col("_is_stored")
    # Wrap the value in a struct so that collect_set keeps the null partition.
    partition = struct(column(partition_col))
    versions_df = stored_df.withColumn("_is_stored", lit(True)).unionByName(
        incoming_df.withColumn("_is_stored", lit(False))
    )
    aggregations = {
        "_stored_in": collect_set(when(is_stored, partition)),
        "_stored_rows": count_if(is_stored),
        **({"_counted": F.sum(column(counter))} if counter else {}),
    }
    # Break version ties in favor of the stored row, so that rerunning a merge rewrites nothing.
    latest_df = latest_versions(
        versions_df, key_cols, [*version_cols, "_is_stored"], aggregations
    )
    if counter:
        latest_df = latest_df.withColumn(counter, col("_counted"))
        is_changed = lit(True)
    else:
        is_changed = ~is_stored | (col("_stored_rows") > 1)
    return latest_df.select(
        *map(column, stored_df.columns),
        when(is_changed, col("_stored_in")).alias("_partitions"),
    )


def merge_versions(
    table: RewritableTable,
    incoming_df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
    *,
    counter: str | None = None,
    change_id: str | None = None,
) -> None:
    """Upsert ``incoming_df``, keeping only the latest version of each incoming key across all partitions.

    Only partitions with removed or updated rows are rewritten; insert-only partitions have files appended.
    ``incoming_df`` must not have null keys, and its missing columns are treated as null. A ``counter`` column is
    summed over all versions; to avoid double counting, the merge is skipped if ``change_id`` was already applied.
    """
    if change_id and table.has_applied(change_id):
        return
    with scratch_scope(table.spark):
        stored_df, incoming_df = table.read(), add_missing_columns(
            incoming_df, table.schema
        )
        matched, unmatched = split_by_keys(
            stored_df, materialize(incoming_df.select(*key_cols).distinct())
        )
        latest = materialize(
            _resolve_latest_versions(
                matched, incoming_df, key_cols, version_cols, table.by, counter
            )
        )
        affected_partitions = [
            value
            for (value,) in latest.select(inline("_partitions")).distinct().collect()
        ]
        is_outside_rewrite = ~coalesce(table.within(affected_partitions), lit(False))
        inserts_df = latest.filter(
            col("_partitions").isNotNull() & is_outside_rewrite
        ).drop("_partitions")
        append_df = None if inserts_df.isEmpty() else inserts_df
        if affected_partitions or append_df is not None:
            merged_df = latest.drop("_partitions").unionByName(unmatched)
            table.rewrite(
                affected_partitions,
                merged_df.filter(table.within(affected_partitions)),
                change_id,
                append_df,
            )


def get_keyed_updates(updates_df: DataFrame) -> DataFrame:
    """Select and cast the sales and version columns of raw updates, dropping rows without an order line key."""
    typed_df = enforce_types(
        updates_df.select(*sales.COLUMNS, *sales.VERSION_COLUMNS), sales.TYPE_RULES
    )
    return typed_df.dropna(subset=list(sales.LINE_KEY))


def quarantine_keyless_updates(updates_df: DataFrame, rejected_path: str) -> None:
    """Overwrite ``rejected_path`` with the raw updates that lack an order line key, plus their ``bad_columns``."""
    flagged_df = updates_df.withColumn(
        "bad_columns", bad_columns(updates_df.columns, {}, required=sales.LINE_KEY)
    )
    write_parquet(flagged_df.filter("bad_columns != ''"), rejected_path)


def upsert_gold(updates_df: DataFrame, gold_path: str, rejected_path: str) -> DataFrame:
    """Upsert raw corrections and new order lines into ``gold_path``, and return the merged table.

    Merged rows keep their ``sent_at`` and ``update_id``, so a late-arriving older correction
    does not overwrite a newer one. Both are null for rows from the original export.
    """
    quarantine_keyless_updates(updates_df, rejected_path)
    incoming_df = get_keyed_updates(updates_df)
    table = RewritableTable.open(
        updates_df.sparkSession, gold_path, incoming_df.schema, sales.PARTITION_COLUMN
    )
    merge_versions(table, incoming_df, sales.LINE_KEY, sales.VERSION_COLUMNS)
    return table.read()


def snapshot_diff(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two gold snapshots, returning row counts and profit for each country and order year that differs."""
    in_old = col("in_old")
    in_new = col("in_new")
    profit = col("total_profit")
    return (
        compare_rows(old_df, new_df)
        .groupBy("country", year("order_date").alias("order_year"))
        .agg(
            count_if(~in_old).alias("added_rows"),
            count_if(~in_new).alias("removed_rows"),
            count_if(in_old & in_new).alias("kept_rows"),
            sum_or_zero(when(in_old, profit)).alias("old_profit"),
            sum_or_zero(when(in_new, profit)).alias("new_profit"),
        )
        .filter("added_rows > 0 OR removed_rows > 0")
    )
