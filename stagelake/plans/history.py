"""SCD Type 2 history of order lines, with validity intervals for reproducing earlier reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from stagelake import sales
from stagelake.functions.names import fingerprint
from stagelake.operators.joins import split_by_keys
from stagelake.operators.ranking import add_group_row_number
from stagelake.plans.incremental import get_keyed_updates, quarantine_keyless_updates
from stagelake.sources.scratch import materialize
from stagelake.sources.tables import write_parquet

_KEY = list(sales.LINE_KEY)


def _new_versions(gold_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the updates that change their order line, each with a ``version`` number.

    An update identical to the previous one is a no-op, whether or not that one was, so comparing consecutive
    updates is enough. They are joined on key and row number, which avoids skew from frequently updated lines.
    """
    row_hash = fingerprint(to_json(struct(*sales.COLUMNS)))
    sort_order = [col(name).asc_nulls_first() for name in sales.VERSION_COLUMNS]
    ordered_df = materialize(
        add_group_row_number(updates_df, _KEY, sort_order, "place")
    )

    base_df = gold_df.groupBy(*_KEY).agg(
        when(count("*") == 1, F.max(row_hash)).alias("before")
    )
    prev_df = ordered_df.select(
        *_KEY, row_hash.alias("before"), (col("place") + 1).alias("place")
    )
    joined_df = ordered_df.join(
        prev_df.unionByName(base_df.withColumn("place", lit(1))),
        [*_KEY, "place"],
        "left",
    )
    changes_df = joined_df.filter(~row_hash.eqNullSafe(col("before"))).drop("before")
    return materialize(
        add_group_row_number(changes_df, _KEY, [col("place")], "version").drop("place")
    )


def order_line_history(
    gold_df: DataFrame, updates_df: DataFrame, history_path: str, rejected_path: str
) -> DataFrame:
    """Overwrite ``history_path`` with the stored ``gold_df`` rows as version 0, plus new versions from updates.

    Each version is valid from its ``sent_at`` until the next version's; the latest is flagged ``is_current``.
    Updates without an order line key are quarantined in ``rejected_path``. Returns the written table.
    """
    quarantine_keyless_updates(updates_df, rejected_path)
    incoming = materialize(get_keyed_updates(updates_df))
    matched, unmatched = split_by_keys(
        gold_df.select(*sales.COLUMNS), materialize(incoming.select(*_KEY).distinct())
    )
    changes = _new_versions(matched, incoming).withColumnRenamed(
        "sent_at", "valid_from"
    )

    next_df = changes.select(
        *_KEY,
        (col("version") - 1).alias("version"),
        struct("valid_from").alias("successor"),
    )
    versions_df = changes.unionByName(
        matched.withColumn("version", lit(0)), allowMissingColumns=True
    )
    combined_df = versions_df.join(next_df, [*_KEY, "version"], "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    history_df = combined_df.select(
        *sales.COLUMNS,
        coalesce("version", lit(0)).cast("int").alias("version"),
        "update_id",
        "valid_from",
        col("successor.valid_from").alias("valid_to"),
        isnull("successor").alias("is_current"),
    )
    return write_parquet(history_df, history_path)
