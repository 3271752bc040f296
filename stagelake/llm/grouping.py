"""Skew-resistant joins, sampling and filters for corpora with hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    floor,
    lit,
    log2,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from stagelake.llm.texts import document_id, text_hash, sanitize_text
from stagelake.operators.joins import (
    choose_join_strategy,
    split_by_bloom_filter,
    split_by_keys,
)
from stagelake.sources.scratch import materialize

LOOKUP_BROADCAST_BYTES = 16 << 20


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread: Sequence[str],
    how: Literal["left", "inner"] = "left",
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, to a materialized lookup table with one row per key.

    A small lookup table is broadcast. Otherwise each key is salted across all shuffle partitions by hashing
    the ``spread`` columns, and lookup rows are replicated only for the salts that occur with their key. Inner
    joins also use a Bloom filter to drop most unmatched rows before the shuffle.
    """
    if choose_join_strategy(lookup, LOOKUP_BROADCAST_BYTES) == "broadcast":
        return df.join(broadcast(lookup), key, how)
    if how == "inner":
        df, _ = split_by_bloom_filter(df, lookup.select(key))
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_salt", pmod(xxhash64(*spread), lit(num_salts)))
    salted_lookup = (
        salted_df.select(key, "_salt").distinct().join(lookup.hint("merge"), key)
    )
    return salted_df.join(salted_lookup.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def bounded_sample(df: DataFrame, size: int, key: Column) -> DataFrame:
    """Sample at most ``size`` training rows by hashing ``key``, keeping one row per sampled key.

    The sample is deterministic, and heavily duplicated rows cannot dominate it.
    """
    rank = pmod(xxhash64(key, lit("sample")), lit(1 << 53)) / (1 << 53)
    candidates = df.filter(rank * df.count() < size).groupBy(rank.alias("_rank"))
    sample = materialize(
        candidates.agg(F.min(struct(*df.columns)).alias("row")).select("_rank", "row.*")
    )
    cutoff = sample.select("_rank").orderBy("_rank").offset(size).first()
    return sample.filter(col("_rank") < (cutoff[0] if cutoff else 1)).drop("_rank")


def most_frequent(counts: DataFrame, size: Column, limit: int) -> DataFrame:
    """Return the rows of a materialized table with the highest ``count``, up to a total ``size`` of ``limit``."""
    # Bucket counts on a log scale so that at most a few hundred rows are collected to the driver.
    bucket = floor(8 * log2("count"))
    selected_buckets = []
    cumulative_size = 0
    for bucket_id, bucket_size in sorted(
        counts.groupBy(bucket).agg(F.sum(size)).collect(), reverse=True
    ):
        if (cumulative_size := cumulative_size + bucket_size) <= limit:
            selected_buckets.append(bucket_id)
    return counts.filter(bucket.isin(selected_buckets))


def sort_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return IDs and texts globally sorted by ascending ID, with nulls first and ties broken by text hash."""
    sort_keys = ["doc_id", xxhash64("text")]
    return (
        docs.select(document_id(), sanitize_text())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` using deduplication ``decisions`` (``doc_id``, ``text_hash``, ``kept``).

    All columns are preserved, and rows without a decision pass through. Kept rows with the same ID and text are
    deduplicated to one row. Only decisions that remove rows are included in the join.
    """
    # Wrap the join key in an array so that null IDs compare equal.
    decision_counts = decisions.groupBy(
        array("doc_id", "text_hash").alias("identity")
    ).agg(F.max("kept").alias("kept"), count("*").alias("repeats"))
    removals = materialize(decision_counts.filter("NOT kept OR repeats > 1"))
    keyed_docs = docs.select(
        array(document_id(), text_hash()).alias("identity"), struct("*").alias("row")
    )
    _, deduplicated = split_by_keys(
        keyed_docs, removals.select("identity"), LOOKUP_BROADCAST_BYTES
    )
    duplicate_keys = removals.filter("kept").select("identity")
    if not duplicate_keys.isEmpty():
        duplicates, _ = split_by_keys(
            keyed_docs, duplicate_keys, LOOKUP_BROADCAST_BYTES
        )
        deduplicated = deduplicated.union(
            duplicates.groupBy("identity").agg(min_by("row", to_json("row")))
        )
    return deduplicated.select("row.*")
