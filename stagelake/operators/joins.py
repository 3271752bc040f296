"""Null-safe joins, size-checked broadcasts and Bloom filter prefiltering."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from stagelake.functions.quoting import column
from stagelake.sources.scratch import materialize

BROADCAST_LIMIT_BYTES = 64 << 20

# Conservative estimate of the per-value overhead in a row.
_BYTES_PER_VALUE = 16

# Bloom filter size in 64-bit words. The false positive rate is 1% at 10 million keys and a third at 50 million.
_BLOOM_WORDS = 1 << 21


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        content_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        content_bytes = sum(
            _estimate_size_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        zero = lit(0).cast("bigint")
        content_bytes = aggregate(
            value, zero, lambda acc, x: acc + _estimate_size_bytes(x, element_type)
        )
    elif isinstance(data_type, MapType):
        key_bytes = _estimate_size_bytes(map_keys(value), ArrayType(data_type.keyType))
        content_bytes = key_bytes + _estimate_size_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    else:
        return lit(_BYTES_PER_VALUE)
    return coalesce(content_bytes, lit(0)) + _BYTES_PER_VALUE


def choose_join_strategy(
    df: DataFrame, limit_bytes: int | None = None
) -> Literal["broadcast", "merge"]:
    """Return the join hint for a materialized DataFrame: broadcast if its estimated in-memory size fits the limit.

    Larger DataFrames use a sort-merge join, where adaptive query execution (AQE) splits skewed partitions.
    """
    limit_bytes = BROADCAST_LIMIT_BYTES if limit_bytes is None else limit_bytes
    size_bytes = (
        df.agg(F.sum(_estimate_size_bytes(struct("*"), df.schema))).first()[0] or 0
    )
    return "broadcast" if size_bytes <= limit_bytes else "merge"


def broadcast_if_small(df: DataFrame, limit_bytes: int | None = None) -> DataFrame:
    """Apply the join hint from ``choose_join_strategy`` to a materialized DataFrame."""
    return df.hint(choose_join_strategy(df, limit_bytes))


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join so it is computed once, then apply ``broadcast_if_small``."""
    return broadcast_if_small(materialize(df))


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches against ``keys_df``, without a shuffle join.

    The filter is a broadcast table whose size is bounded regardless of the number of keys.
    """
    key_hash = xxhash64(*map(column, keys_df.columns))
    word_index = pmod(key_hash, lit(_BLOOM_WORDS))
    bit_positions = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 48, 56)
    )
    first, second, third = (
        call_function("shiftleft", expr("1L"), position) for position in bit_positions
    )
    mask = first.bitwiseOR(second).bitwiseOR(third)
    bloom_df = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, limit_bytes: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows against a materialized ``keys_df``. Null keys never match.

    If ``keys_df`` is too large to broadcast, only rows that pass its Bloom filter are shuffled, so the shuffle
    cost scales with the number of keys rather than the number of rows.
    """
    if choose_join_strategy(keys_df, limit_bytes) == "broadcast":
        return tuple(
            df.join(broadcast(keys_df), keys_df.columns, how)
            for how in ("left_semi", "left_anti")
        )
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df)
    matched_df, false_positives_df = (
        candidates_df.join(keys_df.hint("merge"), keys_df.columns, how)
        for how in ("left_semi", "left_anti")
    )
    return matched_df, false_positives_df.unionByName(unmatched_df)


def join_null_safe(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join using null-safe equality, keeping only the left side's copy of the join keys."""
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(join_keys)}
    condition = [column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
