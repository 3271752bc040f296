"""Exact data profiling and data quality checks. All of them aggregate before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    when,
)

from stagelake.functions.conversion import date_format_index, parse_date_any
from stagelake.functions.quoting import column
from stagelake.operators.aggregates import with_cumulative_counts, quantile, sum_or_zero
from stagelake.operators.cleaning import (
    TypeRules,
    enforce_types,
    is_missing,
    is_unreadable,
)
from stagelake.operators.joins import prepare_lookup_table
from stagelake.sources.tables import create_small_df


def _explode_rows(rows: Sequence[Mapping[str, Column]]) -> Column:
    """Explode each input row into multiple rows, given as mappings of column name to value."""
    structs = (
        struct(*(value.alias(name) for name, value in row.items())) for row in rows
    )
    return inline(array(*structs))


def count_distinct_strings(
    df: DataFrame, names: Sequence[str], alias: str
) -> DataFrame:
    """Return each distinct non-empty string across the given columns as ``alias``, with its ``occurrences``."""
    values_df = df.select(explode(array(*map(column, names))).alias(alias)).filter(
        column(alias) != ""
    )
    return values_df.groupBy(column(alias)).agg(F.count("*").alias("occurrences"))


def profile_date_formats(
    df: DataFrame, names: Sequence[str], date_formats: Sequence[str]
) -> DataFrame:
    """Report the parsed date and the first matching format for each distinct ``date_text``."""
    return count_distinct_strings(df, names, "date_text").select(
        "date_text",
        parse_date_any("date_text", date_formats).alias("parsed_date"),
        date_format_index("date_text", date_formats).alias("format_number"),
        "occurrences",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, min and max as strings, and max string length.

    Columns are unpivoted into one value column per data type, so values keep their native sort order.
    """
    data_types = dict.fromkeys(["string", *(data_type for _, data_type in df.dtypes)])
    value_cols = {
        data_type: f"slot_{index}" for index, data_type in enumerate(data_types)
    }
    typed_nulls = {
        name: lit(None).cast(data_type) for data_type, name in value_cols.items()
    }
    unpivot_rows = [
        {"place": lit(index), **typed_nulls, value_cols[data_type]: column(name)}
        for index, (name, data_type) in enumerate(df.dtypes)
    ]
    value_counts_df = (
        df.select(_explode_rows(unpivot_rows))
        .groupBy("place", *value_cols.values())
        .count()
    )
    # Add a zero-count null row per column so that every column is profiled, even if the table is empty.
    placeholder_df = create_small_df(
        df.sparkSession,
        ((n, 0) for n in range(len(unpivot_rows))),
        "place int, count bigint",
    )

    is_null = coalesce(
        *(when(isnotnull(name), False) for name in value_cols.values()), lit(True)
    )
    profile_df = (
        value_counts_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            coalesce(
                *(F.min(name).cast("string") for name in value_cols.values())
            ).alias("min_value"),
            coalesce(
                *(F.max(name).cast("string") for name in value_cols.values())
            ).alias("max_value"),
            F.max(length(value_cols["string"])).alias("max_length"),
        )
    )
    return profile_df.select(
        get(lit(df.columns), "place").alias("column_name"), "*"
    ).drop("place")


def conversion_losses(df: DataFrame, rules: TypeRules) -> DataFrame:
    """Count missing, unparseable and converted values per column with a rule, and report its most common failure."""
    names = [name for name in df.columns if name in rules]
    unpivot_rows = [
        {
            "column_name": lit(name),
            "is_missing": is_missing(name),
            "lost_text": when(is_unreadable(name, rules), column(name)),
        }
        for name in names
    ]
    outcomes_df = (
        df.select(_explode_rows(unpivot_rows))
        .groupBy("column_name", "is_missing", "lost_text")
        .count()
    )
    placeholder_df = create_small_df(df.sparkSession, zip(names), "column_name string")

    missing = col("is_missing")
    failed = col("lost_text").isNotNull()
    count = col("count")
    return (
        outcomes_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_or_zero(when(missing, count)).alias("missing_count"),
            sum_or_zero(when(failed, count)).alias("lost_count"),
            sum_or_zero(when(~missing & ~failed, count)).alias("converted_count"),
            F.min(when(failed, struct(-count, "lost_text")))["lost_text"].alias(
                "top_lost_text"
            ),
            F.max(when(failed, count).otherwise(0)).alias("top_lost_count"),
        )
    )


def find_duplicate_groups(df: DataFrame, rules: TypeRules) -> DataFrame:
    """Return duplicate rows after type conversion, with counts of ``copies`` and raw variants (``spellings``)."""
    columns = [column(name) for name in df.columns]
    raw_variants_df = (
        enforce_types(df, {}).groupBy(*columns).agg(F.count("*").alias("copies"))
    )
    return (
        enforce_types(raw_variants_df, rules)
        .groupBy(*columns)
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("spellings"))
        .filter("copies > 1")
    )


def find_conflicting_versions(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return duplicate non-null keys with their ``versions``, ``differing_columns`` and any ``aggregates``.

    ``df`` should be materialized. Keys are counted first, so only rows with duplicate keys are compared.
    A column differs if its min and max differ or if it is null in only some rows, so a key's rows never
    need to be collected in a single task.
    """

    def has_conflict(name: str) -> Column:
        value = column(name)
        return (F.min(value) != F.max(value)) | F.count(value).between(
            1, F.count("*") - 1
        )

    keyed_df = df.dropna(subset=list(keys))
    duplicate_keys_df = prepare_lookup_table(
        keyed_df.groupBy(*keys).count().filter("count > 1").drop("count")
    )
    differing_cols = concat_ws(
        ",",
        *(when(has_conflict(name), name) for name in df.columns if name not in keys),
    )
    return (
        keyed_df.join(duplicate_keys_df, list(keys), "left_semi")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("versions"),
            differing_cols.alias("differing_columns"),
            *aggregates,
        )
    )


def partition_key_skew(df: DataFrame, candidates: Sequence[Sequence[str]]) -> DataFrame:
    """Report the partition count and skew for each candidate list of partition columns."""
    names = list(dict.fromkeys(name for candidate in candidates for name in candidate))

    def build_partition_key(candidate: Sequence[str]) -> dict[str, Column]:
        values = {name: when(lit(name in candidate), column(name)) for name in names}
        return {"candidate": lit(",".join(candidate)), **values}

    base_counts_df = df.groupBy(*map(column, names)).agg(F.count("*").alias("_rows"))
    partitions_df = (
        base_counts_df.select(
            "_rows",
            _explode_rows([build_partition_key(candidate) for candidate in candidates]),
        )
        .groupBy("candidate", *map(column, names))
        .agg(F.sum("_rows").alias("_rows"))
    )
    # N rows yield at most about sqrt(2N) distinct partition sizes, so this histogram is always small.
    histogram_df = with_cumulative_counts(
        partitions_df.groupBy("candidate", "_rows").count(), ["candidate"], "_rows"
    )
    return histogram_df.groupBy("candidate").agg(
        F.sum("count").alias("partition_count"),
        F.min("_rows").alias("smallest_rows"),
        quantile("_rows", 50).alias("median_rows"),
        F.max("_rows").alias("largest_rows"),
        (F.max("_rows") / F.sum(col("_rows") * col("count"))).alias("largest_share"),
    )


def check_rules(
    df: DataFrame, rules: Mapping[str, Column], max_failed_percent: int = 1
) -> DataFrame:
    """Count the checked and failed rows for each rule in a single pass, and report whether it ``passed``.

    A rule is a boolean condition that evaluates to null for rows it does not apply to.
    """
    counts = [
        struct(
            lit(name).alias("rule_name"),
            F.count(condition).alias("checked_rows"),
            count_if(~condition).alias("failed_rows"),
        )
        for name, condition in rules.items()
    ]
    passed = col("failed_rows") * 100 <= col("checked_rows") * max_failed_percent
    return (
        df.agg(array(*counts).alias("counts"))
        .select(inline("counts"))
        .withColumn("passed", passed)
    )
