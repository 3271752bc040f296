"""Data cleaning steps: normalize column names, enforce types and deduplicate."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, when

from stagelake.functions.conversion import empty_to_null
from stagelake.functions.quoting import column

Conversion = Callable[[Column], Column]

TypeRules = Mapping[str, Conversion]
"""Maps a normalized column name to the conversion applied to its string values."""


def normalize_name(name: str) -> str:
    """Replace each space with ``_`` and lowercase the name, without trimming it."""
    return name.replace(" ", "_").lower()


def normalize_names(df: DataFrame) -> DataFrame:
    """Normalize every column name. Raises ``ValueError`` if the normalized names collide."""
    names = [normalize_name(name) for name in df.columns]
    name_counts = Counter(names)
    collisions = [
        original for original, name in zip(df.columns, names) if name_counts[name] > 1
    ]
    if collisions:
        raise ValueError(f"column names clash once normalized: {collisions}")
    return df.toDF(*names)


@lru_cache(maxsize=256)
def _cached_conversion(name: str, conversion: Conversion) -> Column:
    """Build and cache a conversion expression to avoid repeating its JVM calls for every micro-batch."""
    return conversion(column(name))


def enforce_types(df: DataFrame, rules: TypeRules) -> DataFrame:
    """Convert string columns according to ``rules``, preserving all rows and the column order.

    Empty and unparseable strings become null. Columns without a rule and non-string columns
    keep their type, and rules for absent columns are ignored.
    """

    def convert_column(name: str, data_type: str) -> Column:
        if data_type != "string":
            return column(name)
        return _cached_conversion(name, rules.get(name, empty_to_null)).alias(name)

    return df.select(
        *(convert_column(name, data_type) for name, data_type in df.dtypes)
    )


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Remove duplicate rows, treating nulls as equal.

    Each task deduplicates locally before the shuffle, so a heavily duplicated row does not cause skew.
    """
    return df.distinct()


def clean(df: DataFrame, rules: TypeRules) -> DataFrame:
    """Normalize names, enforce types and deduplicate, in that order, so ``1/5/2014`` matches ``01/05/2014``."""
    return drop_duplicates(enforce_types(normalize_names(df), rules))


def is_missing(name: str) -> Column:
    """Check whether a string column's value is null or empty."""
    return empty_to_null(name).isNull()


def is_unreadable(name: str, rules: TypeRules) -> Column:
    """Check whether a column holds a non-empty string that its rule converts to null."""
    return ~is_missing(name) & _cached_conversion(name, rules[name]).isNull()


def bad_columns(
    names: Sequence[str], rules: TypeRules, required: Sequence[str] = ()
) -> Column:
    """Return the comma-separated names of columns that are unparseable, or required but missing."""

    def is_invalid(name: str) -> Column:
        if name not in rules:
            return is_missing(name)
        return (
            _cached_conversion(name, rules[name]).isNull()
            if name in required
            else is_unreadable(name, rules)
        )

    checked_cols = [name for name in names if name in rules or name in required]
    return concat_ws(",", *(when(is_invalid(name), name) for name in checked_cols))
