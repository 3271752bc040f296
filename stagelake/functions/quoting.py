"""Quoting and escaping for column names and string literals that come from input data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def sql_name(name: str) -> str:
    """Quote an identifier so that a header like ``net.amt`` is not parsed as a nested field."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Quote a string as a SQL literal. ``$`` is escaped because Spark would expand ``${...}``."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def column(value: Column | str) -> Column:
    """Return the top-level column with exactly this name, or the expression itself."""
    return col(sql_name(value)) if isinstance(value, str) else value
