"""Registry of queries by name, with equivalent DuckDB SQL where available."""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib import resources
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from stagelake.queries import (
    catalog,
    estimates,
    files,
    ingestion,
    quality,
    reports,
    stages,
    steps,
    streams,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPIC_MODULES = (
    ingestion,
    stages,
    catalog,
    files,
    quality,
    reports,
    updates,
    streams,
    estimates,
    steps,
)

_SQL_FOLDER = resources.files("stagelake.queries") / "sql"

# Shared CTEs in sql/shared, in dependency order: each may reference those before it.
_SHARED_RELATIONS = (
    "typed_rows",
    "typed_sales",
    "typed_updates",
    "silver",
    "current_lines",
    "merged_gold",
    "csv_lines",
    "csv_headers",
    "csv_cells",
    "raw_columns",
    "stored_files",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the topic modules, keyed by name."""
    return {
        name: function
        for module in TOPIC_MODULES
        for name, function in vars(module).items()
        if isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def list_queries_with_sql() -> list[str]:
    """Return the names of the queries supported by ``equivalent_sql``."""
    return [name for name in all_queries() if (_SQL_FOLDER / f"{name}.sql").is_file()]


def equivalent_sql(name: str) -> str:
    """Build a single DuckDB statement over the input tables that returns the same rows as the named query."""
    statement = (_SQL_FOLDER / f"{name}.sql").read_text("utf-8")
    ctes: list[str] = []
    for relation in reversed(_SHARED_RELATIONS):
        if re.search(rf"\b{relation}\b", " ".join([statement, *ctes])):
            cte_sql = (_SQL_FOLDER / "shared" / f"{relation}.sql").read_text("utf-8")
            ctes.insert(0, f"{relation} AS (\n{cte_sql})")
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )
