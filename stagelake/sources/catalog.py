"""Manage stage tables in the Spark catalog. Tables are external, so the catalog never owns or modifies files."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from stagelake.functions.paths import partition_value, path_segment
from stagelake.functions.quoting import sql_name, sql_string_literal
from stagelake.sources.locations import list_subfolders, qualify_path
from stagelake.sources.tables import create_small_df

COLUMN_DESCRIPTION_SCHEMA = (
    "position int, column_name string, data_type string, is_partition boolean"
)

_DEFINITION_PROPERTY = "stagelake.definition"


def _sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def table_name(dataset: str, stage: str) -> str:
    """Return ``<dataset>_<stage>`` in lowercase, replacing characters invalid in table names with ``_``."""
    return re.sub("[^a-z0-9]", "_", f"{dataset}_{stage}".lower())


def table_names(datasets: Iterable[str], stage: str) -> dict[str, str]:
    """Map each dataset to its table name, adding a hash to names that would collide."""
    base_names = {dataset: table_name(dataset, stage) for dataset in datasets}
    name_counts = Counter(base_names.values())
    return {
        dataset: (
            name
            if name_counts[name] == 1
            else table_name(f"{dataset}_{_sha256_hex(dataset)[:8]}", stage)
        )
        for dataset, name in base_names.items()
    }


def _format_sql_properties(properties: Mapping[str, str]) -> str:
    return (
        "("
        + ", ".join(
            f"{sql_string_literal(key)} = {sql_string_literal(value)}"
            for key, value in properties.items()
        )
        + ")"
    )


def _build_table_ddl(
    location: str,
    schema: StructType | str,
    file_format: str,
    options: Mapping[str, str] | None,
    partition_by: Sequence[str],
) -> str:
    """Build the DDL clauses that follow the table name in ``CREATE TABLE``."""
    columns_ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
    clauses = [
        f"({columns_ddl})",
        f"USING {file_format}",
        f"LOCATION {sql_string_literal(location)}",
    ]
    if options:
        clauses.append(f"OPTIONS {_format_sql_properties(options)}")
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(map(sql_name, partition_by))})")
    return " ".join(clauses)


@dataclass(frozen=True)
class Database:
    """A catalog database, created (at ``location``, if given) when its first table is registered."""

    spark: SparkSession
    name: str
    location: str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise ValueError(
                f"a database name has only letters, digits and _, unlike {self.name!r}"
            )

    def _create(self) -> None:
        location_clause = (
            f" LOCATION {sql_string_literal(qualify_path(self.spark, self.location))}"
            if self.location
            else ""
        )
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name}{location_clause}")

    def _forget(self, qualified_name: str) -> None:
        table_type = self.spark.catalog.getTable(qualified_name).tableType
        if table_type not in ("EXTERNAL", "VIEW"):
            raise ValueError(
                f"{qualified_name} is not an external table; replacing it could delete its data"
            )
        self.spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {qualified_name}"
        )

    def register_table(
        self,
        table: str,
        location: str,
        schema: StructType | str,
        *,
        stage: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> str:
        """Register existing files as an external table with the given schema and return its qualified name.

        All partitions in storage are recovered. Re-registering picks up new files and partitions but
        keeps the entries for deleted ones. Spark cannot change a column's type in place, so the table is
        dropped and recreated if its definition changes.
        """
        self._create()
        catalog = self.spark.catalog
        qualified_name = f"{self.name}.{table}"
        ddl = _build_table_ddl(
            qualify_path(self.spark, location),
            schema,
            file_format,
            options,
            partition_by,
        )
        properties = {"stage": stage, _DEFINITION_PROPERTY: _sha256_hex(ddl)}

        table_exists = catalog.tableExists(qualified_name)
        if (
            table_exists
            and properties.items()
            <= table_properties(self.spark, qualified_name).items()
        ):
            catalog.refreshTable(qualified_name)
        else:
            if table_exists:
                self._forget(qualified_name)
            self.spark.sql(
                f"CREATE TABLE {qualified_name} {ddl} TBLPROPERTIES {_format_sql_properties(properties)}"
            )
        if partition_by:
            catalog.recoverPartitions(qualified_name)
        return qualified_name

    def register_view(self, table: str, query: str, *, stage: str) -> str:
        """Register a query as a view, replacing any previous definition, and return its qualified name."""
        self._create()
        qualified_name = f"{self.name}.{table}"
        if self.spark.catalog.tableExists(
            qualified_name
        ) and _DEFINITION_PROPERTY in table_properties(self.spark, qualified_name):
            self._forget(qualified_name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_name} TBLPROPERTIES {_format_sql_properties({'stage': stage})} AS {query}"
        )
        return qualified_name


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    """Return a table's properties, including its ``stage``."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """Return a table's column metadata from the catalog, with 1-based positions."""
    columns = enumerate(spark.catalog.listColumns(table), start=1)
    rows = [
        (position, column.name, column.dataType, column.isPartition)
        for position, column in columns
    ]
    return create_small_df(spark, rows, COLUMN_DESCRIPTION_SCHEMA)


def list_partitions(
    spark: SparkSession, table: str, partition_by: Sequence[str]
) -> DataFrame:
    """Return each registered partition's ``folder``, relative to the table, and its values as strings."""
    partition_values = [
        partition_value(substring_index(path_segment("folder", depth), "=", -1)).alias(
            name
        )
        for depth, name in enumerate(partition_by)
    ]
    return (
        spark.sql(f"SHOW PARTITIONS {table}")
        .toDF("folder")
        .select("folder", *partition_values)
    )


def attach_new_partitions(
    spark: SparkSession, table: str, location: str, partition_col: str
) -> None:
    """Add unregistered ``partition_col=value`` directories to a table without listing any partition's files."""
    existing_partitions = {
        folder for (folder,) in spark.sql(f"SHOW PARTITIONS {table}").collect()
    }
    new_partitions = (
        name
        for name in list_subfolders(spark, location)
        if name.startswith(f"{partition_col}=") and name not in existing_partitions
    )
    clauses = [
        f"PARTITION ({sql_name(partition_col)} = {sql_string_literal(unquote(name.partition('=')[2]))})"
        f" LOCATION {sql_string_literal(qualify_path(spark, f'{location}/{name}'))}"
        for name in new_partitions
    ]
    if clauses:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(clauses)}")
    spark.catalog.refreshTable(table)


def query_tables(
    spark: SparkSession, sql: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run SQL on catalog tables. ``parameters`` are bound to ``:name`` markers, never interpolated as SQL."""
    return spark.sql(sql, args=dict(parameters) if parameters else None)
