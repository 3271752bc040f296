"""Crash-safe partition overwrites for Parquet tables.

Spark overwrites a partition by deleting its folder and moving a new one into place, so a crash between the two
steps would lose data. Here the new data is first staged in the table's hidden ``_rewrites`` folder. Once staging
completes, the change is committed, and if publishing is interrupted it resumes the next time the table is opened.
Files staged by a failed run are not cleaned up. Assumes a single writer at a time.

Rows for append-only partitions are written only once: their staged files are moved next to the existing files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from stagelake.functions.quoting import column
from stagelake.sources.file_io import FileRow, publish_file
from stagelake.sources.files import list_files, map_files
from stagelake.sources.locations import (
    exists,
    list_subfolders,
    hadoop_path,
    qualify_path,
    read_marker,
    write_marker,
)
from stagelake.sources.tables import (
    partition_columns,
    scan_parquet,
    scan_parquet_or_empty,
    read_merged_schema,
    write_empty_partitions,
    write_partitioned,
)


@dataclass(frozen=True)
class RewritableTable:
    """A Parquet table at ``location``, partitioned by the string column ``by``."""

    spark: SparkSession
    location: str
    schema: StructType
    by: str

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, schema: StructType, by: str
    ) -> RewritableTable:
        """Open a table, which may not exist yet, and recover any committed change that was not fully applied.

        ``schema`` is extended with any extra columns in the existing files, so a rewrite never drops a column.
        """
        cls(spark, location, schema, by)._recover()
        existing_schema = read_merged_schema(spark, location)
        if existing_schema.fields and partition_columns(spark, location) != [by]:
            raise ValueError(f"{location} is not partitioned by {by} alone")
        extra_fields = [
            field for field in existing_schema if field.name not in schema.names
        ]
        return cls(spark, location, StructType([*schema, *extra_fields]), by)

    def read(self) -> DataFrame:
        """Read the table. Columns missing from older files are null."""
        return scan_parquet_or_empty(self.spark, self.location, self.schema)

    def within(self, partitions: Collection[str | None]) -> Column:
        """Return a predicate that matches the given partitions and allows partition pruning."""
        predicate = column(self.by).isin(
            [value for value in partitions if value is not None]
        )
        return predicate | column(self.by).isNull() if None in partitions else predicate

    def has_applied(self, change_id: str) -> bool:
        """Return whether a change has been fully applied."""
        return exists(self.spark, self._applied_marker(change_id))

    def rewrite(
        self,
        partitions: Collection[str | None],
        df: DataFrame,
        change_id: str | None = None,
        append_df: DataFrame | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, truncating those that receive no rows.

        ``df`` may be derived from the table itself. Other partitions keep their existing files, and ``append_df``
        is appended to them. An invalid partition value in ``append_df`` fails the change before it is committed.
        """
        change_id = change_id or uuid.uuid4().hex
        staged = f"{self._staging}/{change_id}.{uuid.uuid4().hex}"
        if append_df is not None:
            write_partitioned(
                append_df, f"{staged}/added", [self.by], replace="nothing"
            )
        if partitions:
            df.write.parquet(f"{staged}/rows")
        manifest = {"partitions": list(partitions), "schema": df.schema.jsonValue()}
        write_marker(self.spark, f"{staged}/change.json", json.dumps(manifest))
        write_marker(self.spark, f"{staged}/decided")
        self._publish(staged, change_id)
        file_system, path = hadoop_path(self.spark, staged)
        file_system.delete(path, True)

    @property
    def _staging(self) -> str:
        return f"{self.location}/_rewrites/staged"

    def _applied_marker(self, change_id: str) -> str:
        return f"{self.location}/_rewrites/applied/{change_id}"

    def _recover(self) -> None:
        for attempt in list_subfolders(self.spark, self._staging):
            staged = f"{self._staging}/{attempt}"
            change_id = attempt.rpartition(".")[0]
            if exists(self.spark, f"{staged}/decided") and not self.has_applied(
                change_id
            ):
                self._publish(staged, change_id)

    def _publish(self, staged: str, change_id: str) -> None:
        manifest = json.loads(read_marker(self.spark, f"{staged}/change.json"))
        if partitions := manifest["partitions"]:
            self._replace(
                partitions,
                scan_parquet(
                    self.spark,
                    f"{staged}/rows",
                    StructType.fromJson(manifest["schema"]),
                ),
            )
        if exists(self.spark, f"{staged}/added"):
            self._move_in(f"{staged}/added")
        write_marker(self.spark, self._applied_marker(change_id))

    def _replace(self, partitions: Collection[str | None], df: DataFrame) -> None:
        write_partitioned(df, self.location, [self.by], replace="partitions")
        if empty_partitions := set(partitions) - self._partitions_of(df):
            write_empty_partitions(
                self.spark,
                self.location,
                self.schema,
                self.by,
                self.within(empty_partitions),
            )

    def _move_in(self, folder: str) -> None:
        """Move staged files into the table, preserving relative paths. A retry moves only the remaining files."""
        source, target = (
            qualify_path(self.spark, location) for location in (folder, self.location)
        )

        def move_file(file: FileRow) -> Iterator[FileRow]:
            target_path = target + file["path"].removeprefix(source)
            publish_file(file["path"], target_path)
            yield {"moved_to": target_path}

        map_files(
            list_files(self.spark, source).select("path"), move_file, "moved_to string"
        ).count()

    def _partitions_of(self, df: DataFrame) -> set[str | None]:
        return {value for (value,) in df.select(column(self.by)).distinct().collect()}
