"""Storage paths and catalog table names for the stages of a data lake."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from stagelake.sources.catalog import Database, table_name
from stagelake.sources.locations import child_path, qualify_path
from stagelake.sources.scratch import create_scratch_folder


class Lake:
    """A data lake's folder layout under a root path, and its catalog database."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = qualify_path(spark, root).rstrip("/")
        self.raw = f"{self.root}/raw"
        self.silver = f"{self.root}/silver"
        self.gold = f"{self.root}/gold"
        self.results = f"{self.root}/results"
        self.reports = f"{self.root}/reports"
        self.database = Database(spark, database, f"{self.root}/catalog")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the session's scratch space that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark), f"lake_{uuid.uuid4().hex}")

    def folder(self, stage: str, dataset: str) -> str:
        """Return a dataset's path: ``<root>/<stage>/<dataset>``."""
        return child_path(f"{self.root}/{stage}", dataset)

    def table(self, stage: str, dataset: str) -> str:
        """Return a dataset's qualified table name: ``<database>.<dataset>_<stage>``."""
        return f"{self.database.name}.{table_name(dataset, stage)}"

    def register(
        self,
        stage: str,
        dataset: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Register a dataset's Parquet folder with an explicit schema, and return the qualified table name."""
        table = table_name(dataset, stage)
        path = self.folder(stage, dataset)
        return self.database.register_table(
            table, path, schema, stage=stage, partition_by=partition_by
        )
