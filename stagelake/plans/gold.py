"""Gold layer output layouts for cleaned data. None of them aggregates or filters rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import floor, format_string, month, spark_partition_id, year

from stagelake import sales
from stagelake.operators.ranking import add_global_row_number
from stagelake.plans.lake import Lake
from stagelake.plans.silver import dataset_folder
from stagelake.sources.locations import require_disjoint_paths
from stagelake.sources.tables import scan_parquet, read_merged_schema, write_partitioned

BY_COUNTRY = (sales.PARTITION_COLUMN,)

# Spark only pads part numbers to five digits. Grouping by a power of ten keeps their width equal within a folder.
FILES_PER_FOLDER = 10_000


def build_gold(
    spark: SparkSession,
    raw_file_name: str,
    source: str,
    target: str,
    by: Sequence[str] = BY_COUNTRY,
) -> DataFrame:
    """Write a dataset from the silver stage ``source`` to ``target``, partitioned by country by default.

    Overwrites the entire dataset folder, removing partitions that are no longer in the data. Returns the
    written table with the merged schema of all silver files.
    """
    silver_path = dataset_folder(source, raw_file_name)
    gold_path = dataset_folder(target, raw_file_name)
    require_disjoint_paths(spark, silver_path, gold_path)
    silver_df = scan_parquet(
        spark, silver_path, read_merged_schema(spark, silver_path) or None
    )
    write_partitioned(silver_df, gold_path, by)
    return scan_parquet(spark, gold_path, silver_df.schema)


def publish_gold(
    df: DataFrame,
    lake: Lake,
    dataset: str = sales.DATASET,
    by: Sequence[str] = BY_COUNTRY,
) -> str:
    """Overwrite a dataset's gold table with ``df``, register it with that schema and return the table name."""
    write_partitioned(df, lake.folder("gold", dataset), by)
    return lake.register("gold", dataset, df.schema, by)


def repartition_by_period(df: DataFrame, target: str) -> DataFrame:
    """Overwrite ``target`` with ``df`` partitioned by ``order_year`` and ``order_month``; return the table."""
    period_df = df.withColumns(
        {"order_year": year("order_date"), "order_month": month("order_date")}
    )
    write_partitioned(period_df, target, ["order_year", "order_month"])
    return scan_parquet(df.sparkSession, target, period_df.schema)


def export_sorted(df: DataFrame, target: str, order: Sequence[Column]) -> DataFrame:
    """Overwrite ``target`` with rows sorted by ``order`` across files in path order, adding a ``position`` column."""
    numbered_df = add_global_row_number(df, order)
    file_group = format_string("%06d", floor(spark_partition_id() / FILES_PER_FOLDER))
    sorted_df = numbered_df.withColumn("file_group", file_group).sortWithinPartitions(
        "file_group", "position"
    )
    sorted_df.write.partitionBy("file_group").option(
        "partitionOverwriteMode", "static"
    ).parquet(target, "overwrite")
    return scan_parquet(df.sparkSession, target, numbered_df.schema)
