"""Streaming jobs that incrementally update the silver and gold tables."""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from stagelake import sales
from stagelake.plans.extract import failed_urls, ingest_raw, open_landed_files
from stagelake.plans.gold import BY_COUNTRY
from stagelake.plans.incremental import (
    get_keyed_updates,
    merge_versions,
    quarantine_keyless_updates,
)
from stagelake.plans.lake import Lake
from stagelake.sources.catalog import attach_new_partitions
from stagelake.sources.locations import read_marker, write_marker
from stagelake.sources.rewrites import RewritableTable
from stagelake.sources.tables import write_parquet
from stagelake.sources.web import Web
from stagelake.streaming.distinct import make_idempotent_appender, deduplicate_stream
from stagelake.streaming.runtime import StreamSettings, read_parquet_stream, start


def stream_silver(
    raw_df: DataFrame, silver: str, settings: StreamSettings
) -> StreamingQuery:
    """Cast incoming sales rows, deduplicate them across micro-batches and append them to ``silver``."""
    deduplicated_df = deduplicate_stream(sales.cast_sales(raw_df))
    return start(
        deduplicated_df,
        make_idempotent_appender(raw_df.sparkSession, silver, settings),
        settings,
    )


def stream_upsert_gold(
    updates: DataFrame, gold: str, rejected_path: str, settings: StreamSettings
) -> StreamingQuery:
    """Upsert the latest version of each order line into ``gold``, along with its ``deliveries`` count.

    The target table holds all state. Rows missing the line key are quarantined in ``<rejected_path>/batch=<id>``.
    """
    spark = updates.sparkSession

    def prepare_updates(df: DataFrame) -> DataFrame:
        return get_keyed_updates(df).withColumn("deliveries", lit(1).cast("bigint"))

    table = RewritableTable.open(
        spark, gold, prepare_updates(updates).schema, sales.PARTITION_COLUMN
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_keyless_updates(batch_df, f"{rejected_path}/batch={batch_id}")
        # Batch ids restart with every new checkpoint, so qualify them with the query id from its metadata.
        query_id = json.loads(read_marker(spark, f"{settings.checkpoint}/metadata"))[
            "id"
        ]
        merge_versions(
            table,
            prepare_updates(batch_df),
            sales.LINE_KEY,
            sales.VERSION_COLUMNS,
            counter="deliveries",
            change_id=f"{query_id}-{batch_id}",
        )

    return start(updates, upsert_batch, settings)


def _unpack_archives(
    downloads: DataFrame,
    raw: str,
    rejected_path: str,
    output_path: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Run the extract job on each micro-batch and append the cleaned rows to ``output_path``."""

    def unpack_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Land each batch in its own folder to avoid listing and scanning files from earlier batches.
        batch_raw_path = f"{raw}/batch={batch_id}"
        outcomes = ingest_raw(batch_df, batch_raw_path, Web(responses=batch_df))
        write_parquet(failed_urls(outcomes), f"{rejected_path}/batch={batch_id}")
        cleaned_df = sales.clean_sales(
            open_landed_files(outcomes, batch_raw_path).table(sales.COLUMNS)
        )
        cleaned_df.write.mode("append").parquet(output_path)

    return start(downloads, unpack_batch, settings)


def _publish_new_rows(
    input_path: str, lake: Lake, dataset: str, settings: StreamSettings
) -> StreamingQuery:
    """Deduplicate the cleaned rows, append them to gold and register new partitions in the catalog."""
    gold_path = lake.folder("gold", dataset)
    append_batch = make_idempotent_appender(lake.spark, gold_path, settings, BY_COUNTRY)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df, batch_id)
        attach_new_partitions(
            lake.spark, lake.table("gold", dataset), gold_path, sales.PARTITION_COLUMN
        )

    return start(
        deduplicate_stream(read_parquet_stream(lake.spark, input_path, sales.SCHEMA)),
        publish_batch,
        settings,
    )


def stream_archives_to_gold(
    downloads: DataFrame,
    lake: Lake,
    settings: StreamSettings,
    dataset: str = sales.DATASET,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Unpack, clean and publish incoming downloads as the table ``<dataset>_gold``.

    ``downloads`` must have ``url``, ``http_status`` and ``body`` columns, with URLs unique within a micro-batch.
    URLs that produce no files are recorded with the reason in ``<reports>/<dataset>/rejected_archives``.

    Returns two streaming queries. The first unpacks and cleans, staging its rows in the checkpoint folder. The
    second deduplicates and publishes the staged rows, so the first can safely reprocess a batch.
    """
    staging_path = f"{settings.checkpoint}/cleaned"
    for folder in (staging_path, lake.folder("gold", dataset)):
        write_marker(lake.spark, f"{folder}/_SUCCESS")
    lake.register("gold", dataset, sales.SCHEMA, BY_COUNTRY)

    rejected_path = f"{lake.folder('reports', dataset)}/rejected_archives"
    unpack_settings = replace(settings, checkpoint=f"{settings.checkpoint}/unpack")
    unpack_query = _unpack_archives(
        downloads,
        lake.folder("raw", dataset),
        rejected_path,
        staging_path,
        unpack_settings,
    )
    if not settings.interval:
        unpack_query.awaitTermination()
    publish_settings = replace(settings, checkpoint=f"{settings.checkpoint}/publish")
    return unpack_query, _publish_new_rows(
        staging_path, lake, dataset, publish_settings
    )
