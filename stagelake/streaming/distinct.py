"""Stream deduplication and idempotent appends."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from stagelake.functions.names import fingerprint
from stagelake.functions.quoting import column
from stagelake.operators.changes import rows_not_in
from stagelake.sources.locations import exists, write_marker
from stagelake.sources.scratch import materialize
from stagelake.sources.tables import scan_parquet_or_empty, write_partitioned
from stagelake.streaming.runtime import BatchHandler, StreamSettings


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()


def deduplicate_stream(stream: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop duplicate rows across the entire history of the stream.

    State holds only each row's SHA-256 fingerprint. Returns the ``keep`` columns, or all columns by default.

    Spark shuffles rows to the state store without partial aggregation, so all duplicates of a hot row would
    go to one task. To limit this skew, each task first deduplicates within each of its Arrow batches.
    """
    row_fingerprint = fingerprint(to_json(struct("*"))).alias("_fingerprint")
    fingerprinted_df = stream.select(
        row_fingerprint, *map(column, keep or stream.columns)
    )
    locally_deduped_df = fingerprinted_df.mapInArrow(
        _deduplicate_batches, fingerprinted_df.schema
    )
    return locally_deduped_df.dropDuplicates(["_fingerprint"]).drop("_fingerprint")


def make_idempotent_appender(
    spark: SparkSession, location: str, settings: StreamSettings, by: Sequence[str] = ()
) -> BatchHandler:
    """Return a handler that idempotently appends micro-batches from ``deduplicate_stream`` to a plain Parquet table.

    Each batch creates a marker before writing. If the marker already exists, the batch is a retry and
    appends only the rows missing from the table. First attempts append without reading the table.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        marker = f"{settings.checkpoint}/started/{batch_id}"
        if exists(spark, marker):
            existing_df = scan_parquet_or_empty(spark, location, batch_df.schema)
            new_df = rows_not_in(materialize(batch_df, spark), existing_df)
        else:
            write_marker(spark, marker)
            # Materialize first: stateful streams run without AQE, so they cannot split a skewed partition.
            new_df = materialize(batch_df, spark) if by else batch_df
        write_partitioned(new_df, location, by, replace="nothing")

    return append_batch
