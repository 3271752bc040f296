"""Helpers for reading file streams and starting streaming queries."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stagelake.operators.partitioning import target_task_count
from stagelake.sources.locations import list_subfolders, escape_glob, write_marker
from stagelake.sources.scratch import scratch_scope

BatchHandler = Callable[[DataFrame, int], None]

# A micro-batch rewrites every state bucket it touches, so small batches work best with many small buckets.
# Replay batches touch all buckets, so a replay uses just enough to keep each small relative to a task's input.
STATE_BUCKETS = 1 << 16
_REPLAY_BUCKETS_PER_TASK = 256

_STATE_SETTINGS = {
    # Chained stateful operators only drop late rows when there is a watermark, and these streams have none.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming query. Restarting with the same ``checkpoint`` folder resumes the query.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped; otherwise it processes the
    available data and terminates. ``state_partitions`` defaults to the session's shuffle partitions.
    ``state_buckets`` is the number of state store entries for order line versions; size it for at most a few
    thousand lines per bucket. Both are fixed on the first run.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None
    state_buckets: int = STATE_BUCKETS


def get_or_init_state_buckets(spark: SparkSession, settings: StreamSettings) -> int:
    """Return the checkpoint's bucket count, saving ``state_buckets`` on the first run.

    A different count would hash keys to buckets that do not hold their state.
    """
    buckets_path = f"{settings.checkpoint}/buckets"
    if not list_subfolders(spark, buckets_path):
        write_marker(spark, f"{buckets_path}/{settings.state_buckets}/_SUCCESS")
    (num_buckets,) = list_subfolders(spark, buckets_path)
    return int(num_buckets)


def read_parquet_stream(
    spark: SparkSession,
    input_path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(escape_glob(input_path))


def replay_as_stream(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    folder: str,
    batches: int = 3,
) -> tuple[DataFrame, StreamSettings]:
    """Replay a stored Parquet table as a stream of several micro-batches, as in a backfill.

    The file source reads whole files, so a table with too few is first split into more files under ``folder``.
    Returns the stream and settings sized for the table, with a checkpoint in that folder.
    """
    reader = spark.read.schema(schema)
    source_df = reader.parquet(escape_glob(location))
    num_tasks = max(
        spark.sparkContext.defaultParallelism, source_df.rdd.getNumPartitions()
    )
    if len(source_df.inputFiles()) < batches:
        location = f"{folder}/inbox"
        rows_per_file = math.ceil(source_df.count() / (num_tasks * batches))
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(location)
        source_df = reader.parquet(escape_glob(location))
    stream_df = read_parquet_stream(
        spark, location, schema, math.ceil(len(source_df.inputFiles()) / batches)
    )
    partitions = min(num_tasks, target_task_count(spark))
    buckets = num_tasks * _REPLAY_BUCKETS_PER_TASK
    return stream_df, StreamSettings(
        f"{folder}/checkpoint", state_partitions=partitions, state_buckets=buckets
    )


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start(
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``batch_handler``, which must be idempotent.

    The query copies the session configuration on start, so the original values are restored afterwards.
    """
    spark = stream_df.sparkSession

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            batch_handler(batch_df, batch_id)

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch_with_cleanup)
        .trigger(**trigger)
    )
    state_settings = dict(_STATE_SETTINGS)
    if settings.state_partitions:
        state_settings["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
    with _override_spark_conf(spark, state_settings):
        return writer.option("checkpointLocation", settings.checkpoint).start()
