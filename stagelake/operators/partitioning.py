"""Partitioning and concurrency helpers for workloads where row size is a poor proxy for processing cost."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stagelake.functions.quoting import column

_TASKS_PER_CORE = 4
_CONCURRENT_JOBS = 8

Result = TypeVar("Result")


def target_task_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, clamped to between 1 and ``_TASKS_PER_CORE`` tasks per core.

    With dynamic allocation there is no upper bound, because pending tasks trigger more executors.
    """
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dynamic_allocation_enabled = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return (
        num_tasks
        if dynamic_allocation_enabled
        else min(num_tasks, _TASKS_PER_CORE * num_cores)
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows that are small but expensive to process, such as URLs, across the cluster.

    The partition count is explicit because AQE would otherwise coalesce so little data into one partition.
    """
    return df.repartition(target_task_count(df.sparkSession), *map(column, keys))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's ``spark.sql.files.maxPartitionBytes`` setting in bytes."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently so that small jobs can use the cores that large ones leave idle."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
