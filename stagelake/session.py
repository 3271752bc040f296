"""Build a SparkSession tuned for the jobs. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow ANSI double-quoted identifiers, as in FROM "sales_gold".
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

HEADER_WARNINGS_LOGGER = "org.apache.spark.sql.catalyst.csv.CSVHeaderChecker"


def _local_settings(cores: int) -> dict[str, str]:
    """Return low-overhead local settings. Spark's defaults, such as 200 shuffle partitions, assume a cluster."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        # Share one class loader across sessions and enlarge the cache so generated code is compiled once.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # The Spark UI is disabled, so skip formatting query plans for it.
        "spark.sql.ui.explainMode": "simple",
    }


def _silence_header_warnings(spark: SparkSession) -> None:
    """Suppress the CSV header warning that Spark logs for each landed file read as whole lines."""
    log4j = spark._jvm.org.apache.logging.log4j
    log4j.core.config.Configurator.setLevel(HEADER_WARNINGS_LOGGER, log4j.Level.ERROR)


def build_session(
    app_name: str = "stagelake",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session on the ``spark-submit`` master, or in local mode if ``local_cores`` is set."""
    local_conf = _local_settings(local_cores) if local_cores else {}
    conf = {**SETTINGS, **local_conf, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    _silence_header_warnings(spark)
    return spark
