import os
from pathlib import Path

import pytest

from stagelake.plans.lake import Lake
from stagelake.session import build_session
from tests import odd_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Retry a failed task once to mimic task retries on a cluster.
        "spark.master": "local[4, 2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        # Skip the JVM's slow C2 JIT compiler, which does not pay off for hundreds of short jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("stagelake-tests", local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def tables(sample_tables, tmp_path_factory) -> str:
    """Return a directory containing the sample tables plus handwritten edge-case rows."""
    tables_dir = tmp_path_factory.mktemp("tables")
    odd_rows.write_tables(sample_tables, tables_dir)
    return str(tables_dir)


@pytest.fixture
def lake(spark) -> Lake:
    return Lake.scratch(spark)


@pytest.fixture
def configure(spark):
    """Override the session configuration for one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
