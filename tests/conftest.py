"""Shared test fixtures: a local Spark session and sample data directories."""

import os
from pathlib import Path

import pytest

from inkledger.session import session_builder
from tests.messy import generate_messy_tables
from tests.support import settings, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Listing a few dozen local directories on the driver is faster than launching a Spark job.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        # Use a time zone different from the host's to expose time zone dependencies.
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory) -> str:
    """Return a directory of small, deliberately dirty input tables."""
    return write_inputs(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and automatic broadcast joins so that small inputs execute like large ones."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, overrides):
        yield
