"""Shared fixtures: a local Spark session and generated, edge-case, single-sale and empty feed datasets."""

import os
from functools import partial
from pathlib import Path

import pytest

from tests.made_up_feeds import (
    generate_edge_case_feeds,
    build_single_sale_feeds,
    write_feeds,
)
from tillstar import session

# Tuned for thousands of small jobs, which generate far more classes than they process rows.
_JVM_OPTIONS = "-XX:+UseParallelGC -Xms2g -Xmn768m -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.buffer.pageSize": "1m",
        # Scaled down to the test data so that AQE splits skewed partitions as it would on a cluster.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return session.build_session("local[*]", settings)


@pytest.fixture
def configured(spark):
    """Provide a context manager that temporarily overrides session settings."""
    return partial(session.configured, spark)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("awkward"), generate_edge_case_feeds())


@pytest.fixture(scope="session")
def single_sale_dir(tmp_path_factory) -> str:
    return write_feeds(
        tmp_path_factory.mktemp("single-sale"), build_single_sale_feeds()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"), {})
