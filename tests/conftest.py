"""Shared Spark session and dataset fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

from pantrylake.session import build_session
from pantrylake.sources.store import Store
from tests.support import write_dataset

SPARK_CONFIG = {
    # Retry failed tasks, as a cluster would.
    "spark.master": "local[4,2]",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
    # Results must not depend on the session time zone, so test in one with daylight saving time.
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("pantrylake-tests", SPARK_CONFIG)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A dataset of about 8,000 products."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """A dataset of about 80,000 products, large enough that sketches become approximate."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A dataset whose tables have no rows."""
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
