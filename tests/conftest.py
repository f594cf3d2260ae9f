"""Shared Spark session and archive fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.archives import generate_edge_case_feeds, write_archive
from wattledger.plans.lakehouse import Lakehouse
from wattledger.session import BROADCAST_LIMIT_BYTES, MIN_HOT_KEY_ROWS, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A session in a time zone with daylight saving time. Results must not depend on the session time zone."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark: SparkSession) -> SparkSession:
    """A session that forces large-data code paths by disabling broadcast joins and splitting every hot key."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_LIMIT_BYTES.name, "-1")
    session.conf.set(MIN_HOT_KEY_ROWS.name, "1")
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def any_scale(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the `spark` and `spark_at_scale` sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lakehouse:
    """An empty lakehouse."""
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def small_archive() -> str:
    """The smallest sample archive."""
    return _sample_archive_path("sf0.001")


@pytest.fixture(scope="session")
def medium_archive() -> str:
    """A sample archive with enough plants to train and score models."""
    return _sample_archive_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    """An edge-case archive with nulls, duplicates, ties and boundary values for every threshold."""
    return write_archive(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_feeds(seed=1)
    )


@pytest.fixture(scope="session")
def other_awkward_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A second edge-case archive, generated with a different seed."""
    return write_archive(
        tmp_path_factory.mktemp("other_awkward"), generate_edge_case_feeds(seed=2)
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    """An archive in which every dataset is empty."""
    return write_archive(tmp_path_factory.mktemp("empty"), {})


def _sample_archive_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample archive {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
