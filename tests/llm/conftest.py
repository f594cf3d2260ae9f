"""Spark session fixtures that expose batch-boundary bugs in the corpus operators."""

import pytest
from pyspark.sql import SparkSession

from wattledger.session import BROADCAST_LIMIT_BYTES, MIN_HOT_KEY_ROWS


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """A stress-test session that uses tiny Arrow batches, disables broadcast joins and splits every hot key."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_LIMIT_BYTES.name, "-1")
    session.conf.set(MIN_HOT_KEY_ROWS.name, "1")
    return session


@pytest.fixture(params=["spark", "strained_spark"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the `spark` and `strained_spark` sessions."""
    return request.getfixturevalue(request.param)
