"""Helpers for creating a Spark session, running concurrent jobs and building metrics DataFrames."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from typing import TypeVar

import pyarrow
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # A nightly run builds hundreds of query plans, so cache their generated code and skip call-site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be overridden in the Spark session config."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)
# Maximum measured in-memory size at which a lookup table is broadcast.
BROADCAST_LIMIT_BYTES = IntSetting("spark.wattledger.broadcastLimitBytes", 64 * 2**20)
# Keys with at most this many rows are never split as hot keys, regardless of their share of all rows.
MIN_HOT_KEY_ROWS = IntSetting("spark.wattledger.minHotRows", 100_000)


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with adaptive query execution, which the joins rely on to split skewed keys."""
    builder = SparkSession.builder.appName("wattledger").config(
        map=SESSION_DEFAULTS | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently and return their results in submission order.

    All jobs finish before the first failure is raised, so no writes are still in progress
    when the caller sees the error.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def create_metrics_df(
    spark: SparkSession, metrics: Sequence[Mapping[str, object]], ddl: str
) -> DataFrame:
    """Create a DataFrame with one row of metrics per load, using the schema in `ddl`."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(list(metrics), to_arrow_schema(schema)), schema
    )
