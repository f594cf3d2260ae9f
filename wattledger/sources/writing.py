"""Write a DataFrame to a new Parquet folder and collect metrics in the same pass."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

from wattledger.functions.columns import alias_columns

Metrics = dict[str, Any]

# Options that reduce file size. Parquet v2 uses delta encoding, which avoids repeating shared ID prefixes.
PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def write_measured(
    df: DataFrame,
    path: str,
    metric_exprs: dict[str, Column],
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> Metrics:
    """Write the DataFrame and return its metrics: the row count under `rows`, plus the given aggregates.

    The aggregates are observed in the write stage, where Spark counts each partition exactly once
    even if its task is retried. The path must not already exist.
    """
    observation = Observation()
    observed_df = df.observe(
        observation, count("*").alias("rows"), *alias_columns(metric_exprs)
    )
    observed_df.write.options(**(options or {})).partitionBy(*partition_by).parquet(
        path
    )
    return observation.get
