"""Quarantine invalid rows with a reason code instead of dropping them."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when

RejectConditions = dict[str, Column]
"""Reject conditions keyed by reason code. A condition that evaluates to null does not reject the row."""


def get_valid_rows(df: DataFrame, reject_conditions: RejectConditions) -> DataFrame:
    """Return the rows that match none of the reject conditions."""
    return df.filter(~reduce(or_, reject_conditions.values()).eqNullSafe(True))


def get_rejected_rows(
    df: DataFrame, reject_conditions: RejectConditions, source: str, timestamp: Column
) -> DataFrame:
    """Return rejected raw rows, once per matching condition, with `dq_reason`, `dq_source` and `dq_timestamp`."""
    reasons = array(
        *(when(condition, reason) for reason, condition in reject_conditions.items())
    )
    rejected_df = df.filter(reduce(or_, reject_conditions.values())).withColumn(
        "dq_reason", explode(reasons)
    )
    return rejected_df.dropna(subset="dq_reason").withColumns(
        {"dq_source": lit(source), "dq_timestamp": timestamp}
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with different schemas by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
