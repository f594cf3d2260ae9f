"""Approximate aggregates computed from fixed-size sketches.

Global sketches are merged in two stages, so that no single task receives a sketch from every other task.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
)

from wattledger.functions.columns import alias_columns

_NUM_TASK_GROUPS = 256


def approx_quantiles(
    df: DataFrame,
    key_col: str,
    value_col: str,
    ranks: Mapping[str, float],
    sketch_size: int = 1000,
) -> DataFrame:
    """Return the exact `count` and approximate quantiles of a double column per key, and overall under a null key.

    Args:
        df: Rows with a non-null key and value.
        ranks: The quantile ranks to estimate, from 0 to 1, keyed by output column.
        sketch_size: The `k` of the KLL sketches. At 1000, the rank error rarely reaches 0.3 percent.
    """
    per_key_df = df.groupBy(key_col).agg(
        kll_sketch_agg_double(value_col, sketch_size).alias("sketch")
    )
    merged_sketch = kll_merge_agg_double("sketch", sketch_size).alias("sketch")
    null_key = lit(None).cast(df.schema[key_col].dataType).alias(key_col)
    overall_df = (
        per_key_df.groupBy(_task_group_id())
        .agg(merged_sketch)
        .groupBy(null_key)
        .agg(merged_sketch)
    )
    quantile_exprs = {
        name: kll_sketch_get_quantile_double("sketch", lit(rank))
        for name, rank in ranks.items()
    }
    return per_key_df.union(overall_df).select(
        key_col,
        kll_sketch_get_n_double("sketch").alias("count"),
        *alias_columns(quantile_exprs)
    )


def approx_frequent_items(df: DataFrame, item: Column, min_support: float) -> DataFrame:
    """Return each string `item` with a frequency of at least `min_support`, its estimated `count` and the exact `total`.

    `min_support` is a fraction of all rows. The count error is below a quarter of that threshold, so no
    frequent item is missed and no item below half the threshold is returned.
    """
    top_k = lit(math.ceil(2 / min_support))
    max_items_tracked = lit(math.ceil(20 / min_support))
    sketch = call_function("approx_top_k_accumulate", item, max_items_tracked)
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    partials_df = df.groupBy(_task_group_id()).agg(
        sketch.alias("sketch"), count("*").alias("total")
    )
    # Group by a constant so that empty tasks produce no sketch. Spark cannot serialize an empty one.
    overall_df = partials_df.groupBy(lit("all")).agg(
        merged_sketch.alias("sketch"), F.sum("total").alias("total")
    )
    top_items_df = overall_df.select(
        inline(call_function("approx_top_k_estimate", col("sketch"), top_k)), "total"
    )
    return top_items_df.filter(col("count") >= col("total") * min_support * 0.75)


def _task_group_id() -> Column:
    return spark_partition_id() % _NUM_TASK_GROUPS
