"""Sigma clipping: iteratively remove outliers until none remain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, sqrt, when

from wattledger.functions import exact
from wattledger.functions.columns import all_not_null
from wattledger.operators.joins import skew_safe_join
from wattledger.operators.quarantine import union_by_name
from wattledger.sources.scratch import Saved

# Prevents floating-point error from clipping a value that lies exactly on the threshold.
_BOUNDARY_TOLERANCE_FACTOR = 1 + 1e-12
_SHRINK_FACTOR = 20


def sigma_clip(df: DataFrame, key: str, value_col: str, sigmas: float) -> DataFrame:
    """Iteratively remove values more than `sigmas` population standard deviations from their key's mean.

    Values are aggregated into a histogram once. Each iteration then aggregates the remaining bins of
    the keys that still have outliers, so no task has to hold all of a key's values. Once most of the
    histogram belongs to converged keys, the remaining bins are checkpointed as a smaller histogram.

    Args:
        value_col: A column with at most four decimal places, between -300,000 and 300,000.

    Returns:
        One row per key with the number of input `values` and of `kept` values, the number of `rounds`
        that removed outliers, and the final `mean` and `stddev`.
    """
    has_outliers = ~(
        _is_within_sigmas("lowest", sigmas) & _is_within_sigmas("highest", sigmas)
    )
    is_inlier = col("ticks").between(col("lowest"), col("highest")) & _is_within_sigmas(
        "ticks", sigmas
    )
    scaled_value = exact.to_fixed_point(value_col).cast("long").alias("ticks")
    histogram = Saved(
        df.filter(all_not_null(key, value_col))
        .groupBy(key, scaled_value)
        .agg(F.count("*").alias("copies"))
    )

    converged: list[DataFrame] = []
    remaining = histogram.rows
    input_count = F.sum("copies")
    while True:
        stats = Saved(
            _compute_histogram_stats(remaining, key, input_count),
            open_bars=F.sum(when(has_outliers, col("bars"))),
        )
        converged.append(
            stats.rows.filter(~has_outliers).withColumn("rounds", lit(len(converged)))
        )
        if not stats.figures["open_bars"]:
            break
        inliers = skew_safe_join(
            histogram.rows.drop("values"),
            stats.rows.filter(has_outliers),
            [key],
            "inner",
            is_inlier,
        )
        remaining = inliers.select(key, "ticks", "copies", "values")
        input_count = F.max("values")
        if stats.figures["open_bars"] * _SHRINK_FACTOR < histogram.figures["rows"]:
            previous_histogram = histogram
            histogram = Saved(remaining)
            previous_histogram.release()
            remaining = histogram.rows
    histogram.release()

    mean = (col("pivot") + col("offset")) / exact.FIXED_POINT_SCALE
    stddev = col("stddev") / exact.FIXED_POINT_SCALE
    return union_by_name(converged).select(
        key, "values", "kept", "rounds", mean.alias("mean"), stddev.alias("stddev")
    )


def _compute_histogram_stats(
    histogram: DataFrame, key: str, input_count: Column
) -> DataFrame:
    """Compute each key's min, max, mean (`pivot` plus `offset`) and standard deviation in fixed-point units.

    The sums are exact and are centred on the integer part of the mean before being cast to double,
    so the standard deviation avoids catastrophic cancellation and is exactly 0 for identical values.
    """
    scaled_value = col("ticks")
    sums = histogram.groupBy(key).agg(
        input_count.alias("values"),
        F.sum("copies").alias("kept"),
        F.count("*").alias("bars"),
        F.min("ticks").alias("lowest"),
        F.max("ticks").alias("highest"),
        _exact_weighted_sum(scaled_value).alias("total"),
        _exact_weighted_sum(scaled_value * scaled_value).alias("squares"),
    )
    count, total = col("kept"), col("total")
    pivot = exact.integer_divide(total, count)
    remainder = total % count
    offset = remainder.cast("double") / count
    mean_square = (col("squares") - pivot * (total + remainder)).cast("double") / count
    moments = {
        "pivot": pivot,
        "offset": offset,
        "stddev": sqrt(mean_square - offset * offset),
    }
    return sums.withColumns(moments).drop("total", "squares")


def _exact_weighted_sum(value: Column) -> Column:
    """Sum `value` times `copies` in 16-bit chunks to avoid long overflow; far cheaper than summing decimals."""
    total = F.sum(shiftright(value, 48) * col("copies")).cast("decimal(38,0)")
    for shift in (32, 16, 0):
        total = total * 2**16 + F.sum(
            shiftright(value, shift).bitwiseAND(2**16 - 1) * col("copies")
        )
    return total


def _is_within_sigmas(scaled_col: str, sigmas: float) -> Column:
    distance = F.abs(col(scaled_col) - col("pivot") - col("offset"))
    return distance <= col("stddev") * (sigmas * _BOUNDARY_TOLERANCE_FACTOR)
