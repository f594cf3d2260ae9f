"""Time interval operations that avoid self-joins and range joins."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from wattledger.functions.columns import all_not_null, alias_columns, hash_prefixed_keys
from wattledger.functions.dates import to_positive_micros, to_event_time, month_start
from wattledger.functions.exact import integer_divide
from wattledger.operators.running import add_running_totals
from wattledger.operators.salting import SALT_COLUMN, HotKeys


def split_by_month(intervals_df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Split half-open date or event time intervals at month boundaries and add each segment's `month`.

    Empty intervals and those with a null start or end are dropped.
    """
    time_type = intervals_df.schema[start_col].dataType
    is_non_empty = col(start_col) < col(end_col)
    months = sequence(
        month_start(start_col), month_start(end_col), expr("INTERVAL 1 MONTH")
    )
    clipped_bounds = {
        start_col: greatest(start_col, col("month").cast(time_type)),
        end_col: least(end_col, add_months("month", 1).cast(time_type)),
    }
    segments_df = intervals_df.withColumn("month", explode(when(is_non_empty, months)))
    return segments_df.withColumns(clipped_bounds).filter(is_non_empty)


def compute_interval_coverage(
    intervals_df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return each key's count of half-open `intervals`, their `summed_micros`, and the `covered_micros` of their union.

    Each duration is the sum of end times minus the sum of start times. The union only counts times at
    which the number of open intervals rises from or falls to zero. Every interval must have an end.
    """
    events_df = _to_boundary_events(
        intervals_df, keys, start_col, end_col, {"_change": lit(1)}
    )
    deltas_df = events_df.groupBy(*keys, "_at").agg(
        F.sum("_change").alias("_change"), count("*").alias("_edges")
    )
    open_counts_df = add_running_totals(
        deltas_df, keys, "_at", to_date("_at"), {"_open": "_change"}
    )
    event_micros = to_positive_micros("_at").cast("decimal(20,0)")
    delta = col("_change")
    open_count = col("_open")
    coverage_aggs = {
        "intervals": integer_divide(F.sum("_edges"), 2),
        "summed_micros": F.sum(event_micros * -delta),
        "covered_micros": F.sum(
            event_micros
            * ((open_count == 0).cast("int") - (open_count == delta).cast("int"))
        ),
    }
    return open_counts_df.groupBy(*keys).agg(*alias_columns(coverage_aggs))


def join_open_intervals(
    df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bound_cols: tuple[str, str],
    weights: dict[str, Column],
) -> DataFrame:
    """Return the rows that fall within an interval of their key, with the summed weights of the open intervals.

    A sweep line runs over the rows and interval boundaries of each key and day, so the cost per row does
    not depend on the number of open intervals, and the rows are shuffled once. Each day starts with an
    event that carries over the intervals still open from earlier days. Skewed days are salted.

    Args:
        bound_cols: The start and end columns of half-open intervals. A null end means open-ended.
        weights: Integer expressions over the intervals, keyed by output column.
    """
    day_keys = [*keys, "_day"]
    delta_aggs = [F.sum(name).alias(name) for name in weights]
    dated_df = df.filter(all_not_null(*keys, time_col)).withColumn(
        "_day", to_date(time_col)
    )
    events_df = _to_boundary_events(
        intervals_df.filter(all_not_null(*keys)), keys, *bound_cols, weights
    ).withColumnRenamed("_at", time_col)
    deltas_df = (
        events_df.groupBy(*keys, time_col)
        .agg(*delta_aggs)
        .withColumn("_day", to_date(time_col))
    )

    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_exprs = {
        name: F.sum(F.sum(name)).over(prior_days_window) for name in weights
    }
    grouped_by_day = deltas_df.unionByName(
        dated_df.select(day_keys), allowMissingColumns=True
    ).groupBy(day_keys)
    any_open = reduce(or_, (col(name) != 0 for name in weights))
    carryover_df = grouped_by_day.agg(
        to_event_time("_day").alias(time_col), *alias_columns(carryover_exprs)
    ).filter(any_open)

    hot_keys = HotKeys.find(dated_df, day_keys)
    salted_df = hot_keys.scatter(dated_df).withColumn("_is_row", lit(True))
    combined_df = salted_df.unionByName(
        hot_keys.replicate(deltas_df.unionByName(carryover_df)),
        allowMissingColumns=True,
    )
    running_window = Window.partitionBy(
        hash_prefixed_keys([*day_keys, SALT_COLUMN])
    ).orderBy(time_col)
    cumulative_df = hot_keys.shuffle(combined_df).withColumns(
        {name: F.sum(name).over(running_window) for name in weights}
    )
    return cumulative_df.filter(col("_is_row") & any_open).select(*df.columns, *weights)


def merge_overlapping_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: Column,
    /,
    **totals: Column,
) -> DataFrame:
    """Merge each key's closed spans that overlap or start within `max_gap` of an earlier span's end.

    A single task sorts all spans of a key, so pre-aggregate events into time buckets no wider than
    `max_gap`. The number of spans is then bounded by the time range rather than the data volume.
    """
    key_window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    merge_cutoff = (
        F.max(end_col).over(key_window.rowsBetween(Window.unboundedPreceding, -1))
        + max_gap
    )
    flagged_df = spans.withColumn(
        "_starts_run", when(col(start_col) <= merge_cutoff, 0).otherwise(1)
    )
    grouped_spans = flagged_df.withColumn(
        "_run", F.sum("_starts_run").over(key_window)
    ).groupBy(*keys, "_run")
    return grouped_spans.agg(
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *alias_columns(totals),
    ).drop("_run")


def _to_boundary_events(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    weights: dict[str, Column],
) -> DataFrame:
    """Explode each interval into a start event with its weights and an end event with the negated weights."""
    is_non_empty = col(start_col).isNotNull() & (
        col(end_col).isNull() | (col(start_col) < col(end_col))
    )
    start_event = struct(col(start_col).alias("_at"), *alias_columns(weights))
    end_event = struct(
        col(end_col).alias("_at"),
        *alias_columns({name: -weight for name, weight in weights.items()}),
    )
    events_df = intervals_df.filter(is_non_empty).select(
        *keys, inline(array(start_event, end_event))
    )
    return events_df.filter(col("_at").isNotNull())
