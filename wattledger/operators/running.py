"""Running and trailing totals over series of any length."""

from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from wattledger.functions.columns import alias_columns, hash_prefixed_keys
from wattledger.functions.dates import to_positive_micros, duration_to_micros
from wattledger.functions.exact import zero_if_null, integer_divide
from wattledger.operators.joins import lookup_join, skew_safe_join
from wattledger.operators.salting import HotKeys

# Time buckets per trailing window, and so the number of groups a hot key's series is split into.
_CELLS_PER_SPAN = 1000


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_expr: Column,
    sums: dict[str, str],
) -> DataFrame:
    """Add a per-key cumulative sum, including ties, for each `{output column: source column}` in `sums`.

    A window over the whole key would sort a hot key in a single task. Instead, each block is summed
    separately, and a second window, over one row per block, adds the total of the preceding blocks.

    Args:
        keys: Non-null columns that identify a series.
        block_expr: An expression that is non-decreasing in `order_col`, such as the date of a timestamp.
    """
    block_keys = [*keys, "_block"]
    with_block_df = df.withColumn("_block", block_expr)
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_exprs = {
        f"_carried_{name}": F.sum(F.sum(source)).over(prior_blocks_window)
        for name, source in sums.items()
    }
    carryover_df = with_block_df.groupBy(*block_keys).agg(
        *alias_columns(carryover_exprs)
    )
    block_window = Window.partitionBy(*block_keys).orderBy(order_col)
    block_sums_df = with_block_df.withColumns(
        {name: F.sum(source).over(block_window) for name, source in sums.items()}
    )
    total_exprs = {
        name: zero_if_null(name) + zero_if_null(f"_carried_{name}") for name in sums
    }
    return (
        block_sums_df.join(carryover_df, block_keys)
        .withColumns(total_exprs)
        .drop("_block", *carryover_exprs)
    )


def add_trailing_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: timedelta,
    sums: dict[str, Column],
) -> DataFrame:
    """Add per-key sums over the trailing window `[time - lookback, time)` to every row.

    Non-skewed keys need one shuffle and one window. Hot keys are summed separately, across many tasks.

    Args:
        df: Rows with non-null keys and time.
        lookback: The window length, a whole number of milliseconds.
        sums: Integer expressions, keyed by output column.
    """
    if lookback <= timedelta(0) or duration_to_micros(lookback) % _CELLS_PER_SPAN:
        raise ValueError("the span must be a positive whole number of milliseconds")
    hot_keys = HotKeys.find(df, keys)
    values_df = df.withColumns(sums | {"_clock": to_positive_micros(time_col)})
    result_df = _trailing_sums(
        values_df.filter(~hot_keys.is_hot),
        keys,
        "_clock",
        duration_to_micros(lookback),
        sums,
    )
    if hot_keys.salts:
        result_df = result_df.unionByName(
            _trailing_sums_for_hot_keys(
                values_df.filter(hot_keys.is_hot),
                keys,
                duration_to_micros(lookback),
                sums,
            )
        )
    return result_df.drop("_clock")


def _trailing_sums_for_hot_keys(
    df: DataFrame, keys: Sequence[str], lookback_micros: int, sum_cols: Iterable[str]
) -> DataFrame:
    """Compute `_trailing_sums` without any task holding a key's entire series.

    Time is split into buckets (`_cell`), and buckets a multiple of the lookback apart form a group. The two
    buckets that a row's window partially covers are then both in the row's own group. The full buckets
    between them come from a table with one row per bucket. If a group is itself skewed, because many rows
    share a timestamp, the rows are pre-aggregated by timestamp and the totals are joined back.
    """
    bucket_index = integer_divide("_clock", lookback_micros // _CELLS_PER_SPAN)
    bucketed_df = df.withColumns(
        {"_cell": bucket_index, "_group": bucket_index % _CELLS_PER_SPAN}
    )
    bucket_keys = [*keys, "_cell"]
    group_keys = [*keys, "_group"]
    timestamp_keys = [*keys, "_cell", "_group", "_clock"]
    has_hot_groups = bool(HotKeys.find(bucketed_df, group_keys).salts)
    points_df = (
        _sum_by_keys(bucketed_df, timestamp_keys, sum_cols)
        if has_hot_groups
        else bucketed_df
    )

    boundary_sums_df = _trailing_sums(
        points_df, group_keys, "_clock", lookback_micros, sum_cols
    )
    interior_sums_df = _trailing_sums(
        _sum_by_keys(points_df, bucket_keys, sum_cols),
        keys,
        "_cell",
        _CELLS_PER_SPAN - 1,
        sum_cols,
    )
    joined_df = skew_safe_join(
        boundary_sums_df,
        interior_sums_df.select(*bucket_keys, struct(*sum_cols).alias("_between")),
        bucket_keys,
    )
    totals_df = joined_df.withColumns(
        {name: col(name) + col("_between")[name] for name in sum_cols}
    ).drop("_between")
    return (
        lookup_join(bucketed_df.drop(*sum_cols), totals_df, timestamp_keys)
        if has_hot_groups
        else totals_df
    ).select(df.columns)


def _trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    lookback: int,
    sum_cols: Iterable[str],
) -> DataFrame:
    """Replace each of `sum_cols` with its sum over the key's rows that are 1 to `lookback` lower in `order_col`.

    Spark recomputes a sliding frame for every row, so this subtracts one cumulative frame from another.
    """
    key_window = Window.partitionBy(hash_prefixed_keys(keys)).orderBy(order_col)
    preceding_window, expired_window = (
        key_window.rangeBetween(Window.unboundedPreceding, end)
        for end in (-1, -1 - lookback)
    )
    return df.withColumns(
        {
            name: zero_if_null(F.sum(name).over(preceding_window))
            - zero_if_null(F.sum(name).over(expired_window))
            for name in sum_cols
        }
    )


def _sum_by_keys(
    df: DataFrame, keys: Sequence[str], sum_cols: Iterable[str]
) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in sum_cols))
