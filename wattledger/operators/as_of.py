"""Temporal joins: as-of joins to the nearest event and point-in-time joins to the effective version."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    bit_or,
    bitwise_not,
    call_function,
    col,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    last,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from wattledger.functions.columns import (
    ColumnOrName,
    all_not_null,
    alias_columns,
    hash_prefixed_keys,
)
from wattledger.functions.dates import (
    to_positive_micros,
    duration_to_micros,
    month_start,
)
from wattledger.functions.exact import zero_if_null, integer_divide
from wattledger.operators.joins import lookup_join, skew_safe_join
from wattledger.operators.picking import highest_per_key
from wattledger.operators.salting import HotKeys

# Time block width as a multiple of the tolerance. With N here, about 1 in N events is replicated to a second block.
_TOLERANCES_PER_BLOCK = 8


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time_col: str,
    tolerance: timedelta,
    forward: bool = False,
) -> DataFrame:
    """Left join each row to the latest event with the same key at or before the row's time.

    Rows and events are unioned and sorted by time within each key and time block, so no row-event
    pairs are generated and no task processes a key's whole series. A block that is still skewed is
    first deduplicated to one row and one event per timestamp, and its matches are joined back.

    Args:
        events: Ties between simultaneous events go to the one with the highest values in its other columns.
        tolerance: Maximum time between the row and the event, inclusive.
        forward: Match the earliest event at or after the row instead.
    """
    tolerance_micros = duration_to_micros(tolerance)
    block_width = max(tolerance_micros, 1) * _TOLERANCES_PER_BLOCK
    payload_columns = [name for name in events.columns if name not in keys]
    block = integer_divide("_clock", block_width)
    farthest_block = integer_divide(
        col("_clock") + (-tolerance_micros if forward else tolerance_micros),
        block_width,
    )

    left = df.withColumn("_clock", to_positive_micros(time_col)).withColumn(
        "_block", block
    )
    valid_events = events.filter(all_not_null(*keys, event_time_col)).withColumn(
        "_clock", to_positive_micros(event_time_col)
    )
    event_blocks = explode(sequence(block, farthest_block))
    right = valid_events.select(
        *keys,
        "_clock",
        event_blocks.alias("_block"),
        struct(*payload_columns).alias("_event")
    )
    block_keys = [*keys, "_block"]
    hot_keys = HotKeys.find(
        left.select(block_keys).union(valid_events.select(*keys, block)), block_keys
    )
    matched = _match_nearest_event(
        left.filter(~hot_keys.is_hot),
        right.filter(~hot_keys.is_hot),
        block_keys,
        tolerance_micros,
        forward,
    )
    if hot_keys.salts:
        hot_left = left.filter(hot_keys.is_hot)
        timestamp_keys = [*block_keys, "_clock"]
        hot_right = highest_per_key(
            right.filter(hot_keys.is_hot), timestamp_keys, ["_event"]
        )
        hot_matches = _match_nearest_event(
            hot_left.select(timestamp_keys).distinct(),
            hot_right,
            block_keys,
            tolerance_micros,
            forward,
        )
        matched = matched.unionByName(
            lookup_join(hot_left, hot_matches, timestamp_keys)
        )
    return matched.select(*df.columns, "_event.*")


def join_effective_version(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    day: Column,
    valid: tuple[str, str],
    known_from: str,
    tie_break: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Left join each row to the given `columns` of the version of its key that was effective on its day.

    Among the versions valid on that day, the one that most recently became known by then is used.
    If none was known yet, the one that became known first is used.

    Rows are never joined to all candidate versions. For each month in which its key has rows, the days
    a version covers are encoded as a bitmask. Candidates with the same bitmask are aggregated to the
    top-ranked one, which bounds their number per month, and each keeps the days that no higher-ranked
    candidate covers. Rows then look up their month's few effective versions, so the cost is linear even
    if one key has a third of all rows and versions.

    Args:
        valid: The columns with a version's first and last valid day.
        known_from: The column with the day on which the version became known; must not be null.
        tie_break: An expression over the versions; ties go to the highest value.
    """
    dated_df = df.withColumn("_day", day).withColumn("_month", month_start("_day"))
    month_keys = [key, "_month"]
    day_bit = call_function("shiftleft", lit(1), datediff("_day", "_month"))
    requested_days = dated_df.groupBy(month_keys).agg(bit_or(day_bit).alias("_asked"))

    valid_days = (
        col("_asked")
        .bitwiseAND(_day_mask_from(valid[0]))
        .bitwiseAND(_day_mask_before(date_add(valid[1], 1)))
    )
    known_day = unix_date(known_from)

    def build_candidate(day_mask: Column, is_known: bool, proximity: Column) -> Column:
        rank = struct(
            *alias_columns(
                {
                    "is_known": lit(is_known),
                    "nearness": proximity,
                    "tie_break": tie_break,
                }
            )
        )
        return struct(
            valid_days.bitwiseAND(day_mask).alias("_days"), rank.alias("_rank")
        )

    candidate_pair = array(
        build_candidate(_day_mask_from(known_from), True, known_day),
        build_candidate(_day_mask_before(known_from), False, -known_day),
    )
    version_months = skew_safe_join(
        versions.filter(all_not_null(*valid)),
        requested_days,
        [key],
        "inner",
        valid_days != 0,
    )
    candidates = version_months.select(
        *month_keys, inline(candidate_pair), *columns
    ).filter(col("_days") != 0)

    higher_rank_window = (
        Window.partitionBy(month_keys)
        .orderBy(desc("_rank"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    effective_days = col("_days").bitwiseAND(
        bitwise_not(zero_if_null(bit_or("_days").over(higher_rank_window)))
    )
    top_candidates = highest_per_key(candidates, [*month_keys, "_days"], ["_rank"])
    effective_versions = top_candidates.select(
        *month_keys, effective_days.alias("_won"), *columns
    ).filter(col("_won") != 0)
    is_effective = col("_won").bitwiseAND(day_bit) != 0
    return lookup_join(
        dated_df, effective_versions, month_keys, where=is_effective
    ).select(*df.columns, *columns)


def _match_nearest_event(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerance_micros: int,
    forward: bool,
) -> DataFrame:
    """Return each row of `left` with the nearest `_event` from `right` within the tolerance, or null."""
    is_left_row = isnull("_event")
    sort_order = [
        desc("_clock") if forward else asc("_clock"),
        asc_nulls_last("_event"),
    ]
    window = (
        Window.partitionBy(hash_prefixed_keys(keys))
        .orderBy(sort_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    event_time = last(when(~is_left_row, col("_clock")), ignorenulls=True).over(window)
    nearest = when(
        F.abs(col("_clock") - event_time) <= tolerance_micros,
        last("_event", ignorenulls=True).over(window),
    )
    merged = left.unionByName(right, allowMissingColumns=True).withColumn(
        "_nearest", nearest
    )
    return merged.filter(is_left_row).select(
        *left.columns, col("_nearest").alias("_event")
    )


def _day_mask_from(start: ColumnOrName) -> Column:
    """Return a bitmask of the days of `_month` on or after `start`."""
    days_before = least(greatest(datediff(start, "_month"), lit(0)), lit(31))
    return call_function("shiftleft", lit(-1), days_before)


def _day_mask_before(end: ColumnOrName) -> Column:
    return bitwise_not(_day_mask_from(end))
