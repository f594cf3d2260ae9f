"""Reports on plant register changes and point-in-time capacity."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    count,
    date_add,
    datediff,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from wattledger.functions import exact
from wattledger.functions.columns import alias_columns
from wattledger.operators.history import EFFECTIVE_END, EFFECTIVE_START, ROW_HASH, SKEY
from wattledger.operators.intervals import split_by_month
from wattledger.operators.joins import lookup_join
from wattledger.operators.picking import lowest_per_key
from wattledger.plans.cleansing import PLANT_VERSIONING
from wattledger.plans.star import aggregate_by_plant_month
from wattledger.sources.archive import EXPORT_DATE
from wattledger.sources.feeds import PLANTS


def plant_snapshot_changes(
    snapshots: DataFrame, export_dates: Sequence[date]
) -> DataFrame:
    """Diff consecutive snapshots, including the removals and untracked changes that the history table ignores.

    Args:
        snapshots: Cleaned register rows with their `export_date`.
        export_dates: All dates on which the register was exported, in ascending order.
    """
    keys = [EXPORT_DATE, "plant_id"]
    attributes = sorted(PLANTS.columns[1:])
    deduplicated = lowest_per_key(
        snapshots, keys, [ROW_HASH, *PLANT_VERSIONING.tie_break]
    )
    new_df = deduplicated.select(*keys, struct(ROW_HASH, *attributes).alias("new"))
    date_array = lit(list(export_dates)).cast("array<date>")
    next_export_date = get(
        date_array, array_position(date_array, col(EXPORT_DATE)).cast("int")
    )
    old_df = (
        new_df.withColumn(EXPORT_DATE, next_export_date)
        .dropna(subset=EXPORT_DATE)
        .withColumnRenamed("new", "old")
    )

    is_changed = {
        name: ~col("old")[name].eqNullSafe(col("new")[name])
        for name in (ROW_HASH, *attributes)
    }
    changed_columns = concat_ws(
        ",", *(when(is_changed[name], name) for name in attributes)
    )
    diff_columns = {
        "change_type": when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(is_changed[ROW_HASH], "changed")
        .when(is_changed["commissioning_date"], "untracked"),
        "old_row_hash": col("old")[ROW_HASH],
        "new_row_hash": col("new")[ROW_HASH],
        "changed_columns": when(isnotnull("old") & isnotnull("new"), changed_columns),
    }
    return (
        old_df.join(new_df, keys, "full")
        .select(*keys, *alias_columns(diff_columns))
        .dropna(subset="change_type")
    )


def plant_capacity_by_month(history: DataFrame, last_day: date | None) -> DataFrame:
    """Compute each plant's day-weighted rated capacity per month, through `last_day`."""
    exclusive_end = date_add(lit(last_day).cast("date"), 1)
    capped_history = history.withColumn(
        EFFECTIVE_END, least(EFFECTIVE_END, exclusive_end)
    )
    effective_days = datediff(EFFECTIVE_END, EFFECTIVE_START)

    def day_weighted_mean(column: str) -> Column:
        return exact.total(col(column) * effective_days) / F.sum(
            when(isnotnull(column), effective_days)
        )

    return aggregate_by_plant_month(
        split_by_month(capped_history, EFFECTIVE_START, EFFECTIVE_END),
        "month",
        "period",
        days_in_force=F.sum(effective_days).cast("int"),
        versions=count("*").cast("int"),
        avg_installed_mw=day_weighted_mean("installed_capacity_mw"),
        avg_available_mw=day_weighted_mean("available_capacity_mw"),
        min_available_mw=F.min("available_capacity_mw"),
    )


def output_over_capacity(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Return raw or cleaned readings whose output exceeds the plant's installed capacity as of the reading date."""
    outputs = readings.select(
        "reading_id", "plant_id", "reading_timestamp", "mw_output"
    )
    ratings = get_rating_periods(history, SKEY, "installed_capacity_mw")
    excess = col("mw_output") - col("installed_capacity_mw")
    over_capacity = lookup_join(outputs, ratings, ["plant_id"], "inner").filter(
        (excess > 0) & is_effective_at("reading_timestamp")
    )
    return over_capacity.select(
        *outputs.columns,
        col(SKEY).alias("plant_key"),
        "installed_capacity_mw",
        exact.round_to_scale(excess).alias("excess_mw")
    )


def get_rating_periods(history: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns of each plant version, plus the columns required by `is_effective_at`."""
    is_first = (
        row_number().over(Window.partitionBy("plant_id").orderBy(EFFECTIVE_START)) == 1
    )
    return history.select(
        "plant_id", *columns, EFFECTIVE_START, EFFECTIVE_END, is_first.alias("is_first")
    )


def is_effective_at(time_column: str) -> Column:
    """Check whether a version was effective at the given time. A plant's first version also covers earlier dates."""
    as_of_date = to_date(time_column)
    return (col("is_first") | (as_of_date >= col(EFFECTIVE_START))) & (
        as_of_date < col(EFFECTIVE_END)
    )
