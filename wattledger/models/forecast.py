"""Seasonal forecast of each plant's output while running.

A plant's output follows its client's daily and weekly demand, so the forecast for a slot is the plant's
mean output at that time of day times its weekday or weekend factor. Readings are exponentially weighted
by recency, so the level adapts to a de-rating or a rebuild. Training is a single aggregation to 16 cells
(slot of day by day type) per plant.
"""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    count_if,
    datediff,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    weekday,
)

from wattledger.functions import dates
from wattledger.functions.columns import ColumnOrName, alias_columns
from wattledger.reports.generation import filter_with_plant_and_time

# Smoothing weight, in undecayed readings. Cells with less weight shrink mostly to the plant's overall level.
_PRIOR_WEIGHT = 0.1


def output_forecast(
    readings: DataFrame,
    month: date,
    min_readings: int = 56,
    half_life_days: float = 14.0,
) -> DataFrame:
    """Forecast `forecast_mw` for every slot of a month from the readings before it.

    Args:
        month: The first day of the month to forecast.
        min_readings: Minimum number of running readings a plant needs in the previous month to get a forecast.
    """
    day = col("reading_date")
    month_start = lit(month)
    running = filter_with_plant_and_time(readings).filter(
        (day < month_start) & (col("mw_output") > 0) & (col("is_available") == 1)
    )
    weight = F.pow(0.5, datediff(month_start, day) / half_life_days)
    aggregations = {
        "weight": F.sum(weight),
        "output": F.sum(weight * col("mw_output")),
        "recent": count_if(day >= add_months(month_start, -1)),
    }
    cell_keys = [
        dates.slot_of_day("reading_timestamp").alias("slot"),
        _is_weekend(day).alias("is_weekend"),
    ]
    cell_stats = running.groupBy("plant_id", *cell_keys).agg(
        *alias_columns(aggregations)
    )
    profiles = _build_plant_profiles(cell_stats).filter(col("recent") >= min_readings)

    first_slot = dates.first_slot(month_start)
    last_slot = (
        first_slot + monthrange(month.year, month.month)[1] * dates.SLOTS_PER_DAY - 1
    )
    slots = profiles.withColumn("number", explode(sequence(first_slot, last_slot)))
    slot_start = dates.slot_start("number")
    slot_mean = coalesce(
        try_element_at("by_slot", dates.slot_of_day(slot_start)), "level"
    )
    factor = coalesce(try_element_at("by_day_type", _is_weekend(slot_start)), lit(1.0))
    return slots.select(
        "plant_id",
        slot_start.alias("slot_start"),
        (slot_mean * factor).alias("forecast_mw"),
    )


def _build_plant_profiles(cell_stats: DataFrame) -> DataFrame:
    """Compute each plant's overall `level`, its mean output `by_slot` and its factor `by_day_type`."""

    def plant_sum(value: ColumnOrName, *partition_cols: str) -> Column:
        return F.sum(value).over(Window.partitionBy("plant_id", *partition_cols))

    prior = col("level") * _PRIOR_WEIGHT
    expected = col("weight") * col("usual")
    level = try_divide(plant_sum("output"), plant_sum("weight"))
    slot_mean = (plant_sum("output", "slot") + prior) / (
        plant_sum("weight", "slot") + _PRIOR_WEIGHT
    )
    factor = try_divide(
        plant_sum("output", "is_weekend") + prior,
        plant_sum(expected, "is_weekend") + prior,
    )
    fitted = (
        cell_stats.withColumn("level", level)
        .withColumn("usual", slot_mean)
        .withColumn("factor", factor)
    )
    aggregations = {
        "recent": F.sum("recent"),
        "level": F.max("level"),
        "by_slot": map_from_entries(collect_set(struct("slot", "usual"))),
        "by_day_type": map_from_entries(collect_set(struct("is_weekend", "factor"))),
    }
    return fitted.groupBy("plant_id").agg(*alias_columns(aggregations))


def _is_weekend(time: Column) -> Column:
    return weekday(time) >= 5
