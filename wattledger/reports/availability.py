"""Plant availability, outage and telemetry gap reports, measured in reporting slots.

Readings are first aggregated into two bitmasks per plant and day. Downstream row counts are then bounded
by the number of slots, so a plant with thousands of units costs no more to process than one with a single unit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    dayofmonth,
    explode,
    getbit,
    isnull,
    lag,
    last_day,
    lit,
    row_number,
    struct,
    when,
)

from wattledger.functions import dates, exact
from wattledger.functions.columns import alias_columns
from wattledger.functions.dates import SLOT_HOURS, SLOTS_PER_DAY
from wattledger.functions.measures import is_critical
from wattledger.plans.star import aggregate_by_plant_month
from wattledger.reports.generation import filter_with_plant_and_time


def calendar_availability(readings: DataFrame) -> DataFrame:
    """Split each plant-month's calendar hours into available, offline and missing-telemetry hours."""
    period_hours = F.max(dayofmonth(last_day("day"))) * 24
    available_hours, reported_hours = (
        F.sum(bit_count(mask)).cast("int") * SLOT_HOURS
        for mask in ("running", "reported")
    )
    return aggregate_by_plant_month(
        _build_daily_slot_masks(readings),
        "day",
        "reading_ym",
        period_hours=period_hours,
        available_hours=available_hours,
        offline_hours=reported_hours - available_hours,
        missing_hours=period_hours - reported_hours,
        availability_pct=exact.percent(available_hours, period_hours),
    )


def telemetry_gaps(readings: DataFrame) -> DataFrame:
    """Return the ranges of consecutive slots without readings between each plant's first and last reading."""
    reported_slots = _explode_slots(_build_daily_slot_masks(readings), col("reported"))
    first_missing = lag("slot").over(Window.partitionBy("plant_id").orderBy("slot")) + 1
    gaps = reported_slots.withColumn("first_missing", first_missing).filter(
        "first_missing < slot"
    )
    return gaps.select(
        "plant_id",
        dates.slot_start("first_missing").alias("gap_start"),
        dates.slot_start("slot").alias("gap_end"),
        (col("slot") - col("first_missing")).alias("missing_slots"),
    )


def outage_episodes(readings: DataFrame, alarms: DataFrame) -> DataFrame:
    """Group consecutive slots in which all of a plant's readings were offline into outages, with critical alarms.

    An alarm is attributed to an outage if it was raised during the outage or in the preceding slot.
    """
    daily_masks = _build_daily_slot_masks(readings).filter("running != reported")
    offline_slots = _explode_slots(daily_masks, col("reported") - col("running"))
    slot = col("slot")
    slot_window = Window.partitionBy("plant_id").orderBy("slot")
    is_consecutive = lag(slot).over(slot_window) == slot - 1
    outage_slots = offline_slots.withColumns(
        {
            # Gaps and islands: slot minus row number is constant across consecutive slots, so it identifies the outage.
            "run": slot - row_number().over(slot_window),
            "watched": when(is_consecutive, array(slot)).otherwise(
                array(slot - 1, slot)
            ),
        }
    )
    attribution_slots = outage_slots.select(
        "plant_id", "run", explode("watched").alias("slot")
    )

    earliest_alarm = F.min(
        struct("alarm_timestamp", isnull("alarm_code"), "alarm_code")
    )
    grouped_alarms = alarms.filter(is_critical()).groupBy(
        "plant_id", dates.slot_number("alarm_timestamp").alias("slot")
    )
    alarms_per_slot = grouped_alarms.agg(
        count("*").alias("alarms"), earliest_alarm.alias("earliest")
    )

    preceding_slot = F.min("slot")
    last_slot = F.max("slot")
    outage_aggs = {
        "outage_start": dates.slot_start(preceding_slot + 1),
        "outage_end": dates.slot_start(last_slot + 1),
        "outage_hours": ((last_slot - preceding_slot) * SLOT_HOURS).cast("int"),
        "critical_alarms": exact.zero_if_null(F.sum("alarms")),
        "first_alarm_code": F.min("earliest")["alarm_code"],
    }
    slots_with_alarms = attribution_slots.join(
        alarms_per_slot, ["plant_id", "slot"], "left"
    )
    return (
        slots_with_alarms.groupBy("plant_id", "run")
        .agg(*alias_columns(outage_aggs))
        .drop("run")
    )


def _build_daily_slot_masks(readings: DataFrame) -> DataFrame:
    """Build bitmasks per plant and day of the slots with a reading (`reported`) and a running unit (`running`)."""
    slot_bit = call_function(
        "shiftleft", lit(1), dates.slot_of_day("reading_timestamp")
    )
    mask_aggs = {
        "reported": bit_or(slot_bit),
        "running": bit_or(slot_bit * col("is_available")),
    }
    return (
        filter_with_plant_and_time(readings)
        .groupBy("plant_id", col("reading_date").alias("day"))
        .agg(*alias_columns(mask_aggs))
    )


def _explode_slots(daily_masks: DataFrame, mask: Column) -> DataFrame:
    """Return a row for each plant and slot set in `mask`, repartitioning before the explode to shuffle fewer rows."""
    exploded_df = daily_masks.repartition("plant_id").withColumn(
        "bit", explode(lit(list(range(SLOTS_PER_DAY))))
    )
    slot = dates.first_slot("day") + col("bit")
    return exploded_df.filter(getbit(mask, "bit") == 1).select(
        "plant_id", slot.alias("slot")
    )
