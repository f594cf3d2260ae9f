"""Equipment alarm reports: downtime, reliability and operating context."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    from_json,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    row_number,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from wattledger.functions import exact
from wattledger.functions.cleaning import null_if_negative
from wattledger.functions.columns import all_not_null, alias_columns
from wattledger.functions.dates import (
    ALL_TIME,
    MICROS_PER_HOUR,
    micros_between,
    month_start,
    year_month,
)
from wattledger.functions.measures import is_critical
from wattledger.operators.as_of import as_of_join
from wattledger.operators.intervals import (
    compute_interval_coverage,
    join_open_intervals,
    split_by_month,
)
from wattledger.operators.joins import skew_safe_join
from wattledger.operators.sketches import approx_frequent_items

# 2^15 HyperLogLog registers give distinct counts a standard error of 0.6 percent.
_SKETCH_BITS = 15


def alarm_downtime_monthly(alarms: DataFrame) -> DataFrame:
    """Return hours under resolved critical alarms per plant and month, both summed and with overlaps merged."""
    interval_columns = ("alarm_timestamp", "resolved_timestamp")
    monthly_intervals = split_by_month(
        alarms.filter(is_critical() & isnotnull("plant_id")), *interval_columns
    )
    return compute_interval_coverage(
        monthly_intervals, ["plant_id", "month"], *interval_columns
    ).select(
        "plant_id",
        year_month("month").alias("period"),
        col("intervals").alias("alarms"),
        (col("summed_micros").cast("double") / MICROS_PER_HOUR).alias(
            "summed_alarm_hrs"
        ),
        (col("covered_micros").cast("double") / MICROS_PER_HOUR).alias("downtime_hrs"),
    )


def equipment_reliability(alarms: DataFrame) -> DataFrame:
    """Return failure count, mean time between failures (MTBF) and mean time to repair (MTTR) per equipment id.

    Critical alarms with the same timestamp count as one failure. The gaps between consecutive failures
    sum to the time from the first failure to the last, so no sort is needed.
    """
    failed_at = when(is_critical(), col("alarm_timestamp"))
    repair_minutes = when(failed_at.isNotNull(), null_if_negative("duration_minutes"))
    failures = (
        alarms.filter(isnotnull("equipment_id"))
        .groupBy("equipment_id", failed_at.alias("failed_at"))
        .agg(count("*").alias("alarms"), F.max(repair_minutes).alias("repair_minutes"))
    )
    span_hours = (
        micros_between(F.min("failed_at"), F.max("failed_at")) / MICROS_PER_HOUR
    )
    reliability_aggs = {
        "alarms": F.sum("alarms"),
        "failures": count("failed_at"),
        "last_failure": F.max("failed_at"),
        "mtbf_hours": try_divide(span_hours, count("failed_at") - 1),
        "mttr_hours": avg("repair_minutes") / 60,
    }
    return failures.groupBy("equipment_id").agg(*alias_columns(reliability_aggs))


def readings_under_critical_alarm(readings: DataFrame, alarms: DataFrame) -> DataFrame:
    """Return the raw or clean readings taken while their plant had open critical alarms, with alarm counts."""
    return join_open_intervals(
        readings.select(
            "reading_id", "plant_id", "reading_timestamp", "mw_output", "status"
        ),
        alarms.filter(is_critical()),
        ["plant_id"],
        "reading_timestamp",
        ("alarm_timestamp", "resolved_timestamp"),
        {
            "open_alarms": lit(1),
            "unresolved_alarms": isnull("resolved_timestamp").cast("int"),
        },
    )


def alarm_operating_context(
    alarms: DataFrame, readings: DataFrame, max_age: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Return every alarm with its plant's latest preceding raw or clean reading, if one is within `max_age`."""
    return as_of_join(
        alarms.select("alarm_id", "plant_id", "alarm_timestamp", "alarm_code"),
        readings.select(
            "plant_id",
            "reading_id",
            "reading_timestamp",
            "mw_output",
            "load_factor_pct",
            "status",
        ),
        ["plant_id"],
        "alarm_timestamp",
        "reading_timestamp",
        max_age,
    )


def top_alarm_codes(alarms: DataFrame, codes_per_plant: int = 3) -> DataFrame:
    """Return each plant's top critical alarm codes by downtime, with their share of the plant's total."""
    critical_alarms = alarms.filter(
        is_critical() & all_not_null("plant_id", "alarm_code")
    )
    code_totals = critical_alarms.groupBy("plant_id", "alarm_code").agg(
        count("*").alias("alarms"),
        F.sum(greatest("duration_minutes", lit(0))).alias("downtime_minutes"),
    )
    plant_totals = code_totals.groupBy("plant_id").agg(
        F.sum("downtime_minutes").alias("plant_minutes")
    )
    rank_window = Window.partitionBy("plant_id").orderBy(
        desc("downtime_minutes"), desc("alarms"), "alarm_code"
    )
    top_codes = code_totals.withColumn(
        "code_rank", row_number().over(rank_window)
    ).filter(col("code_rank") <= codes_per_plant)
    return skew_safe_join(top_codes, plant_totals, ["plant_id"]).select(
        "plant_id",
        "code_rank",
        "alarm_code",
        "alarms",
        "downtime_minutes",
        exact.percent("downtime_minutes", "plant_minutes").alias("downtime_share_pct"),
    )


def approx_alarming_equipment(alarms: DataFrame) -> DataFrame:
    """Estimate distinct equipment with alarms per severity and month, merging HLL sketches for all-time totals."""
    valid_alarms = alarms.filter(all_not_null("equipment_id", "alarm_timestamp"))
    monthly_sketches = valid_alarms.groupBy(
        "severity", month_start("alarm_timestamp").alias("month")
    ).agg(
        count("*").alias("alarms"),
        hll_sketch_agg(xxhash64("equipment_id"), _SKETCH_BITS).alias("machines"),
    )
    period_sketches = monthly_sketches.withColumn(
        "period", explode(array(year_month("month"), lit(ALL_TIME)))
    )
    return period_sketches.groupBy("severity", "period").agg(
        F.sum("alarms").alias("alarms"),
        hll_sketch_estimate(hll_union_agg("machines")).alias("approx_equipment"),
    )


def approx_frequent_alarms(alarms: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find the plant and code pairs whose share of all alarms is at least `min_support`, without shuffling them."""
    valid_alarms = alarms.filter(all_not_null("plant_id", "alarm_code"))
    pair = from_json("item", "array<string>")
    return approx_frequent_items(
        valid_alarms, to_json(array("plant_id", "alarm_code")), min_support
    ).select(
        pair[0].alias("plant_id"),
        pair[1].alias("alarm_code"),
        col("count").alias("approx_alarms"),
        col("total").alias("total_alarms"),
    )
