"""Point-in-time comparison of each plant's total contracted capacity with its rating and delivered output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from wattledger.functions import exact
from wattledger.functions.dates import month_start, year_month
from wattledger.functions.measures import interval_energy
from wattledger.operators.history import EFFECTIVE_START, SKEY
from wattledger.operators.joins import LookupTable, skew_safe_join
from wattledger.operators.picking import lowest_per_key
from wattledger.reports.generation import filter_with_plant_and_time
from wattledger.reports.plants import is_effective_at, get_rating_periods
from wattledger.rules import DEFAULT_THRESHOLDS, FleetThresholds
from wattledger.sources.scratch import Saved

_PLANT_DAY_KEYS = ["plant_id", "reading_date"]


def contracted_capacity_compliance(
    readings: DataFrame,
    plant_history: DataFrame,
    contract_history: DataFrame,
    rules: FleetThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compare rating and output with committed capacity per plant and month, for readings with a commitment.

    Commitments and ratings are computed per plant and day before the join, so each reading matches one
    row regardless of how many contracts its plant has.
    """
    valid_readings = filter_with_plant_and_time(readings).select(
        *_PLANT_DAY_KEYS, "mw_output"
    )
    contract_commitments = Saved(
        _get_daily_commitments(valid_readings, contract_history)
    ).rows
    plant_commitments = contract_commitments.groupBy(_PLANT_DAY_KEYS).agg(
        exact.total("contracted_capacity_mw").alias("commitment")
    )
    ratings = get_rating_periods(plant_history, "available_capacity_mw")
    with_ratings = skew_safe_join(
        plant_commitments.filter("commitment > 0"),
        ratings,
        ["plant_id"],
        where=is_effective_at("reading_date"),
    )
    daily_lookup = LookupTable(
        with_ratings.select(*_PLANT_DAY_KEYS, "commitment", "available_capacity_mw"),
        _PLANT_DAY_KEYS,
    )

    group_keys = ["plant_id", month_start("reading_date").alias("month")]
    contract_counts = (
        daily_lookup.join(contract_commitments, "left_semi")
        .groupBy(group_keys)
        .agg(count_distinct("contract_id").alias("contracts"))
    )
    output_mw = col("mw_output")
    rating_mw = col("available_capacity_mw")
    committed_mw = when(output_mw.isNotNull(), col("commitment"))
    shortfall_mw = when(
        output_mw.isNotNull(),
        greatest(exact.round_to_scale(committed_mw - output_mw), lit(0.0)),
    )
    monthly_totals = (
        daily_lookup.join(valid_readings, "inner")
        .groupBy(group_keys)
        .agg(
            count("*").alias("readings"),
            count_if(rating_mw < col("commitment")).alias("underrated_readings"),
            count_if(rating_mw.isNull()).alias("unrated_readings"),
            exact.total(interval_energy(committed_mw, rules)).alias("committed_mwh"),
            exact.total(interval_energy(output_mw, rules)).alias("delivered_mwh"),
            exact.total(interval_energy(shortfall_mw, rules)).alias("shortfall_mwh"),
        )
    )
    metric_columns = [
        "readings",
        "contracts",
        *monthly_totals.drop("plant_id", "month", "readings").columns,
    ]
    joined = monthly_totals.join(contract_counts, ["plant_id", "month"])
    return joined.select(
        "plant_id", year_month("month").alias("reading_ym"), *metric_columns
    )


def _get_daily_commitments(
    readings: DataFrame, contract_history: DataFrame
) -> DataFrame:
    """Return the capacity of each contract in force on each day for which its plant has readings.

    Uses the latest contract version loaded on or before that day, falling back to the earliest version.
    """
    reading_date = col("reading_date")
    start_date = col("contract_start_date")
    end_date = col("contract_end_date")
    dates_by_month = (
        readings.select(_PLANT_DAY_KEYS)
        .distinct()
        .groupBy("plant_id", month_start(reading_date).alias("month"))
    )
    overlaps_month = col("month").between(month_start(start_date), end_date)
    contract_months = skew_safe_join(
        contract_history,
        dates_by_month.agg(collect_list(reading_date).alias("days")),
        ["plant_id"],
        "inner",
        overlaps_month,
    )
    version_age_days = datediff(reading_date, EFFECTIVE_START)
    candidates = (
        contract_months.withColumn("reading_date", explode("days"))
        .filter(reading_date.between(start_date, end_date))
        .select(
            *_PLANT_DAY_KEYS,
            "contract_id",
            SKEY,
            "contracted_capacity_mw",
            struct(version_age_days < 0, F.abs(version_age_days)).alias("rank")
        )
    )
    return lowest_per_key(
        candidates, [*_PLANT_DAY_KEYS, "contract_id"], ["rank", SKEY]
    ).drop("rank", SKEY)
