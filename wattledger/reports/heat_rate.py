"""Fuel efficiency reports. Heat rate is fuel consumed per unit of energy, so lower is better."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    covar_pop,
    desc,
    greatest,
    isnull,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from wattledger.functions import exact
from wattledger.functions.columns import all_not_null, alias_columns
from wattledger.operators.clipping import sigma_clip
from wattledger.operators.joins import skew_safe_join
from wattledger.operators.running import add_trailing_totals
from wattledger.operators.sketches import approx_quantiles
from wattledger.reports.generation import filter_with_plant_and_time
from wattledger.sources.scratch import Saved

HEAT_RATE_COLUMN = "heat_rate_btu_kwh"


def heat_rate_deviation(readings: DataFrame) -> DataFrame:
    """Rank plants by the absolute deviation of their yearly mean heat rate from the mean of all readings that year.

    Ranks are derived from plant counts per rounded deviation. The valid heat rate range bounds the
    number of distinct deviations, so no single task has to sort all plants for a year.
    """
    aggregations = {"readings": F.count("*"), "total": exact.total(HEAT_RATE_COLUMN)}
    plant_totals = Saved(
        filter_with_plant_and_time(_filter_valid_heat_rates(readings))
        .groupBy("reading_year", "plant_id")
        .agg(*alias_columns(aggregations))
    ).rows
    fleet_totals = plant_totals.groupBy("reading_year").agg(
        F.sum("readings").alias("fleet_readings"),
        exact.total("total").alias("fleet_total"),
    )
    plant_count = col("readings")
    fleet_count = col("fleet_readings")
    # Express the difference of the two means as a single fraction so it can be rounded exactly.
    numerator = (
        exact.to_decimal("total") * fleet_count
        - exact.to_decimal("fleet_total") * plant_count
    )
    # Safe to broadcast: one row per calendar year, regardless of the number of plants.
    deviations = plant_totals.join(broadcast(fleet_totals), "reading_year").select(
        "reading_year",
        "plant_id",
        plant_count,
        (col("total") / plant_count).alias("avg_heat_rate"),
        (col("fleet_total") / fleet_count).alias("fleet_avg_heat_rate"),
        exact.exact_ratio(
            numerator, exact.to_decimal(plant_count) * fleet_count, 2
        ).alias("deviation"),
    )
    with_distance = deviations.withColumn("distance", F.abs("deviation"))
    rank_window = (
        Window.partitionBy("reading_year")
        .orderBy(desc("distance"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = exact.zero_if_null(F.sum(F.count("*")).over(rank_window)) + 1
    ranks = with_distance.groupBy("reading_year", "distance").agg(
        rank.cast("int").alias("deviation_rank")
    )
    return skew_safe_join(with_distance, ranks, ["reading_year", "distance"]).select(
        *deviations.columns, "deviation_rank"
    )


def heat_rate_excursions(
    readings: DataFrame,
    lookback: timedelta = timedelta(days=7),
    min_baseline_readings: int = 8,
    excess_pct: int = 5,
) -> DataFrame:
    """Return readings more than `excess_pct` above their plant's mean heat rate over the preceding `lookback`."""
    valid_readings = filter_with_plant_and_time(
        _filter_valid_heat_rates(readings)
    ).select("reading_id", "plant_id", "reading_timestamp", HEAT_RATE_COLUMN)
    fixed_point_rate = exact.to_fixed_point(HEAT_RATE_COLUMN)
    values_to_sum = {
        "baseline_readings": lit(1),
        "baseline_ticks": fixed_point_rate.cast("long"),
    }
    baselines = add_trailing_totals(
        valid_readings, ["plant_id"], "reading_timestamp", lookback, values_to_sum
    )

    count = col("baseline_readings")
    total = col("baseline_ticks").cast("double")
    # Compare whole numbers so rounding error cannot flag a reading that is exactly at the threshold.
    is_excursion = (count >= min_baseline_readings) & (
        fixed_point_rate * count * 100 > total * (100 + excess_pct)
    )
    baseline_mean = total / count / exact.FIXED_POINT_SCALE
    return baselines.filter(is_excursion).select(
        *valid_readings.columns,
        count,
        baseline_mean.alias("baseline_heat_rate"),
        exact.percent(col(HEAT_RATE_COLUMN) - baseline_mean, baseline_mean).alias(
            "excess_pct"
        ),
    )


def approx_heat_rate_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th heat rate percentiles per plant and for the fleet in a single pass."""
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    grain = when(isnull("plant_id"), "fleet").otherwise("plant")
    quantiles = approx_quantiles(
        _filter_valid_heat_rates(readings), "plant_id", HEAT_RATE_COLUMN, probabilities
    )
    return quantiles.select(
        grain.alias("grain"), "plant_id", col("count").alias("readings"), *probabilities
    )


def heat_rate_clipped_baseline(readings: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute each plant's baseline heat rate mean and standard deviation, sigma clipping until no outliers remain."""
    column_renames = {
        "values": "readings",
        "kept": "kept_readings",
        "mean": "baseline_heat_rate",
        "stddev": "baseline_stddev",
    }
    return sigma_clip(
        _filter_valid_heat_rates(readings), "plant_id", HEAT_RATE_COLUMN, sigmas
    ).withColumnsRenamed(column_renames)


def heat_rate_curve_fit(readings: DataFrame, min_readings: int = 30) -> DataFrame:
    """Fit a least-squares regression of heat rate on load per plant, so plants can be compared at equal load."""
    load = col("load_factor_pct")
    moments = {
        "readings": F.count("*"),
        "load_varies": F.min(load) < F.max(load),
        "mean_load": avg(load),
        "mean_rate": avg(HEAT_RATE_COLUMN),
        "load_variance": var_pop(load),
        "rate_variance": var_pop(HEAT_RATE_COLUMN),
        "covariance": covar_pop(load, HEAT_RATE_COLUMN),
    }
    plant_stats = (
        _filter_valid_heat_rates(readings)
        .filter((load > 0) & (load <= 100))
        .groupBy("plant_id")
        .agg(*alias_columns(moments))
    )
    slope = try_divide("covariance", "load_variance")
    intercept = col("mean_rate") - slope * col("mean_load")
    residual_variance = greatest(
        col("rate_variance") - slope * col("covariance"), lit(0.0)
    )
    fit_columns = {
        "slope": slope,
        "intercept": intercept,
        "full_load_heat_rate": intercept + slope * 100,
        "rmse": sqrt(residual_variance),
    }
    eligible_plants = plant_stats.filter(
        (col("readings") >= min_readings) & col("load_varies")
    )
    return eligible_plants.select("plant_id", "readings", *alias_columns(fit_columns))


def _filter_valid_heat_rates(readings: DataFrame) -> DataFrame:
    """Keep readings with a plant id and a heat rate. Cleaning has already set out-of-range heat rates to null."""
    return readings.filter(all_not_null("plant_id", HEAT_RATE_COLUMN))
