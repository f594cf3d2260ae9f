"""Fleet generation reports, from control totals to the dashboard's KPI rollup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_if,
    explode,
    get,
    grouping_id,
    lit,
    quarter,
)

from wattledger.functions import exact
from wattledger.functions.columns import all_not_null, alias_columns
from wattledger.functions.dates import ALL_TIME
from wattledger.operators.joins import skew_safe_join
from wattledger.plans.checks import generation_control_totals
from wattledger.plans.cleansing import clean_readings
from wattledger.plans.star import availability_factor, aggregate_by_plant_month
from wattledger.rules import DEFAULT_THRESHOLDS, FleetThresholds


def filter_with_plant_and_time(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null plant id and timestamp."""
    return readings.filter(all_not_null("plant_id", "reading_timestamp"))


def generation_totals(readings: DataFrame) -> DataFrame:
    """Return one row with the count, total energy and date range of cleaned readings or their fact rows."""
    return readings.agg(*alias_columns(generation_control_totals()))


def load_profile_counts(readings: DataFrame) -> DataFrame:
    """Count readings per plant and load profile, sorted by those keys."""
    keys = ["plant_id", "load_profile"]
    return readings.groupBy(keys).agg(count("*").alias("readings")).orderBy(keys)


def plant_summary(monthly_facts: DataFrame) -> DataFrame:
    """Summarize each plant's full history in one row, sorted by plant id. Averages weight all months equally."""
    metrics = {
        "avg_availability_pct": exact.mean("availability_factor_pct"),
        "avg_capacity_factor_pct": exact.mean("capacity_factor_pct"),
        "total_mwh": exact.total("total_energy_mwh"),
        "total_billed_usd": exact.total("total_invoice_usd"),
    }
    return (
        monthly_facts.groupBy("plant_id")
        .agg(*alias_columns(metrics))
        .orderBy("plant_id")
    )


def quarterly_availability(facts: DataFrame, threshold_pct: float) -> DataFrame:
    """Compute availability and delivery against contract per plant and quarter, flagging low availability."""
    with_quarter = filter_with_plant_and_time(facts).withColumn(
        "reading_quarter", quarter("reading_date")
    )
    quarterly_totals = with_quarter.groupBy(
        "plant_id", "reading_year", "reading_quarter"
    ).agg(
        availability_factor().alias("availability_factor_pct"),
        exact.total("energy_mwh").alias("total_energy_mwh"),
        exact.total("contracted_mwh").alias("total_contracted_mwh"),
    )
    return quarterly_totals.withColumns(
        {
            "contracted_delivery_pct": exact.percent(
                "total_energy_mwh", "total_contracted_mwh", 2
            ),
            "below_threshold": col("availability_factor_pct") < threshold_pct,
        }
    )


def power_quality_monthly(
    raw_readings: DataFrame,
    frequency_band: tuple[float, float] = (49.8, 50.2),
    rules: FleetThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute frequency and voltage stability metrics for running units, per plant and month.

    Frequencies that cleaning sets to null are counted separately and excluded from the other frequency metrics.

    Args:
        frequency_band: Inclusive range of frequencies in Hz that are considered stable.
    """
    readings = clean_readings(
        raw_readings.withColumn("reported_hz", col("frequency_hz")), rules
    )
    off_band_count = count_if(~col("frequency_hz").between(*frequency_band))
    return aggregate_by_plant_month(
        filter_with_plant_and_time(readings).filter(col("is_available") == 1),
        "reading_timestamp",
        "reading_ym",
        running_readings=count("*"),
        avg_frequency_hz=exact.mean("frequency_hz"),
        off_band_readings=off_band_count,
        off_band_pct=exact.percent(off_band_count, count("frequency_hz")),
        impossible_frequencies=count("reported_hz") - count("frequency_hz"),
        min_voltage_kv=F.min("voltage_kv"),
        avg_voltage_kv=exact.mean("voltage_kv"),
        max_voltage_kv=F.max("voltage_kv"),
    )


def fleet_kpi_rollup(facts: DataFrame, plants: DataFrame) -> DataFrame:
    """Roll up monthly and all-time KPIs for registered plants at fleet, region, client and plant level.

    Facts are pre-aggregated to plant-months before any fan-out. The rollup input then has one
    row per plant and period, so a plain count gives the number of distinct plants.
    """
    count_columns = ["readings", "available"]
    amount_columns = ["energy_mwh", "estimated_revenue_usd", "theoretical_mwh"]
    sums = {name: F.sum(name) for name in count_columns} | {
        name: exact.total(name) for name in amount_columns
    }
    monthly_totals = aggregate_by_plant_month(
        filter_with_plant_and_time(facts),
        "reading_timestamp",
        "period",
        readings=count("*"),
        available=F.sum("is_available"),
        energy_mwh=exact.total("energy_mwh"),
        estimated_revenue_usd=exact.total("billed_revenue_estimate_usd"),
        theoretical_mwh=exact.total("theoretical_mwh"),
    )
    with_all_time = monthly_totals.withColumn(
        "period", explode(array("period", lit(ALL_TIME)))
    )
    plant_periods = with_all_time.groupBy("plant_id", "period").agg(
        *alias_columns(sums)
    )

    hierarchy = ["region", "client_id", "plant_id"]
    grouping_sets = [
        ["period", *hierarchy[:depth]] for depth in range(len(hierarchy) + 1)
    ]
    grain = get(lit(["plant", "client", "region", "fleet"]), bit_count(grouping_id()))
    with_hierarchy = skew_safe_join(
        plant_periods, plants.select(hierarchy), ["plant_id"], "inner"
    )
    rolled_up = with_hierarchy.groupingSets(grouping_sets, "period", *hierarchy).agg(
        grain.alias("grain"), count("*").alias("plants"), *alias_columns(sums)
    )
    return rolled_up.select(
        "grain",
        *hierarchy,
        "period",
        "plants",
        "readings",
        "energy_mwh",
        "estimated_revenue_usd",
        exact.percent("available", "readings").alias("availability_pct"),
        exact.percent("energy_mwh", "theoretical_mwh").alias("capacity_factor_pct"),
    )
