"""Queries about generation, availability and fuel."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.plans import star
from wattledger.queries.inputs import read
from wattledger.reports import availability, fuel, generation
from wattledger.sources.feeds import DELIVERIES, READINGS


def generation_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the generation control totals: row count, total energy and date range.

    The totals cover every clean reading, including those from unknown plants, so the fact tables must
    reconcile with them.
    """
    return generation.generation_totals(*read(spark, folder, "plant_readings"))


def load_profile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count readings per plant and load class.

    The class depends only on the load factor: peak from 90 percent, mid from 70, base above 0, and
    offline otherwise.
    """
    return generation.load_profile_counts(*read(spark, folder, "plant_readings"))


def plant_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each plant's performance over its full history.

    This aggregates the monthly fact table, so months are weighted equally and invoices for months
    without readings are excluded.
    """
    return generation.plant_summary(*read(spark, folder, "fact_monthly_performance"))


def fleet_kpi_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up KPIs by fleet, region, client and plant for the dashboard drill-down.

    Each group has one row per month and a total row with the period `ALL`. Only timestamped readings
    from registered plants are included.
    """
    return generation.fleet_kpi_rollup(
        *read(spark, folder, "fact_generation", "dim_plants")
    )


def quarterly_availability(
    spark: SparkSession, folder: str, threshold_pct: float = 95.0
) -> DataFrame:
    """Return quarterly availability and delivery per plant, flagging availability below the threshold.

    Contracts guarantee quarterly availability, but no feed contains the guaranteed value, so the caller
    supplies the threshold.
    """
    return generation.quarterly_availability(
        *read(spark, folder, "fact_generation"), threshold_pct
    )


def calendar_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Return availability as a share of each month's calendar hours, separating offline and missing hours.

    The monthly fact table measures availability over received readings only, which overstates it for a
    plant that stopped reporting. Here a three-hour slot is available if any unit was running in it.
    """
    return availability.calendar_availability(*read(spark, folder, "plant_readings"))


def outage_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each outage with its start, end and first critical alarm.

    An outage is a sequence of consecutive three-hour slots in which all of a plant's readings were
    offline. A slot without readings ends the outage.
    """
    return availability.outage_episodes(
        *read(spark, folder, "plant_readings", "equipment_alarms")
    )


def telemetry_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intervals in which a plant sent no readings.

    The availability factor does not account for these gaps. They are measured in three-hour slots,
    between a plant's first and last reading.
    """
    return availability.telemetry_gaps(*read(spark, folder, "plant_readings"))


def power_quality_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly frequency and voltage stability for each running plant.

    Frequency drift affects industrial clients long before a plant trips. Readings outside 49.8 to
    50.2 Hz are off band; those outside 48 to 52 Hz, which cleaning sets to null, are counted separately.
    """
    return generation.power_quality_monthly(*read(spark, folder, READINGS.name))


def monthly_fuel(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivered fuel volume and cost per plant and month.

    Invalid volumes and costs are excluded independently, so a delivery with one invalid value still
    contributes the other.
    """
    return star.monthly_fuel(*read(spark, folder, "fuel_deliveries"))


def fuel_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare gas delivered with gas consumed per plant and month, including the cumulative imbalance.

    Deliveries should stay close to consumption. A growing imbalance indicates a leak, a faulty meter or
    missing deliveries.
    """
    return fuel.fuel_balance(*read(spark, folder, "plant_readings", "fuel_deliveries"))


def fuel_supplier_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each gas supplier's volume-weighted monthly price and the deliveries not billed at unit cost.

    Fuel is the largest cost, so purchasing uses this to compare suppliers and find bills to dispute.
    """
    return fuel.fuel_supplier_prices(*read(spark, folder, DELIVERIES.name))
