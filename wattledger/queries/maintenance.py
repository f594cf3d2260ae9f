"""Queries about alarms and fuel efficiency."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.queries.inputs import read
from wattledger.reports import alarms, heat_rate
from wattledger.sources.feeds import READINGS


def alarm_downtime_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plant's monthly hours under critical alarm, with overlapping intervals merged.

    Summing durations overstates downtime because alarms overlap during alarm floods; both totals are
    reported. Alarms are split at month boundaries, and unresolved alarms are excluded.
    """
    return alarms.alarm_downtime_monthly(*read(spark, folder, "equipment_alarms"))


def equipment_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Return each machine's failure count, mean time between failures (MTBF) and mean time to repair (MTTR).

    A failure is a distinct timestamp at which the machine raised a critical alarm, so duplicate alarms
    affect neither mean.
    """
    return alarms.equipment_reliability(*read(spark, folder, "equipment_alarms"))


def readings_under_critical_alarm(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw readings taken while a critical alarm was open at the plant.

    These show plants that kept running during an alarm. An alarm is open from its raised time (inclusive)
    to its resolved time (exclusive), or indefinitely if it is unresolved.
    """
    return alarms.readings_under_critical_alarm(
        *read(spark, folder, READINGS.name, "equipment_alarms")
    )


def alarm_operating_context(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each alarm to its plant's most recent prior raw reading.

    This gives the operating state when the alarm was raised. If that reading is more than six hours old,
    it is considered stale and the reading columns are null.
    """
    return alarms.alarm_operating_context(
        *read(spark, folder, "equipment_alarms", READINGS.name)
    )


def top_alarm_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plant's top three alarm codes by downtime.

    Downtime is the sum of the positive durations of critical alarms. Each share is relative to all of
    the plant's codes, and shows maintenance the potential gain.
    """
    return alarms.top_alarm_codes(*read(spark, folder, "equipment_alarms"))


def approx_alarming_equipment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct count of machines that raised alarms, by severity and month and overall.

    Many alarms from a few machines suggest repairs are needed; alarms from many machines suggest the
    thresholds need review. The alarm count is exact.
    """
    return alarms.approx_alarming_equipment(*read(spark, folder, "equipment_alarms"))


def approx_frequent_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent plant and alarm code pairs (heavy hitters) across the fleet.

    These are the nuisance alarms. Every pair with at least 0.2 percent of all alarms is included, and
    none with less than 0.1 percent.
    """
    return alarms.approx_frequent_alarms(*read(spark, folder, "equipment_alarms"))


def heat_rate_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Rank plants by the absolute deviation of their yearly mean heat rate from the fleet mean.

    Rank 1 is the largest deviation in either direction: too high wastes gas, and too low suggests a faulty
    meter. All readings are weighted equally in the fleet mean.
    """
    return heat_rate.heat_rate_deviation(*read(spark, folder, "plant_readings"))


def heat_rate_excursions(spark: SparkSession, folder: str) -> DataFrame:
    """Return readings whose heat rate spikes above their plant's trailing seven-day mean.

    A reading is included if it is more than 5 percent above the mean of the preceding 168 hours, given at
    least eight readings in that window. This is an early sign of fouling or a failing sensor.
    """
    return heat_rate.heat_rate_excursions(*read(spark, folder, "plant_readings"))


def approx_heat_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate heat rate quantiles for each plant and for the fleet.

    The median and the 5th and 95th percentiles are more robust to outliers than the mean, so they
    describe a plant better.
    """
    return heat_rate.approx_heat_rate_quantiles(*read(spark, folder, "plant_readings"))


def heat_rate_clipped_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each plant's baseline heat rate using iterative sigma clipping.

    Values more than three standard deviations from the mean are removed repeatedly until no outliers
    remain. The result is a robust basis for alarm limits.
    """
    return heat_rate.heat_rate_clipped_baseline(*read(spark, folder, "plant_readings"))


def heat_rate_curve_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each plant's efficiency curve as a linear regression of heat rate on load.

    Plants burn more fuel per MWh at low load, so they are only comparable on the fitted line, such as at
    full load. The fit requires at least 30 readings and two distinct load values per plant.
    """
    return heat_rate.heat_rate_curve_fit(*read(spark, folder, "plant_readings"))
