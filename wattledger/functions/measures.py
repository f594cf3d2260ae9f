"""Domain constants and row-level measure formulas for the power plant fleet."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_add, datediff, lit, upper, when

from wattledger.functions import exact
from wattledger.functions.cleaning import standardize_label
from wattledger.functions.columns import ColumnOrName, column
from wattledger.rules import DEFAULT_THRESHOLDS, FleetThresholds

# Calendar averages used in commercial terms.
HOURS_PER_YEAR = 8760
DAYS_PER_YEAR = 365.25
DAYS_PER_MONTH = 30.44

# Canonical status labels. The source systems use inconsistent casing.
OFFLINE = "OFFLINE"
CRITICAL = "CRITICAL"
WARNING = "WARNING"
INFO = "INFO"
UNKNOWN_SEVERITY = "UNKNOWN"
PAID = "Paid"
OUTSTANDING = "Outstanding"
UNKNOWN_PAYMENT = "Unknown"
ACTIVE = "Active"
EXPIRED = "Expired"
SUPERSEDED = "Superseded"


def is_offline(status: ColumnOrName = "status") -> Column:
    """Return true if a reading's status is offline. The result is never null."""
    return upper(status).eqNullSafe(OFFLINE)


def availability_flag(status: ColumnOrName = "status") -> Column:
    """Return 0 for an offline reading and 1 otherwise. A unit is assumed available unless it reports offline."""
    return (~is_offline(status)).cast("int")


def is_critical(severity: ColumnOrName = "severity") -> Column:
    """Return true if an alarm's severity is critical. The result is never null."""
    return upper(severity).eqNullSafe(CRITICAL)


def standardize_severity(severity: ColumnOrName = "severity") -> Column:
    """Map an alarm's severity to its canonical label."""
    return standardize_label(severity, (CRITICAL, WARNING, INFO), UNKNOWN_SEVERITY)


def standardize_payment_status(status: ColumnOrName = "payment_status") -> Column:
    """Map an invoice's payment status to its canonical label."""
    return standardize_label(status, (PAID, OUTSTANDING), UNKNOWN_PAYMENT)


def load_profile(
    load_pct: ColumnOrName, rules: FleetThresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Classify a load factor as PEAK, MID or BASE, or as OFFLINE if it is null or not positive."""
    load = column(load_pct)
    bands = {
        "PEAK": load >= rules.peak_load_pct,
        "MID": load >= rules.mid_load_pct,
        "BASE": load > 0,
    }
    return coalesce(
        *(when(condition, band) for band, condition in bands.items()), lit(OFFLINE)
    )


def interval_energy(
    power_mw: ColumnOrName, rules: FleetThresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Convert output or capacity in MW to energy in MWh over one reading interval."""
    return exact.exact_product(power_mw, lit(float(rules.reading_hours)), 4)


def energy_value(energy_mwh: ColumnOrName, tariff: ColumnOrName) -> Column:
    """Return the value of the energy at the given tariff, rounded to the cent."""
    return exact.exact_product(energy_mwh, tariff, 2)


def annual_revenue(
    capacity_mw: ColumnOrName,
    tariff: ColumnOrName,
    rules: FleetThresholds = DEFAULT_THRESHOLDS,
) -> Column:
    """Return a contract's annual revenue at the contracted availability."""
    available_hours = HOURS_PER_YEAR * rules.contracted_availability
    return energy_value(
        exact.round_to_scale(column(capacity_mw) * available_hours), tariff
    )


def years_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of average-length years from `start` to `end`, rounded to one decimal place."""
    return exact.exact_ratio(datediff(end, start), lit(DAYS_PER_YEAR), 1)


def months_until(end: ColumnOrName, as_of: date) -> Column:
    """Return the number of average-length months until `end`, to one decimal place. Negative for past dates."""
    return exact.exact_ratio(datediff(end, lit(as_of)), lit(DAYS_PER_MONTH), 1)


def downtime_hours(severity: ColumnOrName, minutes: ColumnOrName) -> Column:
    """Return the downtime caused by an alarm, in hours. Only critical alarms stop a unit."""
    downtime_minutes = when(is_critical(severity), column(minutes)).otherwise(0)
    return exact.exact_ratio(downtime_minutes, lit(60), 3)


def is_overdue(
    status: ColumnOrName,
    invoice_date: ColumnOrName,
    as_of: date,
    rules: FleetThresholds = DEFAULT_THRESHOLDS,
) -> Column:
    """Return true if an invoice is still outstanding after its payment term. The result is never null."""
    past_due = date_add(invoice_date, rules.payment_term_days) < lit(as_of)
    return (past_due & (standardize_payment_status(status) == OUTSTANDING)).eqNullSafe(
        True
    )


def contract_status(
    is_current: ColumnOrName, end_date: ColumnOrName, as_of: date
) -> Column:
    """Return Active for the current version, even past its end date, and Expired or Superseded otherwise."""
    inactive_status = when(column(end_date) < lit(as_of), EXPIRED).otherwise(SUPERSEDED)
    return when(column(is_current), ACTIVE).otherwise(inactive_status)
