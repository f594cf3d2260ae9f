"""Silver-layer rules: reject conditions, cleansing transformations and SCD2 versioning config.

Every function is a projection or a filter. None triggers a shuffle, and extra columns pass through unchanged.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, isnull

from wattledger.functions import cleaning, measures
from wattledger.functions.dates import calendar_parts
from wattledger.operators.history import VersioningConfig, fingerprint
from wattledger.operators.quarantine import (
    RejectConditions,
    get_valid_rows,
    get_rejected_rows,
)
from wattledger.rules import DEFAULT_THRESHOLDS, FleetThresholds
from wattledger.sources.feeds import (
    ALARMS,
    CONTRACTS,
    DELIVERIES,
    INVOICES,
    PLANTS,
    READINGS,
)

# Tracked columns are hashed in the order listed. Changing either list creates a new version of every record.
PLANT_VERSIONING = VersioningConfig(
    key="plant_id",
    tracked=(
        "plant_name",
        "location",
        "region",
        "installed_capacity_mw",
        "available_capacity_mw",
        "fuel_type",
        "client_id",
        "client_name",
        "last_upgrade_date",
    ),
    tie_break=("commissioning_date",),
)
CONTRACT_VERSIONING = VersioningConfig(
    key="contract_id",
    tracked=(
        "tariff_usd_per_mwh",
        "contracted_capacity_mw",
        "contract_end_date",
        "billing_cycle",
        "currency",
    ),
    tie_break=("plant_id", "client_id", "client_name", "contract_type"),
    term_start="contract_start_date",
)

# The `dq_source` value recorded on each feed's quarantined rows.
PLANT_SOURCE = "silver_plant_master"
CONTRACT_SOURCE = "silver_contracts"
READING_SOURCE = "silver_plant_readings"


def clean_plants(
    raw: DataFrame, rules: FleetThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the valid plant rows, standardised and hashed for change detection."""
    cleaned_cols = {
        "plant_name": cleaning.trim_and_title_case("plant_name"),
        "region": cleaning.default_if_blank("region", rules.default_region),
        "available_capacity_mw": cleaning.cap_at(
            "available_capacity_mw", "installed_capacity_mw"
        ),
    }
    return fingerprint(
        get_valid_rows(PLANTS.conform(raw), _plant_reject_conditions()).withColumns(
            cleaned_cols
        ),
        PLANT_VERSIONING,
    )


def clean_contracts(
    raw: DataFrame, rules: FleetThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the valid contracts, standardised and hashed for change detection, with duration and annual revenue."""
    columns = {
        "client_name": cleaning.trim_and_title_case("client_name"),
        "billing_cycle": cleaning.trim_and_title_case("billing_cycle"),
        "contract_type": cleaning.trim_and_uppercase("contract_type"),
        "contract_duration_years": measures.years_between(
            "contract_start_date", "contract_end_date"
        ),
        "annual_contracted_revenue_usd": measures.annual_revenue(
            "contracted_capacity_mw", "tariff_usd_per_mwh", rules
        ),
    }
    valid_contracts = get_valid_rows(
        CONTRACTS.conform(raw), _contract_reject_conditions()
    )
    return fingerprint(valid_contracts.withColumns(columns), CONTRACT_VERSIONING)


def clean_readings(
    raw: DataFrame, rules: FleetThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Clamp or null out invalid values, and derive energy, availability and load profile. No rows are dropped."""
    cleaned_cols = {
        "mw_output": cleaning.floor_at_zero("mw_output"),
        "heat_rate_btu_kwh": cleaning.null_if_out_of_range(
            "heat_rate_btu_kwh", rules.heat_rate_range
        ),
        "frequency_hz": cleaning.null_if_out_of_range(
            "frequency_hz", rules.frequency_range
        ),
    }
    derived_cols = {
        "energy_mwh": measures.interval_energy("mw_output", rules),
        "is_available": measures.availability_flag(),
        "load_profile": measures.load_profile("load_factor_pct", rules),
        **calendar_parts(
            "reading_timestamp", "reading", "date", "hour", "month", "year"
        ),
    }
    return READINGS.conform(raw).withColumns(cleaned_cols).withColumns(derived_cols)


def clean_alarms(raw: DataFrame) -> DataFrame:
    """Standardise alarm severity and derive downtime hours. No rows are dropped."""
    columns = {
        "severity": measures.standardize_severity(),
        "downtime_hrs": measures.downtime_hours("severity", "duration_minutes"),
        **calendar_parts("alarm_timestamp", "alarm", "date", "month", "year"),
    }
    return ALARMS.conform(raw).withColumns(columns)


def clean_invoices(
    raw: DataFrame, as_of: date, rules: FleetThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Standardise payment status, and derive days to payment and the overdue flag. No rows are dropped."""
    columns = {
        "payment_status": measures.standardize_payment_status(),
        "days_to_payment": datediff("payment_date", "invoice_date"),
        "is_overdue": measures.is_overdue(
            "payment_status", "invoice_date", as_of, rules
        ),
    }
    return INVOICES.conform(raw).withColumns(columns)


def clean_deliveries(raw: DataFrame) -> DataFrame:
    """Null out non-positive volumes and negative costs, independently of each other. No rows are dropped."""
    columns = {
        "volume_mscf": cleaning.null_if_not_positive("volume_mscf"),
        "total_cost_usd": cleaning.null_if_negative("total_cost_usd"),
        **calendar_parts("delivery_date", "delivery", "month", "year"),
    }
    return DELIVERIES.conform(raw).withColumns(columns)


def rejected_plants(raw: DataFrame, stamp: Column) -> DataFrame:
    """Return exactly the plant rows that `clean_plants` filters out."""
    return get_rejected_rows(
        PLANTS.conform(raw), _plant_reject_conditions(), PLANT_SOURCE, stamp
    )


def rejected_contracts(raw: DataFrame, stamp: Column) -> DataFrame:
    """Return exactly the contract rows that `clean_contracts` filters out."""
    return get_rejected_rows(
        CONTRACTS.conform(raw), _contract_reject_conditions(), CONTRACT_SOURCE, stamp
    )


def find_invalid_readings(
    raw: DataFrame, stamp: Column, rules: FleetThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one copy of the raw reading for each invalid value that cleaning would overwrite.

    An offline unit reports a heat rate of 0, which is not treated as a sensor fault.
    """
    heat_rate = col("heat_rate_btu_kwh")
    is_idle = (heat_rate == 0) & measures.is_offline()
    reject_conditions = {
        "negative_output": col("mw_output") < 0,
        "heat_rate_out_of_range": ~heat_rate.between(*rules.heat_rate_range) & ~is_idle,
        "frequency_out_of_range": ~col("frequency_hz").between(*rules.frequency_range),
    }
    return get_rejected_rows(
        READINGS.conform(raw), reject_conditions, READING_SOURCE, stamp
    )


def _plant_reject_conditions() -> RejectConditions:
    return {"null_business_key": isnull("plant_id")}


def _contract_reject_conditions() -> RejectConditions:
    has_null_key = isnull("contract_id")
    return {
        "null_key_or_negative_tariff": has_null_key | (col("tariff_usd_per_mwh") < 0),
        "null_tariff": ~has_null_key & isnull("tariff_usd_per_mwh"),
    }
