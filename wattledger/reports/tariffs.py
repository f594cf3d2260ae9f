"""Revenue and invoice audits using point-in-time tariffs from the contract history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    struct,
    to_date,
    translate,
    when,
)

from wattledger.functions import exact
from wattledger.functions.columns import alias_columns
from wattledger.functions.dates import parse_year_month
from wattledger.functions.measures import energy_value
from wattledger.operators.as_of import join_effective_version
from wattledger.operators.history import EFFECTIVE_START, SKEY
from wattledger.plans.star import aggregate_by_plant_month
from wattledger.reports.generation import filter_with_plant_and_time

TARIFF_COLUMN = "tariff_usd_per_mwh"

_HEX_DIGITS = "0123456789abcdef"


def tariff_as_of(readings: DataFrame, contract_history: DataFrame) -> DataFrame:
    """Join each reading to the contract version and tariff effective for its plant on the reading date."""
    reading_keys = readings.select("reading_id", "plant_id", "reading_timestamp")
    reading_date = to_date("reading_timestamp")
    return _join_effective_contract(
        reading_keys,
        contract_history,
        "plant_id",
        reading_date,
        ["contract_key", "contract_id", TARIFF_COLUMN],
    )


def revenue_restatement(facts: DataFrame, contract_history: DataFrame) -> DataFrame:
    """Compare revenue at the historical tariff with the fact table's current-tariff estimate, per plant and month."""
    with_tariff = _join_effective_contract(
        filter_with_plant_and_time(facts),
        contract_history,
        "plant_id",
        col("reading_date"),
        [TARIFF_COLUMN],
    )
    current_revenue = exact.total("billed_revenue_estimate_usd")
    restated_revenue = exact.total(energy_value("energy_mwh", TARIFF_COLUMN))
    is_uncovered = isnull(TARIFF_COLUMN)
    return aggregate_by_plant_month(
        with_tariff,
        "reading_date",
        "reading_ym",
        readings=count("*"),
        current_revenue_usd=current_revenue,
        restated_revenue_usd=restated_revenue,
        uncovered_readings=count_if(is_uncovered),
        uncovered_mwh=exact.sum_or_zero(when(is_uncovered, col("energy_mwh"))),
        restatement_usd=exact.round_to_scale(
            exact.zero_if_null(restated_revenue) - exact.zero_if_null(current_revenue)
        ),
    )


def invoice_tariff_audit(
    invoices: DataFrame, contract_history: DataFrame, tolerance_usd: float = 0.01
) -> DataFrame:
    """Check each invoice's energy charge against the contract tariff effective on the first day of its period."""
    return _add_expected_charges(invoices, contract_history).select(
        "invoice_id",
        "contract_id",
        "billing_period",
        "energy_delivered_mwh",
        "energy_charge_usd",
        "contract_key",
        TARIFF_COLUMN,
        "expected_charge_usd",
        "gap_usd",
        (F.abs("gap_usd") > tolerance_usd).alias("is_mismatch"),
    )


def invoice_explanation(
    invoices: DataFrame, contract_history: DataFrame, readings: DataFrame
) -> DataFrame:
    """Split each plant-month's billing into capacity, energy, tariff error and residual, and join its telemetry."""
    components = {
        "capacity_usd": exact.total("capacity_charge_usd"),
        "energy_at_tariff_usd": exact.total("expected_charge_usd"),
        "tariff_error_usd": exact.total("gap_usd"),
    }
    total_billed = exact.total("total_invoice_usd")
    metrics = {
        "invoices": count("*"),
        "billed_usd": total_billed,
        **components,
        "unexplained_usd": exact.round_to_scale(
            total_billed - sum(components.values())
        ),
        "invoiced_mwh": exact.total("energy_delivered_mwh"),
    }
    grain = ["plant_id", "billing_period"]
    required_columns = [
        "plant_id",
        "total_invoice_usd",
        "capacity_charge_usd",
        "gap_usd",
    ]
    monthly_billing = (
        _add_expected_charges(invoices, contract_history)
        .dropna(subset=required_columns)
        .groupBy(grain)
        .agg(*alias_columns(metrics))
    )
    telemetry = aggregate_by_plant_month(
        filter_with_plant_and_time(readings),
        "reading_timestamp",
        "billing_period",
        metered_mwh=exact.total("energy_mwh"),
        offline_readings=count_if(col("is_available") == 0),
    )
    return monthly_billing.join(telemetry, grain, "left").fillna(
        {"offline_readings": 0}
    )


def _add_expected_charges(
    invoices: DataFrame, contract_history: DataFrame
) -> DataFrame:
    period_start = parse_year_month("billing_period")
    with_tariff = _join_effective_contract(
        invoices,
        contract_history,
        "contract_id",
        period_start,
        ["contract_key", TARIFF_COLUMN],
    )
    with_expected_charge = with_tariff.withColumn(
        "expected_charge_usd", energy_value("energy_delivered_mwh", TARIFF_COLUMN)
    )
    return with_expected_charge.withColumn(
        "gap_usd",
        exact.round_to_scale(col("energy_charge_usd") - col("expected_charge_usd")),
    )


def _join_effective_contract(
    df: DataFrame,
    history: DataFrame,
    join_key: str,
    as_of_date: Column,
    columns: list[str],
) -> DataFrame:
    """Join each row to the contract version effective on `as_of_date`.

    Ties are broken by highest contract id, then lowest surrogate key. Inverting the key's hex
    digits reverses its sort order.
    """
    return join_effective_version(
        df,
        history.withColumnRenamed(SKEY, "contract_key"),
        join_key,
        as_of_date,
        valid=("contract_start_date", "contract_end_date"),
        known_from=EFFECTIVE_START,
        tie_break=struct(
            "contract_id", translate("contract_key", _HEX_DIGITS, _HEX_DIGITS[::-1])
        ),
        columns=columns,
    )
