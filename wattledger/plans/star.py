"""Gold star schema: transformations that build two dimensions and two fact tables from the silver tables."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, make_date, when

from wattledger.functions import exact, measures
from wattledger.functions.columns import alias_columns
from wattledger.functions.dates import month_start, year_month
from wattledger.operators.history import (
    EFFECTIVE_END,
    EFFECTIVE_START,
    IS_CURRENT,
    SKEY,
    get_current_versions,
)
from wattledger.operators.joins import LookupTable, skew_safe_join
from wattledger.operators.picking import highest_per_key
from wattledger.rules import DEFAULT_THRESHOLDS, FleetThresholds
from wattledger.sources.feeds import PLANTS


def dim_plants(
    plant_history_df: DataFrame, contract_history_df: DataFrame
) -> DataFrame:
    """Build one row per plant with its current specification and latest current contract, if any."""
    contract_columns = [
        "contract_id",
        "contract_type",
        "contracted_capacity_mw",
        "tariff_usd_per_mwh",
        "contract_start_date",
        "contract_end_date",
        "annual_contracted_revenue_usd",
    ]
    contracts_df = get_current_versions(contract_history_df).select(
        "plant_id", *contract_columns
    )
    latest_contracts_df = highest_per_key(
        contracts_df, ["plant_id"], ["contract_start_date", "contract_id"]
    )
    plants_df = get_current_versions(plant_history_df).join(
        latest_contracts_df, "plant_id", "left"
    )
    return plants_df.select(
        col(SKEY).alias("plant_key"),
        *PLANTS.columns,
        *contract_columns,
        exact.percent("contracted_capacity_mw", "installed_capacity_mw", 1).alias(
            "utilisation_capacity_pct"
        ),
    )


def dim_contracts(
    contract_history_df: DataFrame, plant_history_df: DataFrame, as_of: date
) -> DataFrame:
    """Build one row per contract version with its status, months remaining and current plant attributes."""
    plants_df = get_current_versions(plant_history_df).selectExpr(
        "plant_id", "plant_name", "location AS plant_location", "region AS plant_region"
    )
    months_remaining = when(
        col(IS_CURRENT), measures.months_until("contract_end_date", as_of)
    )
    return skew_safe_join(contract_history_df, plants_df, ["plant_id"]).select(
        col(SKEY).alias("contract_key"),
        "contract_id",
        "client_id",
        "client_name",
        *plants_df.columns,
        "contract_type",
        "contracted_capacity_mw",
        "tariff_usd_per_mwh",
        "contract_start_date",
        "contract_end_date",
        "contract_duration_years",
        "annual_contracted_revenue_usd",
        "billing_cycle",
        "currency",
        measures.contract_status(IS_CURRENT, "contract_end_date", as_of).alias(
            "contract_status"
        ),
        months_remaining.alias("months_remaining"),
        EFFECTIVE_START,
        EFFECTIVE_END,
        IS_CURRENT,
    )


def fact_generation(
    readings_df: DataFrame,
    plants_df: DataFrame,
    rules: FleetThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build one row per reading, with measures based on its plant's current capacity and tariff.

    Readings with no matching plant are kept with nulls. See `reports.tariffs` for point-in-time tariffs.
    """
    plant_lookup_df = plants_df.select(
        "plant_id",
        "plant_key",
        "contract_id",
        "client_name",
        "tariff_usd_per_mwh",
        measures.interval_energy("installed_capacity_mw", rules).alias(
            "theoretical_mwh"
        ),
        measures.interval_energy("contracted_capacity_mw", rules).alias(
            "contracted_mwh"
        ),
    )
    return (
        LookupTable(plant_lookup_df, ["plant_id"])
        .join_in_passes(readings_df)
        .select(
            "reading_id",
            "plant_id",
            "plant_key",
            "contract_id",
            "client_name",
            "reading_timestamp",
            "reading_date",
            "reading_year",
            "reading_month",
            "reading_hour",
            "mw_output",
            "energy_mwh",
            "theoretical_mwh",
            "contracted_mwh",
            "load_factor_pct",
            "load_profile",
            "heat_rate_btu_kwh",
            "fuel_consumed_mscf",
            "frequency_hz",
            "voltage_kv",
            "status",
            "is_available",
            measures.energy_value("energy_mwh", "tariff_usd_per_mwh").alias(
                "billed_revenue_estimate_usd"
            ),
        )
    )


def fact_monthly_performance(
    facts_df: DataFrame, deliveries_df: DataFrame, invoices_df: DataFrame
) -> DataFrame:
    """Build one row per plant and month with readings, combining generation KPIs, fuel cost and billing.

    Generation, fuel and billing are each aggregated to that grain before joining, so multiple
    invoices or fuel deliveries from other months cannot cause join fan-out.
    """
    join_keys = ["plant_id", "reading_ym"]
    fuel_df = monthly_fuel(deliveries_df).withColumnRenamed("delivery_ym", "reading_ym")
    billing_df = monthly_billing(invoices_df).withColumnRenamed(
        "billing_period", "reading_ym"
    )
    generation_df = monthly_generation(facts_df)
    return (
        generation_df.join(billing_df, join_keys, "left")
        .join(fuel_df, join_keys, "left")
        .select(
            *generation_df.columns,
            "total_invoice_usd",
            "payment_status",
            "total_fuel_mscf",
            "total_fuel_cost_usd",
            exact.exact_ratio("total_fuel_cost_usd", "total_energy_mwh", 2).alias(
                "fuel_cost_per_mwh"
            ),
        )
    )


def monthly_generation(facts_df: DataFrame) -> DataFrame:
    """Aggregate energy, availability, capacity factor, delivery and estimated revenue by plant and month."""
    energy_mwh, theoretical_mwh, contracted_mwh = map(
        exact.total, ("energy_mwh", "theoretical_mwh", "contracted_mwh")
    )
    kpis = {
        "reading_ym": year_month(make_date("reading_year", "reading_month", lit(1))),
        "total_energy_mwh": energy_mwh,
        "total_theoretical_mwh": theoretical_mwh,
        "total_contracted_mwh": contracted_mwh,
        "availability_factor_pct": availability_factor(),
        "capacity_factor_pct": exact.percent(energy_mwh, theoretical_mwh, 2),
        "contracted_delivery_pct": exact.percent(energy_mwh, contracted_mwh, 2),
        "avg_load_factor_pct": exact.mean("load_factor_pct"),
        "avg_heat_rate_btu_kwh": exact.mean("heat_rate_btu_kwh"),
        "estimated_revenue_usd": exact.total("billed_revenue_estimate_usd"),
    }
    dimension_columns = ["plant_id", "plant_key", "contract_id", "client_name"]
    return facts_df.groupBy(*dimension_columns, "reading_year", "reading_month").agg(
        *alias_columns(kpis)
    )


def availability_factor() -> Column:
    """Return an aggregate expression for available readings as a percentage of readings with a non-null ID."""
    return exact.percent(F.sum("is_available"), count("reading_id"), 2)


def monthly_fuel(deliveries_df: DataFrame) -> DataFrame:
    """Aggregate the count, volume and cost of cleaned deliveries by plant and month."""
    return aggregate_by_plant_month(
        deliveries_df,
        "delivery_date",
        "delivery_ym",
        deliveries=count("*"),
        total_fuel_mscf=exact.total("volume_mscf"),
        total_fuel_cost_usd=exact.total("total_cost_usd"),
    )


def monthly_billing(invoices_df: DataFrame) -> DataFrame:
    """Sum invoices by plant and billing period.

    The payment status is the highest-priority one in the group: outstanding, then unknown, then paid.
    """
    status_priority = (measures.OUTSTANDING, measures.UNKNOWN_PAYMENT, measures.PAID)
    status_exprs = [
        when(bool_or(col("payment_status") == status), status)
        for status in status_priority
    ]
    return invoices_df.groupBy("plant_id", "billing_period").agg(
        exact.total("total_invoice_usd").alias("total_invoice_usd"),
        coalesce(*status_exprs).alias("payment_status"),
    )


def aggregate_by_plant_month(
    df: DataFrame, time_column: str, period_column: str, /, **totals: Column
) -> DataFrame:
    """Aggregate by plant and the month of `time_column`, returned as a `yyyy-MM` string in `period_column`."""
    monthly_df = df.groupBy(
        "plant_id", month_start(time_column).alias(period_column)
    ).agg(*alias_columns(totals))
    return monthly_df.withColumn(period_column, year_month(period_column))
