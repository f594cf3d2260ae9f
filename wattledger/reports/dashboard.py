"""Reports across the gold tables: the plant dashboard and a before/after comparison of monthly totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wattledger.functions import exact
from wattledger.functions.columns import alias_columns
from wattledger.operators.quarantine import union_by_name
from wattledger.plans.star import aggregate_by_plant_month

# Monthly measures that a repair can change, mapped to the column holding the pre-repair value.
_MEASURE_TO_OLD_COLUMN = {
    "total_energy_mwh": "old_energy_mwh",
    "total_invoice_usd": "old_invoice_usd",
    "total_fuel_cost_usd": "old_fuel_cost_usd",
}


def plant_dashboard(
    plants: DataFrame, contracts: DataFrame, facts: DataFrame, monthly_facts: DataFrame
) -> DataFrame:
    """Return one row per plant in the dimension, with metrics from the other three gold tables.

    Each table is aggregated to one row per plant before the join to avoid fan-out.
    """
    version_counts = contracts.groupBy("plant_id").agg(
        count("*").alias("contract_versions")
    )
    generation = facts.groupBy("plant_key").agg(
        count("*").alias("readings"),
        exact.total("energy_mwh").alias("energy_mwh"),
        exact.total("billed_revenue_estimate_usd").alias("estimated_revenue_usd"),
        F.max("reading_date").alias("last_reading_date"),
    )
    financials = monthly_facts.groupBy("plant_id").agg(
        count("*").alias("monthly_rows"),
        exact.total("total_invoice_usd").alias("invoiced_usd"),
        exact.total("total_fuel_cost_usd").alias("fuel_cost_usd"),
    )
    id_columns = ["plant_id", "plant_key", "client_id", "contract_id"]
    dashboard = (
        plants.select(id_columns)
        .join(version_counts, "plant_id", "left")
        .join(generation, "plant_key", "left")
    )
    return dashboard.join(financials, "plant_id", "left").fillna(
        0, ["contract_versions", "readings", "monthly_rows"]
    )


def compare_monthly_totals(
    old_facts: DataFrame,
    old_monthly_facts: DataFrame,
    facts: DataFrame,
    monthly_facts: DataFrame,
) -> DataFrame:
    """Compare reading counts, energy, billing and fuel cost per plant-month before and after rows were added."""
    grain = ["plant_id", "reading_ym"]
    measures = list(_MEASURE_TO_OLD_COLUMN)
    monthly_dfs = [
        aggregate_by_plant_month(
            facts, "reading_date", "reading_ym", readings=count("*")
        ),
        aggregate_by_plant_month(
            old_facts, "reading_date", "reading_ym", old_readings=count("*")
        ),
        monthly_facts.select(*grain, *measures),
        old_monthly_facts.select(*grain, *measures).withColumnsRenamed(
            _MEASURE_TO_OLD_COLUMN
        ),
    ]
    reading_count = F.max("readings")
    count_aggs = {
        "readings": reading_count,
        "recovered_readings": reading_count - exact.zero_if_null(F.max("old_readings")),
    }
    measure_aggs = {
        name: F.max(name) for name in (*measures, *_MEASURE_TO_OLD_COLUMN.values())
    }
    return (
        union_by_name(monthly_dfs)
        .groupBy(grain)
        .agg(*alias_columns(count_aggs | measure_aggs))
    )
