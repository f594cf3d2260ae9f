"""Publish data for valid plants while holding back readings whose master data is missing.

With the gates enforced, one unregistered plant blocks the entire gold refresh. This module routes its readings to
a separate table instead. Every run re-evaluates them, so they are released once the plant and its contract exist.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from wattledger.functions import exact
from wattledger.operators.joins import LookupTable
from wattledger.operators.quarantine import union_by_name
from wattledger.plans import checks, star
from wattledger.plans.gold import TableProvider, write_and_publish_tables
from wattledger.plans.lakehouse import (
    GOLD_STAMP,
    Lakehouse,
    RunContext,
    log_load_metrics,
    replace_audit_columns,
)
from wattledger.sources.scratch import Saved, scratch_scope
from wattledger.sources.tables import StoredTable
from wattledger.sources.writing import Metrics

PUBLISHED = "published"
NO_CONTRACT = "no_contract"
UNKNOWN_PLANT = "unknown_plant"


def held_readings_table(lake: Lakehouse) -> StoredTable:
    """Return the table of cleaned readings excluded from the fact table, each with its `hold_reason`."""
    return StoredTable(lake.spark, f"{lake.root}/gold/held_readings")


@scratch_scope()
def publish_with_holdback(
    lake: Lakehouse, source: TableProvider, run: RunContext
) -> dict[str, Metrics]:
    """Overwrite `dim_plants`, `fact_generation` and `held_readings`, routing each reading to one of the last two.

    All three are staged before any is published, so a failed job changes none. They can only become
    inconsistent if the process crashes between the three commits, and a rerun fixes that.

    Raises:
        QualityGateError: If a gate still fails after the holdback. No table is changed.
    """
    history = source.read("plant_master")
    readings = source.read("plant_readings")
    plants = Saved(star.dim_plants(history, source.read("contracts"))).rows
    state = when(isnull("contract_id"), NO_CONTRACT).otherwise(PUBLISHED)
    state_lookup = LookupTable(
        plants.select("plant_id", state.alias("hold_reason")), ["plant_id"]
    )
    classified_readings = state_lookup.join(readings).fillna(
        {"hold_reason": UNKNOWN_PLANT}
    )
    is_valid = col("hold_reason") == PUBLISHED
    valid_plants = plants.dropna(subset="contract_id")
    valid_readings = classified_readings.filter(is_valid)
    validate = partial(checks.require_gates, history, valid_plants, valid_readings)
    # A reading matches a contract here if and only if it is valid, so the join to the state lookup can be skipped.
    facts = star.fact_generation(readings, valid_plants, run.rules).filter(
        isnotnull("contract_id")
    )
    outputs = {
        "dim_plants": (lake.table("dim_plants"), valid_plants),
        "fact_generation": (lake.table("fact_generation"), facts),
        "held_readings": (
            held_readings_table(lake),
            classified_readings.filter(~is_valid),
        ),
    }
    overwrites = {
        name: table.replacing(replace_audit_columns(df, GOLD_STAMP, run))
        for name, (table, df) in outputs.items()
    }
    return write_and_publish_tables(lake.spark, overwrites, validate)


def summarize_holdback(
    facts: DataFrame, held: DataFrame, previously_held: DataFrame | None
) -> DataFrame:
    """Return the state and the published, held and newly released reading counts per plant id, including null."""
    dfs = [
        facts.select(
            "plant_id", lit(PUBLISHED).alias("state"), "billed_revenue_estimate_usd"
        ),
        held.select("plant_id", col("hold_reason").alias("state"), "energy_mwh"),
        *([] if previously_held is None else [previously_held.select("plant_id")]),
    ]
    state = col("state")
    published_count = count_if(state == PUBLISHED)
    state_candidates = [
        when(bool_or(state == name), name)
        for name in (PUBLISHED, NO_CONTRACT, UNKNOWN_PLANT)
    ]
    summary = (
        union_by_name(dfs)
        .groupBy("plant_id")
        .agg(
            coalesce(*state_candidates).alias("state"),
            published_count.alias("published_readings"),
            count_if(state != PUBLISHED).alias("held_readings"),
            least(count_if(state.isNull()), published_count).alias("released_readings"),
            exact.total("billed_revenue_estimate_usd").alias("published_revenue_usd"),
            exact.total("energy_mwh").alias("held_energy_mwh"),
        )
    )
    return summary.dropna(subset="state")
