"""Silver layer loads: clean bronze rows and write them by append, SCD Type 2 merge or overwrite."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
)

from wattledger.operators.history import (
    EFFECTIVE_START,
    IS_CURRENT,
    VersioningConfig,
    merge_snapshot,
)
from wattledger.operators.merging import append_missing_copies
from wattledger.operators.quarantine import union_by_name
from wattledger.plans import checks, cleansing
from wattledger.plans.lakehouse import (
    SILVER_STAMP,
    Lakehouse,
    RunContext,
    log_load_metrics,
    replace_audit_columns,
)
from wattledger.sources.scratch import Saved, scratch_scope
from wattledger.sources.tables import BatchId, StoredTable, filter_after_watermark
from wattledger.sources.writing import Metrics

log = logging.getLogger(__name__)


class RunOutOfOrderError(ValueError):
    """Raised when a snapshot's run date precedes versions that are already stored."""


def load_quarantine(
    lake: Lakehouse, plants_df: DataFrame, contracts_df: DataFrame, run: RunContext
) -> Metrics:
    """Append invalid rows from the run's plant and contract snapshots to the quarantine table."""
    rejects = [
        cleansing.rejected_plants(plants_df, run.stamp),
        cleansing.rejected_contracts(contracts_df, run.stamp),
    ]
    return quarantine_new(lake, union_by_name(rejects), run.id)


@scratch_scope()
def quarantine_new(
    lake: Lakehouse, rejects: DataFrame, batch_id: BatchId = None
) -> Metrics:
    """Append rejected rows of any schema, skipping copies already quarantined for the same dates.

    The load is idempotent: a corrected export adds only its new rejects, and an unchanged one adds none.
    """
    table = lake.table("dq_quarantine")
    dq_timestamp = col("dq_timestamp")
    if not table.exists():
        return log_load_metrics("dq_quarantine", table.append(rejects, batch_id))
    staged = Saved(
        rejects,
        bounds=array(
            unix_micros(F.min(dq_timestamp)), unix_micros(F.max(dq_timestamp))
        ),
    )
    in_range = dq_timestamp.between(
        *(
            timestamp_micros(lit(bound).cast("long"))
            for bound in staged.figures["bounds"]
        )
    )
    return log_load_metrics(
        "dq_quarantine",
        append_missing_copies(table, staged.rows, batch_id, among=in_range),
    )


def load_plant_master(lake: Lakehouse, snapshot: DataFrame, run: RunContext) -> Metrics:
    """Merge a plant master snapshot into the SCD Type 2 plant history."""
    plants_df = cleansing.clean_plants(snapshot, run.rules)
    return _merge_into_history(
        lake,
        "plant_master",
        plants_df,
        cleansing.PLANT_VERSIONING,
        run,
        checks.CAPACITY_GATE,
    )


def load_contracts(lake: Lakehouse, snapshot: DataFrame, run: RunContext) -> Metrics:
    """Merge a contracts snapshot into the SCD Type 2 contract history."""
    contracts_df = cleansing.clean_contracts(snapshot, run.rules)
    return _merge_into_history(
        lake, "contracts", contracts_df, cleansing.CONTRACT_VERSIONING, run
    )


def load_readings(lake: Lakehouse, bronze: DataFrame, run: RunContext) -> Metrics:
    """Append readings newer than the watermark, then validate the whole table using its running counts."""
    table = lake.table("plant_readings")
    metrics = table.append(
        _get_incremental_rows(table, cleansing.clean_readings(bronze, run.rules), run),
        run.id,
    )
    return log_load_metrics(
        "plant_readings", metrics | checks.check_reading_counts(table.counts())
    )


def load_alarms(lake: Lakehouse, bronze: DataFrame, run: RunContext) -> Metrics:
    """Append alarms newer than the watermark, and warn if any were resolved before they were raised."""
    table = lake.table("equipment_alarms")
    alarms_df = _get_incremental_rows(table, cleansing.clean_alarms(bronze), run)
    metrics = table.append(
        alarms_df, run.id, resolved_before_raised=checks.resolved_before_raised()
    )
    if metrics["resolved_before_raised"]:
        log.warning(
            "%d new alarms were resolved before they were raised",
            metrics["resolved_before_raised"],
        )
    return log_load_metrics("equipment_alarms", metrics)


def load_deliveries(lake: Lakehouse, bronze: DataFrame, run: RunContext) -> Metrics:
    """Append fuel deliveries newer than the watermark."""
    table = lake.table("fuel_deliveries")
    deliveries_df = _get_incremental_rows(
        table, cleansing.clean_deliveries(bronze), run
    )
    return log_load_metrics("fuel_deliveries", table.append(deliveries_df, run.id))


def load_invoices(lake: Lakehouse, bronze: DataFrame, run: RunContext) -> Metrics:
    """Fully refresh the invoices table, since the overdue flag depends on the run date."""
    invoices_df = replace_audit_columns(
        cleansing.clean_invoices(bronze, run.date, run.rules), SILVER_STAMP, run
    )
    return log_load_metrics(
        "invoices",
        lake.table("invoices").replace(
            invoices_df, run.id, overdue=count_if("is_overdue")
        ),
    )


def _get_incremental_rows(
    table: StoredTable, cleaned_df: DataFrame, run: RunContext
) -> DataFrame:
    return replace_audit_columns(
        filter_after_watermark(cleaned_df, table.time_column, table.watermark()),
        SILVER_STAMP,
        run,
    )


def _merge_into_history(
    lake: Lakehouse,
    table_name: str,
    snapshot: DataFrame,
    config: VersioningConfig,
    run: RunContext,
    *gates: checks.QualityGate,
) -> Metrics:
    def validate_metrics(metrics: Metrics) -> None:
        if metrics["later_versions"]:
            raise RunOutOfOrderError(
                f"{table_name} has versions that begin after {run.date}"
            )
        for gate in gates:
            gate.decide(metrics[gate.name], run.enforce_gates)

    table = lake.table(table_name)
    history_df = table.read() if table.exists() else None
    metrics = table.replace(
        merge_snapshot(
            history_df,
            replace_audit_columns(snapshot, SILVER_STAMP, run),
            config,
            run.date,
        ),
        run.id,
        validate_metrics,
        current=count_if(IS_CURRENT),
        historical=count_if(~col(IS_CURRENT)),
        later_versions=count_if(col(EFFECTIVE_START) > run.date),
        **{gate.name: gate.violations() for gate in gates},
    )
    return log_load_metrics(table_name, metrics)
