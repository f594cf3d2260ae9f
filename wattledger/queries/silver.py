"""Queries that load an archive into silver tables and return the persisted data."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.dates import scheduled_load_timestamp
from wattledger.operators.history import (
    EFFECTIVE_END,
    EFFECTIVE_START,
    IS_CURRENT,
    ROW_HASH,
    SKEY,
)
from wattledger.plans import cleansing, silver
from wattledger.plans.lakehouse import (
    INGESTED_AT,
    Lakehouse,
    RunContext,
    add_lineage_columns,
    drop_audit_columns,
)
from wattledger.plans.stock import CONTROL_TOTALS, collect_table_stats
from wattledger.queries.inputs import AS_OF, CATCH_UP_DATES, open_lakehouse
from wattledger.session import create_metrics_df, run_concurrently
from wattledger.sources.archive import (
    EXPORT_DATE,
    Archive,
    get_export_dates,
    filter_exported_through,
    filter_exported_on,
)
from wattledger.sources.feeds import (
    ALARMS,
    CONTRACTS,
    DELIVERIES,
    INVOICES,
    PLANTS,
    READINGS,
    Feed,
)
from wattledger.sources.writing import Metrics

# Maps each history table to its feed, its load function and the function that selects its rejected rows.
_HISTORY_SPECS = {
    "plant_master": (PLANTS, silver.load_plant_master, cleansing.rejected_plants),
    "contracts": (CONTRACTS, silver.load_contracts, cleansing.rejected_contracts),
}


def plant_snapshot_cleanse(spark: SparkSession, archive_folder: str) -> DataFrame:
    """Return the valid rows of all plant exports, standardised and with a row hash.

    Names are converted to title case, a blank region gets the default, and available capacity is capped
    at installed capacity. Rows without an id are rejected.
    """
    return cleansing.clean_plants(Archive(spark, archive_folder).feed(PLANTS))


def contract_snapshot_cleanse(spark: SparkSession, archive_folder: str) -> DataFrame:
    """Return the valid rows of all contract exports, standardised and with derived columns and a row hash.

    Each contract term gets its duration and its annual revenue at the contracted availability. Rows
    without an id or with a missing or negative tariff are rejected.
    """
    return cleansing.clean_contracts(Archive(spark, archive_folder).feed(CONTRACTS))


def silver_plant_master(
    spark: SparkSession, archive_folder: str, root: str | None = None
) -> DataFrame:
    """Merge each plant export into the SCD Type 2 history as of its export date and return the history.

    Capacities change, and an invoice must be checked against the rating in effect at the time. A change
    in any column except the commissioning date closes the current version and opens a new one.
    """
    return _replay_snapshots(
        open_lakehouse(spark, root), archive_folder, "plant_master"
    )


def plant_history_same_day_rerun(
    spark: SparkSession, archive_folder: str, root: str | None = None
) -> DataFrame:
    """Return the plant history after loading the last two exports on the same day, the second as a correction.

    The correction replaces that day's version in place, so surrogate keys stay unique and no zero-length
    version is created.
    """
    history = _replay_snapshots(
        open_lakehouse(spark, root), archive_folder, "plant_master", on_last_day=2
    )
    capacity_columns = ["installed_capacity_mw", "available_capacity_mw"]
    return history.select(
        SKEY,
        "plant_id",
        *capacity_columns,
        ROW_HASH,
        EFFECTIVE_START,
        EFFECTIVE_END,
        IS_CURRENT
    )


def silver_contracts(
    spark: SparkSession, archive_folder: str, root: str | None = None
) -> DataFrame:
    """Merge each contract export into the SCD Type 2 history as of its export date and return the history.

    A renegotiated tariff never overwrites the old one, on which earlier invoices were based. Past terms
    that an export lists under the same id are kept as closed versions.
    """
    return _replay_snapshots(open_lakehouse(spark, root), archive_folder, "contracts")


def silver_plant_readings(
    spark: SparkSession, archive_folder: str, root: str | None = None
) -> DataFrame:
    """Append clean readings newer than the silver table's watermark and return the table.

    Negative output becomes 0, and an out-of-range heat rate or frequency becomes null. Each reading is
    enriched with energy, availability, load class and calendar columns.
    """
    lake = open_lakehouse(spark, root)
    silver.load_readings(
        lake,
        _read_as_bronze(spark, archive_folder, READINGS).drop(EXPORT_DATE),
        RunContext(AS_OF),
    )
    return drop_audit_columns(lake.read("plant_readings"))


def silver_equipment_alarms(
    spark: SparkSession, archive_folder: str, root: str | None = None
) -> DataFrame:
    """Append clean alarms newer than the silver table's watermark and return the table.

    Severity values are standardised, and the duration of a critical alarm counts as downtime.
    """
    lake = open_lakehouse(spark, root)
    silver.load_alarms(
        lake,
        _read_as_bronze(spark, archive_folder, ALARMS).drop(EXPORT_DATE),
        RunContext(AS_OF),
    )
    return drop_audit_columns(lake.read("equipment_alarms"))


def silver_fuel_deliveries(
    spark: SparkSession, archive_folder: str, root: str | None = None
) -> DataFrame:
    """Append clean fuel deliveries newer than the silver table's watermark and return the table.

    Non-positive volumes and negative costs become null; the row itself is kept.
    """
    lake = open_lakehouse(spark, root)
    silver.load_deliveries(
        lake,
        _read_as_bronze(spark, archive_folder, DELIVERIES).drop(EXPORT_DATE),
        RunContext(AS_OF),
    )
    return drop_audit_columns(lake.read("fuel_deliveries"))


def silver_invoices(
    spark: SparkSession,
    archive_folder: str,
    root: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild the silver invoices table with ageing as of the given date and return it.

    An invoice is overdue if it is outstanding more than 30 days after its invoice date. This changes
    daily, so the table is overwritten rather than appended to.
    """
    lake = open_lakehouse(spark, root)
    silver.load_invoices(
        lake,
        _read_as_bronze(spark, archive_folder, INVOICES).drop(EXPORT_DATE),
        RunContext(as_of),
    )
    return drop_audit_columns(lake.read("invoices"))


def silver_incremental_promote(
    spark: SparkSession,
    archive_folder: str,
    root: str | None = None,
    cutoffs: Sequence[date] = CATCH_UP_DATES,
) -> DataFrame:
    """Incrementally load the three event tables at each cutoff and once at the end, returning per-run metrics.

    Each table appends only the rows newer than its own watermark, so a nightly load scales with the new
    rows rather than the full history. Totals are read back from the persisted tables.
    """
    lake = open_lakehouse(spark, root)
    load_specs = {
        "plant_readings": (
            silver.load_readings,
            _read_as_bronze(spark, archive_folder, READINGS),
        ),
        "equipment_alarms": (
            silver.load_alarms,
            _read_as_bronze(spark, archive_folder, ALARMS),
        ),
        "fuel_deliveries": (
            silver.load_deliveries,
            _read_as_bronze(spark, archive_folder, DELIVERIES),
        ),
    }

    def run_incremental_loads(name: str) -> list[Metrics]:
        (load_fn, bronze_df), (total_key, _), run_metrics = (
            load_specs[name],
            CONTROL_TOTALS[name],
            [],
        )
        for run_no, (cutoff, run_date) in enumerate(
            [*zip(cutoffs, cutoffs), (date.max, AS_OF)], start=1
        ):
            load_metrics = load_fn(
                lake, filter_exported_through(bronze_df, cutoff), RunContext(run_date)
            )
            (stats,) = collect_table_stats(lake, [name])
            run_metrics.append(
                stats
                | {
                    "run_no": run_no,
                    "rows_appended": load_metrics["rows"],
                    "measure_total": stats[total_key],
                }
            )
        return run_metrics

    metrics_per_table = run_concurrently(
        spark, [partial(run_incremental_loads, name) for name in load_specs]
    )
    results = [metrics for run_metrics in metrics_per_table for metrics in run_metrics]
    return create_metrics_df(
        spark,
        results,
        "run_no int, table_name string, rows_appended bigint, total_rows bigint, "
        "watermark timestamp_ntz, measure_total double",
    )


def dq_quarantine(
    spark: SparkSession, archive_folder: str, root: str | None = None
) -> DataFrame:
    """Quarantine the rejected rows of all plant and contract exports and return the quarantine table.

    Rejected rows keep their raw values, so that they can be traced and corrected at the source. Columns
    that belong to the other feed are null.
    """
    lake = open_lakehouse(spark, root)
    for feed, _, get_rejected_rows in _HISTORY_SPECS.values():
        bronze_df = _read_as_bronze(spark, archive_folder, feed)
        silver.quarantine_new(
            lake, get_rejected_rows(bronze_df, bronze_df[INGESTED_AT]).drop(EXPORT_DATE)
        )
    feed_columns = PLANTS.types | CONTRACTS.types
    return lake.read("dq_quarantine").select(
        "dq_source", "dq_reason", "dq_timestamp", *feed_columns
    )


def quarantine_readings(
    spark: SparkSession, archive_folder: str, root: str | None = None
) -> DataFrame:
    """Copy physically impossible readings to the quarantine table and return them.

    Cleaning corrects these values, which would otherwise hide a failing sensor. A reading is copied once
    for each rule it violates, and is still loaded into silver.
    """
    lake = open_lakehouse(spark, root)
    readings = _read_as_bronze(spark, archive_folder, READINGS)
    silver.quarantine_new(
        lake,
        cleansing.find_invalid_readings(readings, readings[INGESTED_AT]).drop(
            EXPORT_DATE
        ),
    )
    quarantine_df = lake.read("dq_quarantine")
    quarantined_readings = quarantine_df.filter(
        quarantine_df.dq_source == cleansing.READING_SOURCE
    )
    return quarantined_readings.select(
        *READINGS.columns, "dq_reason", "dq_source", "dq_timestamp"
    )


def _read_as_bronze(spark: SparkSession, archive_folder: str, feed: Feed) -> DataFrame:
    """Read an archived feed and add lineage columns as if each row had been loaded on its export date."""
    return add_lineage_columns(
        Archive(spark, archive_folder).feed(feed),
        feed.source_system,
        scheduled_load_timestamp(EXPORT_DATE),
    )


def _replay_snapshots(
    lake: Lakehouse, archive_folder: str, name: str, on_last_day: int = 1
) -> DataFrame:
    """Merge unprocessed exports into a history table in date order, quarantining rejected rows concurrently.

    Args:
        on_last_day: Number of most recent exports to load with the final export date as their run date.
    """
    feed, load_fn, get_rejected_rows = _HISTORY_SPECS[name]
    bronze_df = _read_as_bronze(lake.spark, archive_folder, feed)

    def merge_snapshots() -> None:
        # Fall back to AS_OF so that an archive without exports produces an empty history table.
        export_dates = get_export_dates(bronze_df) or [AS_OF]
        for export_date in export_dates:
            run = RunContext(
                (
                    export_dates[-1]
                    if export_date in export_dates[-on_last_day:]
                    else export_date
                ),
                id=export_date.isoformat(),
            )
            if not lake.table(name).has_batch(run.id):
                load_fn(lake, filter_exported_on(bronze_df, export_date), run)

    rejected_df = get_rejected_rows(bronze_df, bronze_df[INGESTED_AT]).drop(EXPORT_DATE)
    run_concurrently(
        lake.spark, [merge_snapshots, partial(silver.quarantine_new, lake, rejected_df)]
    )
    history = drop_audit_columns(lake.read(name))
    return history.select(SKEY, *history.drop(SKEY).columns)
