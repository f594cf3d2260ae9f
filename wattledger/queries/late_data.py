"""Queries that merge late-arriving and updated rows into a table and return the stored result."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.dates import scheduled_load_timestamp
from wattledger.operators.quarantine import union_by_name
from wattledger.plans import late_data, silver
from wattledger.plans.cleansing import clean_readings
from wattledger.queries.inputs import CATCH_UP_DATES, open_lakehouse
from wattledger.session import run_concurrently
from wattledger.sources.archive import (
    EXPORT_DATE,
    Archive,
    get_export_dates,
    filter_exported_on,
    iter_pending_runs,
)
from wattledger.sources.feeds import INVOICES, READINGS
from wattledger.sources.tables import StoredTable


def invoice_updates_upsert(
    spark: SparkSession, archive_folder: str, root: str | None = None
) -> DataFrame:
    """Upsert each later export of payments, corrections and new invoices, and return one row per invoice.

    A watermark on the invoice date would miss payments of old invoices. Instead, the row with the highest
    change sequence number is kept, regardless of arrival order. Rows without an ID are quarantined.
    """
    archive = Archive(spark, archive_folder)
    lake = open_lakehouse(spark, root)
    invoices_df = archive.feed(INVOICES)
    updates_df = archive.invoice_updates()
    ledger = StoredTable(spark, f"{lake.root}/silver/invoice_ledger")

    def upsert_batches() -> None:
        if not ledger.exists():
            late_data.initialize_invoice_ledger(ledger, invoices_df)
        for export_date in get_export_dates(updates_df):
            late_data.apply_invoice_updates(
                ledger,
                filter_exported_on(updates_df, export_date),
                batch_id=export_date.isoformat(),
            )

    rejected_df = late_data.get_rejected_invoices(
        union_by_name([invoices_df, updates_df]), scheduled_load_timestamp(EXPORT_DATE)
    )
    run_concurrently(
        spark,
        [
            upsert_batches,
            partial(silver.quarantine_new, lake, rejected_df.drop(EXPORT_DATE)),
        ],
    )
    return ledger.read()


def readings_backfill_merge(
    spark: SparkSession, archive_folder: str, root: str | None = None
) -> DataFrame:
    """Return the live readings, backfilled with readings found only in the logger files.

    Site loggers cover gaps in the live feed. A logger reading is inserted, regardless of age, if it has an
    ID, a plant and a timestamp and its ID is not already stored. Existing rows are never updated.
    """
    archive = Archive(spark, archive_folder)
    table = StoredTable(
        spark, f"{open_lakehouse(spark, root).root}/silver/backfilled_readings"
    )
    if not table.exists():
        late_data.append_live_readings(table, archive.feed(READINGS).drop(EXPORT_DATE))
    late_data.backfill_readings(table, archive.uploads().readings())
    columns = [
        "reading_id",
        "plant_id",
        "reading_timestamp",
        "mw_output",
        "energy_mwh",
        "status",
        "origin",
    ]
    return table.read().select(columns)


def monthly_generation_refresh(
    spark: SparkSession,
    archive_folder: str,
    root: str | None = None,
    cutoffs: Sequence[date] = CATCH_UP_DATES,
) -> DataFrame:
    """Incrementally refresh monthly generation per plant, one batch of arriving readings at a time.

    The table under `root` tracks the last export date processed, so only later exports are loaded.
    """
    table = late_data.monthly_generation_table(
        spark, f"{open_lakehouse(spark, root).root}/gold/monthly_generation"
    )
    readings_df = clean_readings(Archive(spark, archive_folder).feed(READINGS))
    for run_no, batch_filter, batch_id in iter_pending_runs(
        table, readings_df, cutoffs
    ):
        late_data.refresh_monthly_generation(
            table, readings_df.filter(batch_filter), run_no, batch_id
        )
    return late_data.read_monthly_generation(table)
