"""Loads for data that a high watermark misses: invoice updates, backfilled readings and late-arriving rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, try_divide, unix_date

from wattledger.functions import exact
from wattledger.functions.measures import standardize_payment_status
from wattledger.operators.merging import upsert_aggregates, insert_missing, merge_into
from wattledger.operators.picking import highest_per_key, lowest_per_key
from wattledger.operators.quarantine import get_rejected_rows
from wattledger.plans.cleansing import clean_readings
from wattledger.plans.star import aggregate_by_plant_month
from wattledger.rules import DEFAULT_THRESHOLDS, FleetThresholds
from wattledger.sources.archive import EXPORT_DATE
from wattledger.sources.feeds import INVOICES
from wattledger.sources.tables import StoredTable
from wattledger.sources.writing import Metrics

LIVE, LOGGER = "live", "logger"


def initialize_invoice_ledger(table: StoredTable, invoices: DataFrame) -> None:
    """Overwrite the ledger with the most recently exported row for each invoice id."""
    invoices_with_age = invoices.dropna(subset="invoice_id").withColumn(
        "_age", -unix_date(EXPORT_DATE)
    )
    latest = lowest_per_key(
        invoices_with_age, ["invoice_id"], ["_age", *INVOICES.columns[1:]]
    )
    table.replace(_to_ledger_rows(latest, lit(None)))


def apply_invoice_updates(
    table: StoredTable, updates: DataFrame, batch_id: str | None = None
) -> None:
    """Upsert full-row invoice updates into the ledger.

    The row with the highest change id is kept for each invoice, so batches can safely arrive out of
    order or be replayed.
    """

    def merge_latest(existing: DataFrame, changes: DataFrame) -> DataFrame:
        combined = existing.withColumn("_applied", lit(True)).unionByName(
            changes, allowMissingColumns=True
        )
        return highest_per_key(
            combined, ["invoice_id"], ["last_change_id", "_applied"]
        ).drop("_applied")

    merge_into(
        table,
        _to_ledger_rows(updates.dropna(subset="invoice_id"), col("change_id")),
        merge_latest,
        batch_id,
    )


def get_rejected_invoices(df: DataFrame, load_timestamp: Column) -> DataFrame:
    """Return the invoices or updates with a null invoice id as quarantine rows."""
    return get_rejected_rows(
        df,
        {"null_business_key": isnull("invoice_id")},
        "invoice_ledger",
        load_timestamp,
    )


def append_live_readings(
    table: StoredTable, raw: DataFrame, rules: FleetThresholds = DEFAULT_THRESHOLDS
) -> Metrics:
    """Clean and append readings from the live feed, with `origin` set to "live"."""
    return table.append(clean_readings(raw, rules).withColumn("origin", lit(LIVE)))


def backfill_readings(
    table: StoredTable,
    logger_readings: DataFrame,
    rules: FleetThresholds = DEFAULT_THRESHOLDS,
) -> Metrics:
    """Deduplicate and clean data logger readings, then insert those with new ids, with `origin` set to "logger".

    Existing files are not rewritten, and only their id column is read.
    """
    valid_readings = logger_readings.dropna(
        subset=["reading_id", "plant_id", "reading_timestamp"]
    )
    order_by = ["file_name", "reading_timestamp", "plant_id", "mw_output", "status"]
    deduplicated = lowest_per_key(valid_readings, ["reading_id"], order_by).drop(
        "file_name"
    )
    return insert_missing(
        table,
        clean_readings(deduplicated, rules).withColumn("origin", lit(LOGGER)),
        ["reading_id"],
    )


def monthly_generation_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table maintained by `refresh_monthly_generation`, partitioned by month."""
    return StoredTable(spark, path, partition_by=["reading_ym"])


def refresh_monthly_generation(
    table: StoredTable, new_readings: DataFrame, run_no: int, batch_id: str
) -> None:
    """Incrementally merge new cleaned readings, however late they arrive, into each plant's monthly aggregates.

    Earlier readings are not rescanned, and partitions with no new readings are not rewritten. A batch
    that has already been applied is skipped.
    """
    batch_aggregates = aggregate_by_plant_month(
        new_readings.dropna(subset=["plant_id", "reading_timestamp"]),
        "reading_timestamp",
        "reading_ym",
        readings=count("*"),
        available_readings=F.sum("is_available"),
        heat_rate_readings=count("heat_rate_btu_kwh"),
        total_energy_mwh=exact.total("energy_mwh"),
        heat_rate_total=exact.total("heat_rate_btu_kwh"),
        last_run_no=lit(run_no),
    )
    merge_exprs = (
        {
            name: F.sum(name)
            for name in ("readings", "available_readings", "heat_rate_readings")
        }
        | {name: exact.total(name) for name in ("total_energy_mwh", "heat_rate_total")}
        | {"last_run_no": F.max("last_run_no")}
    )
    upsert_aggregates(
        table, batch_aggregates, ["plant_id", "reading_ym"], merge_exprs, batch_id
    )


def read_monthly_generation(table: StoredTable) -> DataFrame:
    """Read the monthly aggregates, deriving the average heat rate from its stored sum and count."""
    return table.read().select(
        "plant_id",
        "reading_ym",
        "readings",
        "available_readings",
        "total_energy_mwh",
        try_divide("heat_rate_total", "heat_rate_readings").alias(
            "avg_heat_rate_btu_kwh"
        ),
        "last_run_no",
    )


def _to_ledger_rows(invoices: DataFrame, change_id: Column) -> DataFrame:
    ledger_rows = invoices.select(
        *INVOICES.columns, change_id.cast("bigint").alias("last_change_id")
    )
    return ledger_rows.withColumn("payment_status", standardize_payment_status())
