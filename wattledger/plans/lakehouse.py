"""Lakehouse table definitions and the run context shared by all loads."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattledger.functions.dates import scheduled_load_timestamp
from wattledger.rules import DEFAULT_THRESHOLDS, FleetThresholds
from wattledger.sources.feeds import ALARMS, DELIVERIES, FEEDS, READINGS
from wattledger.sources.tables import StoredTable
from wattledger.sources.writing import Metrics

log = logging.getLogger(__name__)

LAYERS = {
    "bronze": tuple(feed.name for feed in FEEDS),
    "silver": (
        "plant_master",
        "contracts",
        "plant_readings",
        "equipment_alarms",
        "invoices",
        "fuel_deliveries",
        "dq_quarantine",
    ),
    "gold": (
        "dim_plants",
        "dim_contracts",
        "fact_generation",
        "fact_monthly_performance",
    ),
}
LAYER_BY_TABLE = {name: layer for layer, names in LAYERS.items() for name in names}

_TIME_COLUMNS = {feed.name: feed.time_column for feed in FEEDS} | {
    "plant_readings": READINGS.time_column,
    "equipment_alarms": ALARMS.time_column,
    "fuel_deliveries": DELIVERIES.time_column,
}
# Running counts maintained for `plant_readings`, so the cost of checking it does not grow with its history.
READING_COUNT_CONDITIONS = {
    "total_readings": "true",
    "null_heat_rates": "heat_rate_btu_kwh IS NULL",
    "offline_readings": "is_available = 0",
}
# Each generation fact row repeats its plant's long key and names. Parquet falls back from dictionary encoding if the
# first page has too few repeated values or the dictionary fills up, so both are sized for as many plants as can be broadcast.
_LARGE_PAGE_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": "500000",
    "parquet.page.size": str(32 * 2**20),
    "parquet.dictionary.page.size": str(32 * 2**20),
    "parquet.enable.dictionary#reading_id": "false",
    "parquet.enable.dictionary#billed_revenue_estimate_usd": "false",
}

INGESTED_AT = "_ingestion_timestamp"
SOURCE_SYSTEM = "_source_system"
SILVER_STAMP = "_silver_load_ts"
GOLD_STAMP = "_gold_load_ts"


@dataclass(frozen=True)
class Lakehouse:
    """The tables under one storage root, each stored at `<root>/<layer>/<name>`."""

    spark: SparkSession
    root: str

    def table(self, name: str, partition_by: Sequence[str] = ()) -> StoredTable:
        """Return a handle to a table listed in `LAYERS`, whether or not it has been loaded yet."""
        path = f"{self.root}/{LAYER_BY_TABLE[name]}/{name}"
        count_conditions = READING_COUNT_CONDITIONS if name == "plant_readings" else {}
        options = _LARGE_PAGE_PARQUET_OPTIONS if name == "fact_generation" else {}
        return StoredTable(
            self.spark,
            path,
            _TIME_COLUMNS.get(name),
            partition_by,
            count_conditions,
            options,
        )

    def read(self, name: str) -> DataFrame:
        """Read the published rows of a table."""
        return self.table(name).read()

    def create_views(self) -> None:
        """Register every published table as a temp view of the same name for use in `spark.sql`."""
        for name in LAYER_BY_TABLE:
            if self.table(name).exists():
                self.read(name).createOrReplaceTempView(name)

    def publish_gold_views(self, database: str) -> None:
        """Create or replace persistent views over the current gold files, so dashboards can query them by name."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for name in LAYERS["gold"]:
            table = self.table(name)
            (load_path,), columns = table.published_loads(), ", ".join(
                table.schema().names
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT {columns} FROM parquet.`{load_path}`"
            )


@dataclass(frozen=True)
class RunContext:
    """Parameters of one nightly run. No job reads the system clock, so reruns are deterministic.

    Attributes:
        date: The run date, used for SCD2 versions, as the as-of date for ageing, and for load timestamps.
        enforce_gates: Whether a failed quality gate blocks publishing or is only reported.
        partition_facts: Whether to partition `fact_generation` by year and month. This adds a sort to
            each write task, but enables partition pruning for single-month reports.
        id: The run id, recorded with every table that the run publishes.
    """

    date: date
    rules: FleetThresholds = DEFAULT_THRESHOLDS
    enforce_gates: bool = False
    partition_facts: bool = False
    id: str | None = None

    @property
    def stamp(self) -> Column:
        """The load timestamp for rows written by this run."""
        return scheduled_load_timestamp(lit(self.date))


def add_lineage_columns(
    df: DataFrame, source_system: str, load_timestamp: Column
) -> DataFrame:
    """Add the ingestion timestamp and source system columns to raw rows."""
    return df.withColumns(
        {INGESTED_AT: load_timestamp, SOURCE_SYSTEM: lit(source_system)}
    )


def drop_audit_columns(df: DataFrame) -> DataFrame:
    """Drop the audit columns of all layers."""
    return df.drop(INGESTED_AT, SOURCE_SYSTEM, SILVER_STAMP, GOLD_STAMP)


def replace_audit_columns(
    df: DataFrame, timestamp_column: str, run: RunContext
) -> DataFrame:
    """Replace the upstream audit columns with this layer's load timestamp."""
    return drop_audit_columns(df).withColumn(timestamp_column, run.stamp)


def log_load_metrics(table_name: str, metrics: Metrics) -> Metrics:
    """Log a table's load metrics and return them unchanged."""
    log.info(
        "%s: %s",
        table_name,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )
    return metrics
