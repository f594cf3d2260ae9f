"""Repair a lakehouse by backfilling the event rows that its watermarks skipped."""

from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from wattledger.operators.merging import append_missing_copies
from wattledger.plans import bronze, cleansing, gold, silver
from wattledger.plans.lakehouse import (
    INGESTED_AT,
    SILVER_STAMP,
    Lakehouse,
    RunContext,
    log_load_metrics,
    replace_audit_columns,
)
from wattledger.rules import DEFAULT_THRESHOLDS, FleetThresholds
from wattledger.session import run_concurrently
from wattledger.sources.feeds import ALARMS, DELIVERIES, FEEDS, INVOICES, READINGS, Feed
from wattledger.sources.scratch import scratch_scope


@scratch_scope()
def recover_late_rows(
    spark: SparkSession,
    source_folder: str,
    root: str,
    run_date: date,
    *,
    rules: FleetThresholds = DEFAULT_THRESHOLDS,
    partition_facts: bool = False,
    database: str | None = None,
) -> dict[str, int]:
    """Backfill missing bronze rows from the full exports, sync silver with bronze, and rebuild both fact tables.

    The comparison uses full rows and counts duplicates, so rows with a late, tied or null timestamp are all
    recovered exactly once. Each step derives its work from the stored tables, so recovery is idempotent and safe
    to retry. SCD2 tables, dimensions and the quarantine are unchanged. See `run_nightly` for the arguments.

    Returns:
        The number of rows recovered for each event feed.
    """
    lake = Lakehouse(spark, root)
    run = RunContext(run_date, rules, partition_facts=partition_facts)
    append_targets = {
        READINGS: ("plant_readings", partial(cleansing.clean_readings, rules=rules)),
        ALARMS: ("equipment_alarms", cleansing.clean_alarms),
        DELIVERIES: ("fuel_deliveries", cleansing.clean_deliveries),
    }

    def recover_feed(feed: Feed) -> tuple[str, int]:
        bronze_table = lake.table(feed.name)
        export = bronze.read_export_with_lineage(bronze_table, feed, source_folder, run)
        bronze_metrics = log_load_metrics(
            feed.name,
            append_missing_copies(bronze_table, export, ignoring=[INGESTED_AT]),
        )
        if feed is INVOICES:
            silver.load_invoices(lake, bronze_table.read(), run)
        else:
            silver_name, clean_fn = append_targets[feed]
            cleaned = replace_audit_columns(
                clean_fn(bronze_table.read()), SILVER_STAMP, run
            )
            log_load_metrics(
                silver_name,
                append_missing_copies(
                    lake.table(silver_name), cleaned, ignoring=[SILVER_STAMP]
                ),
            )
        return feed.name, bronze_metrics["rows"]

    recovered_counts = dict(
        run_concurrently(
            spark, [partial(recover_feed, feed) for feed in FEEDS if feed.time_column]
        )
    )
    gold.load_fact_generation(lake, lake, run)
    gold.load_fact_monthly_performance(lake, lake, run)
    if database:
        lake.publish_gold_views(database)
    return recovered_counts
