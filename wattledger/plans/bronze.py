"""Bronze layer: raw feed data with lineage columns."""

from functools import partial

from pyspark.sql import Column, DataFrame

from wattledger.functions.columns import deduplicate_column_names
from wattledger.plans.lakehouse import (
    Lakehouse,
    RunContext,
    log_load_metrics,
    add_lineage_columns,
)
from wattledger.plans.stock import collect_table_stats
from wattledger.session import run_concurrently
from wattledger.sources.exports import get_export_path, read_export
from wattledger.sources.feeds import FEEDS, READINGS, Feed
from wattledger.sources.logger_files import Uploads
from wattledger.sources.tables import (
    BatchId,
    SchemaMismatchError,
    StoredTable,
    filter_after_watermark,
)
from wattledger.sources.writing import Metrics


def load_feed(
    lake: Lakehouse, feed: Feed, source_folder: str, run: RunContext
) -> Metrics:
    """Load one feed's CSV export into its bronze table.

    Event feeds are appended incrementally by high watermark. This is idempotent and needs no state
    beyond the table, but it misses late-arriving rows; see `late_data` for those. Snapshot feeds
    overwrite their table. The types of undeclared columns are inferred from their values.

    Raises:
        SchemaMismatchError: The export is malformed, or is a snapshot whose schema differs from the table's.
            The table is left unchanged.
    """
    table = lake.table(feed.name)
    export_df = read_export_with_lineage(table, feed, source_folder, run)
    if feed.time_column:
        return log_load_metrics(
            feed.name,
            table.append(
                filter_after_watermark(export_df, feed.time_column, table.watermark()),
                run.id,
            ),
        )
    if (
        table.exists()
        and table.schema().simpleString() != export_df.schema.simpleString()
    ):
        raise SchemaMismatchError(
            f"the export of {feed.name} does not have the columns {table.schema().names}"
        )
    return log_load_metrics(feed.name, table.replace(export_df, run.id))


def read_export_with_lineage(
    table: StoredTable, feed: Feed, source_folder: str, run: RunContext
) -> DataFrame:
    """Read a feed's full export using its bronze table's column types, and add lineage columns."""
    stored_types = {
        field.name: field.dataType.simpleString() for field in table.schema()
    }
    export_df = read_export(
        table.spark, get_export_path(source_folder, feed), feed, stored_types
    )
    return add_lineage_columns(export_df, feed.source_system, run.stamp)


def ingest(lake: Lakehouse, source_folder: str, run: RunContext) -> list[Metrics]:
    """Load all six exports concurrently and return each table's statistics, `source_system` and `rows_written`."""
    load_metrics = run_concurrently(
        lake.spark,
        [partial(load_feed, lake, feed, source_folder, run) for feed in FEEDS],
    )
    table_stats = collect_table_stats(lake, [feed.name for feed in FEEDS])
    return [
        stats | {"source_system": feed.source_system, "rows_written": metrics["rows"]}
        for feed, metrics, stats in zip(FEEDS, load_metrics, table_stats)
    ]


def load_logger_files(
    uploads: Uploads, readings_table: StoredTable, rejects_table: StoredTable
) -> Metrics:
    """Append readings from uploaded logger files to `readings_table` and malformed lines to `rejects_table`."""
    jobs = [
        lambda: readings_table.append(uploads.readings()),
        lambda: rejects_table.append(uploads.malformed_lines()),
    ]
    load_metrics, reject_metrics = run_concurrently(readings_table.spark, jobs)
    return log_load_metrics(
        "logger files", load_metrics | {"rejected": reject_metrics["rows"]}
    )


def append_logger_columns(
    table: StoredTable, uploads: Uploads, batch_id: BatchId = None, **tags: Column
) -> Metrics:
    """Append logger readings with every column their files declare, evolving the table schema as needed.

    Args:
        batch_id: The load is skipped if the table already has this batch.
        tags: Additional columns to add to every row.
    """
    if table.has_batch(batch_id):
        return log_load_metrics("logger files", {"already_loaded_by": batch_id})
    file_cols = uploads.column_names()
    extra_cols = [name for name in file_cols if name not in READINGS.types]
    target_names = deduplicate_column_names(
        extra_cols, [*READINGS.columns, "file_name", *tags], table.schema().names
    )
    missing_cols = [name for name in READINGS.columns if name not in file_cols]
    readings_df = uploads.readings(target_names).drop(*missing_cols).withColumns(tags)
    return log_load_metrics("logger files", table.append(readings_df, batch_id))
