"""Queries over the archived lines of CSV files uploaded by site loggers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattledger.plans import bronze
from wattledger.queries.inputs import CATCH_UP_DATES, open_lakehouse
from wattledger.reports.uploads import audit_files, infer_column_types
from wattledger.sources.archive import Archive, iter_pending_runs
from wattledger.sources.tables import StoredTable

_WIDENED_VIEW_SCHEMA = {
    "run_no": "int",
    "reading_id": "string",
    "plant_id": "string",
    "reading_timestamp": "timestamp_ntz",
    "mw_output": "double",
    "voltage_kv": "double",
    "ambient_temp_c": "double",
    "operator_note": "string",
}


def csv_file_audit(spark: SparkSession, archive_folder: str) -> DataFrame:
    """Classify and count the lines of each file to detect broken uploads.

    Lines after the header are classified as empty, repeated header, malformed or accepted. Accepted lines
    with an unparseable value are also counted, and missing and extra columns are listed.
    """
    return audit_files(Archive(spark, archive_folder).uploads())


def csv_schema_inference(spark: SparkSession, archive_folder: str) -> DataFrame:
    """Infer each file's column types from all its values, and report schema drift between files.

    A single invalid value causes a column to be inferred as a string, which is why the loads use explicit
    schemas. This shows which files would have been typed differently.
    """
    return infer_column_types(Archive(spark, archive_folder).uploads())


def bronze_schema_widening(
    spark: SparkSession,
    archive_folder: str,
    root: str | None = None,
    cutoffs: Sequence[date] = CATCH_UP_DATES,
) -> DataFrame:
    """Append logger files in batches, with schema evolution for new columns, and return the bronze table.

    The table under `root` tracks the last export date processed, so only later files are loaded.
    """
    table = StoredTable(
        spark, f"{open_lakehouse(spark, root).root}/bronze/logger_readings"
    )
    uploads = Archive(spark, archive_folder).uploads()
    for run_no, batch_filter, batch_id in iter_pending_runs(
        table, uploads.files, cutoffs
    ):
        bronze.append_logger_columns(
            table, uploads.where(batch_filter), batch_id, run_no=lit(run_no)
        )
    stored_df = table.read()
    missing_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in _WIDENED_VIEW_SCHEMA.items()
        if name not in stored_df.columns
    }
    return stored_df.withColumns(missing_columns).select(*_WIDENED_VIEW_SCHEMA)
