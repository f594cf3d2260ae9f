"""Feed archive containing every row exported by the source systems, with its export date."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wattledger.sources.feeds import INVOICES, Feed
from wattledger.sources.logger_files import Uploads
from wattledger.sources.tables import StoredTable

EXPORT_DATE = "export_date"


@dataclass(frozen=True)
class Archive:
    """A directory with one Parquet dataset `<name>.parquet` per feed, each with `export_date` as its last column.

    Attributes:
        until: Latest export date to include, for point-in-time reads of the archive.
    """

    spark: SparkSession
    folder: str
    until: date | None = None

    def feed(self, feed: Feed) -> DataFrame:
        """Read all rows of a feed. For a snapshot feed, `export_date` identifies the snapshot."""
        return self._read(feed.name, feed.ddl)

    def invoice_updates(self) -> DataFrame:
        """Read the full invoice rows re-exported after a change. A higher `change_id` is newer."""
        return self._read("erp_invoice_updates", f"change_id bigint, {INVOICES.ddl}")

    def logger_lines(self) -> DataFrame:
        """Read the numbered text lines of the CSV files uploaded by site loggers."""
        return self._read(
            "scada_logger_lines", "file_name string, line_no bigint, line_text string"
        )

    def uploads(self) -> Uploads:
        """Return the logger files, each with the `export_date` of its header line."""
        return Uploads.from_lines(self.logger_lines())

    def _read(self, name: str, ddl: str) -> DataFrame:
        df = self.spark.read.schema(f"{ddl}, {EXPORT_DATE} date").parquet(
            f"{self.folder}/{name}.parquet"
        )
        return df if self.until is None else df.filter(col(EXPORT_DATE) <= self.until)


def get_export_dates(df: DataFrame) -> list[date]:
    """Collect the distinct export dates in ascending order. The result is bounded at one entry per calendar day."""
    return sorted(row[0] for row in df.select(EXPORT_DATE).distinct().collect())


def filter_exported_on(df: DataFrame, export_date: date) -> DataFrame:
    """Return the rows exported on the given date, without the export date column."""
    return df.filter(col(EXPORT_DATE) == export_date).drop(EXPORT_DATE)


def filter_exported_through(df: DataFrame, export_date: date) -> DataFrame:
    """Return the rows exported on or before the given date, without the export date column."""
    return df.filter(col(EXPORT_DATE) <= export_date).drop(EXPORT_DATE)


def iter_pending_runs(
    table: StoredTable, df: DataFrame, cutoffs: Sequence[date]
) -> Iterator[tuple[int, Column, str]]:
    """Yield the run number, row filter and batch name of each incremental run needed to bring a table up to date.

    A run ends at each cutoff and at the latest export date in `df`. Its batch name records the end date, so
    loading resumes from there when the archive grows. Export dates already loaded are assumed to be complete.
    """
    max_export_date = df.agg(F.max(EXPORT_DATE)).first()[0] or date.min
    last_run_no, _, watermark = (
        (table.last_batch_name() or "run 0 up to 0000-12-31")
        .removeprefix("run ")
        .partition(" up to ")
    )
    run_no = int(last_run_no)
    export_date = col(EXPORT_DATE)
    for scheduled_run_no, cutoff in enumerate([*cutoffs, max_export_date], start=1):
        end_date = min(cutoff, max_export_date).isoformat()
        if end_date > watermark:
            run_no = max(scheduled_run_no, run_no + 1)
            yield run_no, (export_date > watermark) & (
                export_date <= end_date
            ), f"run {run_no} up to {end_date}"
            watermark = end_date
