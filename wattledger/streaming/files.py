"""File sources and table sinks for streaming jobs."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from wattledger.operators.merging import append_missing_copies
from wattledger.operators.quarantine import union_by_name
from wattledger.sources.csv_records import CsvFiles, scan_lines
from wattledger.sources.feeds import Feed
from wattledger.sources.files import StoragePath
from wattledger.sources.scratch import scratch_scope
from wattledger.sources.tables import StoredTable, StreamBatch

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Arrivals:
    """A streaming source. `Arrivals(stream)` accepts any streaming DataFrame that has a feed's columns.

    Attributes:
        decode: For a stream of raw lines, parses a micro-batch into rows and records rejected files in a table.
    """

    stream: DataFrame
    decode: Callable[[DataFrame, StoredTable], DataFrame] | None = None

    @property
    def spark(self) -> SparkSession:
        """The stream's Spark session."""
        return self.stream.sparkSession

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Arrivals":
        """Apply a filter or projection, which is pushed down to the scan unless rows must be decoded first."""
        if self.decode is None:
            return Arrivals(func(self.stream))
        return Arrivals(
            self.stream,
            lambda batch_df, rejected_files_table: func(
                self.decode(batch_df, rejected_files_table)
            ),
        )

    def union(self, other: "Arrivals") -> "Arrivals":
        """Union both streams by column name, filling missing columns with null."""
        sources = {"left": self, "right": other}

        def decode_batch(
            batch_df: DataFrame, rejected_files_table: StoredTable
        ) -> DataFrame:
            source_dfs = {
                name: batch_df.dropna(subset=name).select(f"{name}.*")
                for name in sources
            }
            return union_by_name(
                source.rows(source_dfs[name], rejected_files_table)
                for name, source in sources.items()
            )

        return Arrivals(
            union_by_name(
                source.stream.select(struct("*").alias(name))
                for name, source in sources.items()
            ),
            decode_batch,
        )

    def rows(self, batch_df: DataFrame, rejected_files_table: StoredTable) -> DataFrame:
        """Return the rows of one micro-batch, decoding them if needed."""
        return self.decode(batch_df, rejected_files_table) if self.decode else batch_df


def read_feed_stream(
    spark: SparkSession,
    source_dir: str,
    feed: Feed,
    file_format: str = "csv",
    max_files_per_trigger: int | None = None,
) -> Arrivals:
    """Stream a feed's files as they arrive. Progress is tracked per file, so late rows are not dropped.

    Each CSV file is parsed using its own header, and extra columns are ignored. An unquoted empty field is
    null, while a quoted one stays an empty string. A file that lacks a declared column or ends inside a quoted
    field yields no rows and is recorded in the job's `<target>/refused_files` table.
    """
    reader = spark.readStream.options(
        **(
            {"maxFilesPerTrigger": max_files_per_trigger}
            if max_files_per_trigger
            else {}
        )
    )
    if file_format != "csv":
        return Arrivals(reader.format(file_format).schema(feed.ddl).load(source_dir))

    def decode_batch(
        lines_df: DataFrame, rejected_files_table: StoredTable
    ) -> DataFrame:
        csv_files = CsvFiles.from_lines(lines_df, feed.columns)
        if csv_files.first_fault:
            log.error(
                "%s; all refused files are listed in %s",
                csv_files.first_fault,
                rejected_files_table.path,
            )
            append_missing_copies(
                rejected_files_table, csv_files.files.select("file", "fault").dropna()
            )
        return csv_files.records.select(
            *(
                csv_files.field(name).try_cast(data_type).alias(name)
                for name, data_type in feed.types.items()
            )
        )

    return Arrivals(scan_lines(reader, source_dir), decode_batch)


def start_job(
    source: Arrivals,
    target: str,
    process_batch: Callable[[DataFrame, StreamBatch], None],
    every: str | None,
) -> StreamingQuery:
    """Start or resume a streaming query that passes each micro-batch to `process_batch`.

    The checkpoint is stored under the target directory. After a crash, the last batch is replayed with the
    same batch number. If the checkpoint is lost, numbering restarts under a new stream id, which tables reject.

    Args:
        every: A trigger interval such as `10 minutes`. If None, the query processes the available
            files and stops.
    """
    checkpoint_path = f"{target}/checkpoint"
    rejected_files_table = StoredTable(source.spark, f"{target}/refused_files")

    def process_batch_with_cleanup(batch_df: DataFrame, batch_number: int) -> None:
        stream_id = json.loads(
            StoragePath(source.spark, f"{checkpoint_path}/metadata").read_text()
        )["id"]
        with scratch_scope():
            process_batch(
                source.rows(batch_df, rejected_files_table),
                StreamBatch(stream_id, batch_number),
            )

    trigger_options = {"processingTime": every} if every else {"availableNow": True}
    writer = source.stream.writeStream.foreachBatch(process_batch_with_cleanup).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.trigger(**trigger_options).start()
