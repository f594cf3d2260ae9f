"""Parquet tables with atomic commits.

Spark cannot overwrite a Parquet folder that it is reading, and a job that fails while appending
leaves partial output behind. Each load is therefore written to a new folder and then committed by
writing a small manifest (`_Listing`) of the folders that make up the table::

    <table>/data/_load=<id>/...        plain Parquet, immutable once written
    <table>/listings/0000000007.json   the highest version is the current table state

A table supports one writer at a time. Writes never affect readers because committed files are never deleted.
"""

import json
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit
from pyspark.sql.types import StructType

from wattledger.functions.columns import column, alias_columns
from wattledger.sources.files import StoragePath, ManagedFolder
from wattledger.sources.writing import PARQUET_WRITE_OPTIONS, Metrics, write_measured


class StreamBatch(NamedTuple):
    """Identifies a micro-batch of a stream. Batches arrive in ascending order of `number`."""

    stream: str
    number: int


BatchId = str | StreamBatch | None
"""Idempotency key for a load."""

Folders = dict[str, str | None]
"""Maps each folder under `data` to the maximum event time of the load that wrote it."""


class SchemaMismatchError(ValueError):
    """Raised when columns or types do not match the target schema."""


class StreamMismatchError(RuntimeError):
    """Raised when a batch comes from a different stream than the one that populated the table."""


@dataclass(frozen=True)
class _Listing:
    number: int = 0
    schema: dict = field(default_factory=lambda: StructType().jsonValue())
    folders: Folders = field(default_factory=dict)
    batch_names: list[str] = field(default_factory=list)
    last_batch_number: int = -1
    stream: str | None = None
    counts: dict[str, int] = field(default_factory=dict)

    def has(self, batch_id: BatchId) -> bool:
        if not isinstance(batch_id, StreamBatch):
            return batch_id in self.batch_names
        if self.stream not in (None, batch_id.stream):
            raise StreamMismatchError(
                f"the table was filled by stream {self.stream}; restore its checkpoint, or start anew"
            )
        return batch_id.number <= self.last_batch_number

    def followed_by(
        self, schema: StructType, folders: Folders, batch_id: BatchId
    ) -> "_Listing":
        next_manifest = replace(
            self,
            number=self.number + 1,
            schema=schema.jsonValue(),
            folders=folders,
            counts={},
        )
        if batch_id is None or self.has(batch_id):
            return next_manifest
        if isinstance(batch_id, StreamBatch):
            return replace(
                next_manifest, stream=batch_id.stream, last_batch_number=batch_id.number
            )
        return replace(next_manifest, batch_names=[*self.batch_names, batch_id])


@dataclass
class StoredTable:
    """A versioned Parquet table at a storage path.

    Every write accepts an optional `batch_id` and commits it with the data, so a restarted job can use
    `has_batch` to skip completed loads. Writes return metrics for the rows written.

    Attributes:
        time_column: The event-time column, if the table tracks a high watermark.
        partition_by: Calendar or flag columns used to partition each load's files.
        tallies: Named SQL predicates for which the table maintains row counts.
        parquet_options: Parquet writer options that extend or override `PARQUET_WRITE_OPTIONS`.
    """

    spark: SparkSession
    path: str
    time_column: str | None = None
    partition_by: Sequence[str] = ()
    tallies: Mapping[str, str] = field(default_factory=dict)
    parquet_options: Mapping[str, str] = field(default_factory=dict)
    _last_seen: _Listing = field(
        default_factory=_Listing, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._listing().number > 0

    def has_batch(self, batch_id: BatchId) -> bool:
        """Return whether this batch has been committed. Raises `StreamMismatchError` for another stream's batch."""
        return self._listing().has(batch_id)

    def last_batch_name(self) -> str | None:
        """Return the most recently committed batch name, or None if there is none."""
        return next(reversed(self._listing().batch_names), None)

    def counts(self) -> dict[str, int]:
        """Return the row count for each predicate in `tallies`. Scans the table only if the manifest lacks a count."""
        manifest = self._listing()
        if manifest.number and not self.tallies.keys() <= manifest.counts.keys():
            return self.read().agg(*alias_columns(self._counters())).first().asDict()
        return {name: manifest.counts.get(name, 0) for name in self.tallies}

    def schema(self) -> StructType:
        """Return the table schema, which is empty before the first load."""
        return StructType.fromJson(self._listing().schema)

    def watermark(self) -> str | None:
        """Return the maximum event time as an ISO string, or None if the table is missing or has no event times."""
        return max(filter(None, self._listing().folders.values()), default=None)

    def read(self, after: str | None = None) -> DataFrame:
        """Read the committed rows, optionally only those with an event time later than `after`.

        Loads with no such rows are pruned. The result is a snapshot and does not reflect later commits.
        """
        manifest = self._listing()
        if not manifest.number:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        schema = StructType.fromJson(manifest.schema)
        folders = [
            name
            for name, max_event_time in manifest.folders.items()
            if not after or (max_event_time or "") > after
        ]
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        df = reader.parquet(*(f"{self._data}/{name}" for name in folders))
        return filter_after_watermark(
            df.select(*map(column, schema.names)), self.time_column, after
        )

    def append(
        self, rows: DataFrame, batch_id: BatchId = None, **metric_exprs: Column
    ) -> Metrics:
        """Append rows with schema evolution. New columns read as null for existing rows.

        If there are no new rows or columns, an existing table is unchanged except that a named batch is recorded.
        """
        manifest = self._listing()
        schema = _merge_schemas(StructType.fromJson(manifest.schema), rows.schema)
        load_folder, metrics = self._write(rows, metric_exprs)
        if not metrics["rows"]:
            load_folder.remove()
        if (
            metrics["rows"]
            or schema.jsonValue() != manifest.schema
            or isinstance(batch_id, str)
        ):
            counts = {
                name: existing_count + metrics[name]
                for name, existing_count in self.counts().items()
            }
            next_manifest = manifest.followed_by(
                schema, manifest.folders | self._folders(load_folder, metrics), batch_id
            )
            self._publish(replace(next_manifest, counts=counts))
        return metrics

    def replace(
        self,
        rows: DataFrame,
        batch_id: BatchId = None,
        approve: Callable[[Metrics], None] = lambda metrics: None,
        **metric_exprs: Column,
    ) -> Metrics:
        """Overwrite the data and schema. `approve` receives the metrics before the commit and may raise to abort it."""
        with self.replacing(rows, batch_id, **metric_exprs) as metrics:
            approve(metrics)
        return metrics

    @contextmanager
    def replacing(
        self, rows: DataFrame, batch_id: BatchId = None, **metric_exprs: Column
    ) -> Iterator[Metrics]:
        """Stage an overwrite and commit it when the block exits, or roll it back if the block raises.

        Nest these blocks to stage several related tables before any of them is committed.
        """
        manifest = self._listing()
        load_folder, metrics = self._write(rows, metric_exprs)
        try:
            yield metrics
        except Exception:
            load_folder.remove()
            raise
        self._publish(
            manifest.followed_by(
                rows.schema, self._folders(load_folder, metrics), batch_id
            )
        )

    def replace_periods(
        self, rows: DataFrame, batch_id: BatchId = None, periods: Collection[str] = ()
    ) -> Metrics:
        """Overwrite only the top-level partitions that appear in `rows` or are listed in `periods`."""
        manifest = self._listing()
        schema = _merge_schemas(StructType.fromJson(manifest.schema), rows.schema)
        load_folder, metrics = self._write(rows, {})
        new_folders = self._folders(load_folder, metrics)
        replaced_partitions = {
            *map(_extract_period, new_folders),
            *(f"{self.partition_by[0]}={period}" for period in periods),
        }
        retained_folders = {
            name: max_event_time
            for name, max_event_time in manifest.folders.items()
            if _extract_period(name) not in replaced_partitions
        }
        self._publish(
            manifest.followed_by(schema, retained_folders | new_folders, batch_id)
        )
        return metrics

    def published_loads(self) -> list[str]:
        """Return the full path of each load folder referenced by the current manifest."""
        referenced_names = {name.partition("/")[0] for name in self._listing().folders}
        return [
            path
            for path in StoragePath(self.spark, f"{self._data}/*").matches()
            if _basename(path) in referenced_names
        ]

    def unused_paths(self) -> list[str]:
        """Return the load folders and manifests that were superseded or never committed.

        A retention policy can delete them, but only while nothing is writing to the table.
        """
        referenced_names = {
            *map(_basename, self.published_loads()),
            _format_file_name(self._listing().number),
        }
        all_paths = StoragePath(
            self.spark, f"{self.path}/{{data,listings}}/*"
        ).matches()
        return [path for path in all_paths if _basename(path) not in referenced_names]

    @property
    def _data(self) -> str:
        return f"{self.path}/data"

    def _listing(self) -> _Listing:
        """Return the current manifest. The manifest folder is listed only if the cached manifest is missing or stale."""
        cached_name, next_name = (
            _format_file_name(self._last_seen.number + offset) for offset in (0, 1)
        )
        if (
            self._last_seen.number
            and self._listing_file(cached_name).exists()
            and not self._listing_file(next_name).exists()
        ):
            return self._last_seen
        latest_name = self._listing_file("*.json").last_match()
        self._last_seen = (
            _Listing(**json.loads(self._listing_file(latest_name).read_text()))
            if latest_name
            else _Listing()
        )
        return self._last_seen

    def _listing_file(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/listings/{name}")

    def _counters(self) -> dict[str, Column]:
        return {
            name: count_if(expr(condition)) for name, condition in self.tallies.items()
        }

    def _write(
        self, rows: DataFrame, metric_exprs: dict[str, Column]
    ) -> tuple[ManagedFolder, Metrics]:
        load_folder = ManagedFolder(self.spark, self._data, "_load=x")
        metric_exprs = metric_exprs | self._counters()
        if self.time_column:
            metric_exprs = metric_exprs | {
                "latest": F.max(self.time_column).cast("string")
            }
        return load_folder, write_measured(
            rows,
            load_folder.path,
            metric_exprs,
            self.partition_by,
            {**PARQUET_WRITE_OPTIONS, **self.parquet_options},
        )

    def _folders(self, load_folder: ManagedFolder, metrics: Metrics) -> Folders:
        leaf_paths = StoragePath(
            self.spark, load_folder.path + "/*=*" * len(self.partition_by)
        ).matches()
        return {
            path[path.index(load_folder.name) :]: metrics.get("latest")
            for path in leaf_paths
        }

    def _publish(self, manifest: _Listing) -> None:
        self._listing_file(_format_file_name(manifest.number)).create_text(
            json.dumps(asdict(manifest))
        )
        self._last_seen = manifest


def filter_after_watermark(
    rows: DataFrame, time_column: str | None, watermark: str | None
) -> DataFrame:
    """Return the rows strictly after the watermark. If it is None, return all rows, including null event times."""
    return (
        rows
        if watermark is None
        else rows.filter(is_after_watermark(rows, time_column, watermark))
    )


def is_after_watermark(rows: DataFrame, time_column: str, watermark: str) -> Column:
    """Return a predicate for rows strictly after the watermark, in a form that can be pushed down to the file scan."""
    return F.col(time_column) > lit(watermark).cast(rows.schema[time_column].dataType)


def read_table(
    spark: SparkSession, path_or_name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a catalog table by name, or a stored table or plain folder of files by path."""
    if "/" not in path_or_name:
        return spark.table(path_or_name)
    table = StoredTable(spark, path_or_name)
    return (
        table.read()
        if table.exists()
        else spark.read.format(file_format).load(path_or_name)
    )


def find_tables(spark: SparkSession, folder: str) -> list[StoredTable]:
    """Find stored tables at a folder, such as a lakehouse root or stream target, and up to two levels below it."""
    manifest_dirs = [
        path
        for depth in range(3)
        for path in StoragePath(spark, f"{folder}{'/*' * depth}/listings").matches()
    ]
    return [
        StoredTable(spark, path.removesuffix("/listings")) for path in manifest_dirs
    ]


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


def _format_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _extract_period(folder: str) -> str:
    return folder.split("/")[1]


def _merge_schemas(
    existing_schema: StructType, incoming_schema: StructType
) -> StructType:
    existing_types = {
        col.name.lower(): col.dataType.simpleString() for col in existing_schema
    }
    for col in incoming_schema:
        incoming_type = col.dataType.simpleString()
        if existing_types.get(col.name.lower(), incoming_type) != incoming_type:
            raise SchemaMismatchError(
                f"{col.name} is stored as {existing_types[col.name.lower()]}, not {incoming_type}"
            )
    return StructType(
        [
            *existing_schema,
            *(col for col in incoming_schema if col.name.lower() not in existing_types),
        ]
    )
