"""Read CSV exports from the source systems."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, lit, posexplode

from wattledger.functions import csv_text
from wattledger.functions.columns import (
    MAX_NEW_COLUMNS,
    deduplicate_column_names,
    alias_columns,
)
from wattledger.sources.csv_records import CsvFiles, scan_lines
from wattledger.sources.feeds import Feed
from wattledger.sources.tables import SchemaMismatchError


class MalformedExportError(SchemaMismatchError):
    """Raised when an export cannot be read without losing rows or declared columns."""


def get_export_path(source_folder: str, feed: Feed) -> str:
    """Return the path of a feed's export: a single file, or a folder of part files that each have a header."""
    return f"{source_folder}/{feed.name}.csv"


def read_export(
    spark: SparkSession,
    path: str,
    feed: Feed,
    stored_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an export, matching columns by header name and casting them to the feed's declared types.

    Empty values and values that cannot be cast to the declared type become null. Undeclared columns are
    appended after the declared ones, each with the narrowest type that fits all its values. Inferring those
    types takes an extra pass over the files.

    Args:
        stored_types: Column types stored from earlier exports. These take precedence over inferred types.

    Raises:
        MalformedExportError: There is no header, or a file lacks a declared column or ends inside a quoted field.
        SchemaMismatchError: An undeclared column has values that are incompatible with its stored type.
    """
    export = CsvFiles.from_lines(scan_lines(spark.read, path), feed.columns)
    if export.first_fault or not export.most_columns:
        raise MalformedExportError(export.first_fault or f"{path} has no header")
    stored_types = stored_types or {}
    undeclared_mapping = deduplicate_column_names(
        _find_undeclared_columns(export, path), feed.columns, list(stored_types)
    )
    column_mapping = dict(zip(feed.columns, feed.columns)) | undeclared_mapping
    raw_df = export.records.select(
        alias_columns(
            {alias: export.field(name) for name, alias in column_mapping.items()}
        )
    )
    types = feed.types | _infer_types(
        raw_df, list(undeclared_mapping.values()), stored_types
    )
    return raw_df.select(
        alias_columns(
            {
                name: csv_text.parse_lenient(name, data_type)
                for name, data_type in types.items()
            }
        )
    )


def _find_undeclared_columns(export: CsvFiles, path: str) -> list[str]:
    if export.most_columns == len(export.required):
        return []
    names_df = export.files.select(
        posexplode(array_except("header", lit(export.required))).alias("place", "name")
    )
    ordered_df = (
        names_df.groupBy("name")
        .agg(F.min("place").alias("place"))
        .orderBy("place", "name")
    )
    undeclared_columns = [row.name for row in ordered_df.take(MAX_NEW_COLUMNS + 1)]
    if len(undeclared_columns) > MAX_NEW_COLUMNS:
        raise MalformedExportError(
            f"{path} has more than {MAX_NEW_COLUMNS} undeclared columns"
        )
    return undeclared_columns


def _infer_types(
    raw_df: DataFrame, column_names: list[str], stored_types: Mapping[str, str]
) -> dict[str, str]:
    types = {}
    for name, compatible_types in zip(
        column_names,
        (
            raw_df.agg(*map(csv_text.types_that_hold, column_names)).first()
            if column_names
            else []
        ),
    ):
        types[name] = stored_types.get(name, compatible_types[0])
        if types[name] not in compatible_types:
            raise SchemaMismatchError(
                f"{name} is stored as {types[name]} and now has other values; declare its type"
            )
    return types
