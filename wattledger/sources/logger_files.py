"""Parse the CSV files of readings uploaded by site loggers.

Each file has its own header and may contain arbitrary malformed lines. Parsing operates on a DataFrame of
lines, `(file_name, line_no, line_text)`, which may come from `read_lines` or from a table. Each file's
header is found by aggregation and joined back to its lines, so a large file is parsed in parallel with
one task per split.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    rtrim,
    shiftleft,
    size,
    transform,
    try_url_decode,
    when,
)

from wattledger.functions import csv_text
from wattledger.functions.columns import MAX_NEW_COLUMNS, column, alias_columns
from wattledger.operators.joins import LookupTable
from wattledger.operators.picking import lowest_per_key
from wattledger.sources.feeds import READINGS
from wattledger.sources.files import StoragePath
from wattledger.sources.tables import SchemaMismatchError

log = logging.getLogger(__name__)

_MULTIPART_UPLOAD_PATTERN = r"^((?:[^/]++/)*)file_name=([^/]*+)/[^/]++$"

# Line classes in order of precedence. Repeated header lines are also classified as headers.
EMPTY = "empty"
HEADER = "header"
MALFORMED = "malformed"
ACCEPTED = "accepted"

# Known logger columns outside the readings schema. Any other extra column is kept as a string.
EXTRA_COLUMN_TYPES = {"ambient_temp_c": "double", "operator_note": "string"}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files under a folder. A file's first line has its lowest `line_no`.

    `file_name` is the path relative to the folder. A large upload may be a subfolder `file_name=<name>` of
    part files that each start with the header. Spark cannot read files whose names start with `_` or `.` or
    end in `._COPYING_`, so a warning is logged for each of them.
    """
    folder_path = StoragePath(spark, folder)
    for path in folder_path.hidden_paths():
        log.warning("%s in %s is not read; give it another name", path, folder)
    raw_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    relative_path_pattern = (
        rf"^[^/]*+(?://[^/]*+)?(?:/[^/]++){{0,{folder_path.depth()}}}/(.+)"
    )
    # Passing the URL through `transform` extracts it only once, however many times it is referenced.
    file_name = transform(
        array(regexp_extract("_metadata.file_path", relative_path_pattern, 1)),
        _extract_upload_name,
    )[0]
    is_later_split = (col("_metadata.file_block_start") > 0).cast("long")
    line_no = shiftleft(is_later_split, 62) + monotonically_increasing_id()
    line_text = rtrim("value", lit("\r"))
    return raw_df.select(
        *alias_columns(
            {"file_name": file_name, "line_no": line_no, "line_text": line_text}
        )
    )


@dataclass(frozen=True)
class Uploads:
    """A set of logger files, parsed and classified line by line.

    Attributes:
        files: One row per `file_name`, with `header_text`, the `header` names and any other columns of its first line.
        lines: One row per line, with `line_text`, the file-level columns, the parsed `fields` and `line_class`.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_lines(cls, lines_df: DataFrame) -> "Uploads":
        """Take each file's lowest-numbered line as its header and classify every line against it.

        Line numbers are used only in the first pass because those from `read_lines` vary with cluster size.
        """
        text = col("line_text")
        first_lines_df = lowest_per_key(lines_df, ["file_name"], ["line_no"]).drop(
            "line_no"
        )
        files_df = first_lines_df.withColumn("header", csv_text.split_fields(text))
        header_lookup = LookupTable(
            files_df.withColumnRenamed("line_text", "header_text"), ["file_name"]
        )

        line_class = (
            when(text == "", EMPTY)
            .when(text == col("header_text"), HEADER)
            .when(
                csv_text.has_unclosed_quote(text)
                | (csv_text.count_fields(text) != size("header")),
                MALFORMED,
            )
            .otherwise(ACCEPTED)
        )
        joined_df = header_lookup.join(
            _ensure_parallelism(lines_df.select("file_name", "line_text")), "inner"
        )
        return cls(
            header_lookup.rows,
            joined_df.withColumns(
                {"fields": csv_text.split_fields(text), "line_class": line_class}
            ),
        )

    def where(self, condition: Column) -> "Uploads":
        """Filter the uploads by a condition on the columns of `files`."""
        return Uploads(self.files.filter(condition), self.lines.filter(condition))

    def column_names(self) -> list[str]:
        """Return the sorted distinct header names. A first line with no known column name is data and is ignored.

        Raises:
            SchemaMismatchError: There are more unknown columns than a single load may add to a table.
        """
        known_columns = [*READINGS.columns, *EXTRA_COLUMN_TYPES]
        headers_df = self.files.filter(arrays_overlap("header", lit(known_columns)))
        max_columns = len(known_columns) + MAX_NEW_COLUMNS
        names = sorted(
            row[0]
            for row in headers_df.select(explode("header"))
            .distinct()
            .take(max_columns + 1)
        )
        if len(names) > max_columns:
            raise SchemaMismatchError(
                f"the logger files name more than {MAX_NEW_COLUMNS} unknown columns"
            )
        return names

    def readings(self, extra_columns: Mapping[str, str] | None = None) -> DataFrame:
        """Return one raw reading per accepted line. Missing columns and unparseable values become null.

        Args:
            extra_columns: Additional header names to keep, mapped to their output column names.
        """
        types = READINGS.types | EXTRA_COLUMN_TYPES
        column_mapping = {name: name for name in READINGS.columns} | dict(
            extra_columns or {}
        )
        raw_columns = {alias: field(name) for name, alias in column_mapping.items()}
        parsed_columns = {
            alias: csv_text.parse_strict(column(alias), types.get(name, "string"))
            for name, alias in column_mapping.items()
        }
        return (
            self.lines.filter(has_line_class(ACCEPTED))
            .select("file_name", *alias_columns(raw_columns))
            .withColumns(parsed_columns)
        )

    def malformed_lines(self) -> DataFrame:
        """Return the file name and raw text of lines with an unclosed quote or the wrong number of fields."""
        return self.lines.filter(has_line_class(MALFORMED)).select(
            "file_name", "line_text"
        )


def has_line_class(line_class: str) -> Column:
    """Return a predicate matching the rows of `Uploads.lines` with the given line class."""
    return col("line_class") == line_class


def field(name: str) -> Column:
    """Return a line's value for the first header column with this name, or null if there is none."""
    return get("fields", array_position("header", name).cast("int") - 1)


def _ensure_parallelism(lines_df: DataFrame) -> DataFrame:
    """Rebalance if there are too few partitions, since parsing a line costs ten times as much as shuffling it."""
    has_few_partitions = (
        lines_df.rdd.getNumPartitions()
        < lines_df.sparkSession.sparkContext.defaultParallelism
    )
    return lines_df.hint("rebalance") if has_few_partitions else lines_df


def _extract_upload_name(url: Column) -> Column:
    """Decode the upload name from a file URL. Partition values are already escaped on disk, so decode them twice."""
    parent_path, upload_name = (
        regexp_extract(url, _MULTIPART_UPLOAD_PATTERN, group) for group in (1, 2)
    )
    multipart_name = concat(
        _percent_decode(parent_path), _percent_decode(_percent_decode(upload_name))
    )
    return when(url.rlike(_MULTIPART_UPLOAD_PATTERN), multipart_name).otherwise(
        _percent_decode(url)
    )


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
