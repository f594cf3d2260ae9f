"""Read CSV files in parallel by input split, even when quoted fields contain line breaks.

Spark's CSV reader either assigns such a file to a single task or treats every line as a record. This module
reads files as text lines, with one task per split, and then reassembles multiline records.

Each line affects the quote state (inside or outside a quoted field) in one of two ways: it preserves or toggles
the previous state, or it resets the state to a fixed value. The same holds for a whole split. One summary row
per split is therefore enough to derive each split's initial state, and every task needs only its own lines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    get,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    rtrim,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from wattledger.functions import csv_text
from wattledger.functions.exact import zero_if_null
from wattledger.operators.joins import LookupTable
from wattledger.sources.scratch import Saved
from wattledger.sources.writing import PARQUET_WRITE_OPTIONS

_SPLIT_KEYS = ["file", "split"]


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the files at a path as one row per line: `file`, `split` and `text`, including any carriage return."""
    lines = reader.text(path, lineSep="\n")
    return lines.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS text",
    )


@dataclass(frozen=True)
class CsvFiles:
    """A set of RFC 4180 CSV files, each parsed using its own header.

    Records end with LF or CRLF. Blank records and repeated headers are skipped. Values are not trimmed.

    Attributes:
        files: One row per `file`, with its `header` names and, if it is invalid, an error message in `fault`.
        records: The `fields` and `header` of each record in the valid files.
        required: The columns that a valid file must have.
        first_fault: The path and error message of one invalid file, or None if all files are valid.
        most_columns: The maximum number of header columns, or None if all files are empty.
    """

    files: DataFrame
    records: DataFrame
    required: list[str]
    first_fault: str | None
    most_columns: int | None

    @classmethod
    def from_lines(cls, lines: DataFrame, required: list[str]) -> "CsvFiles":
        """Parse the output of `scan_lines`. A file is invalid if it lacks a required column or ends inside quotes."""
        numbered_df = lines.withColumn("line_no", monotonically_increasing_id())
        header_lookup = _build_header_lookup(_parse_headers(numbered_df, required))
        if header_lookup.figures["has_continued_lines"]:
            lines, unclosed_flags_df = _merge_multiline_records(numbered_df)
            error = coalesce(
                "fault", when(col("is_unclosed"), "ends inside a quoted field")
            )
            header_lookup = _build_header_lookup(
                header_lookup.rows.join(unclosed_flags_df, "file", "left").withColumn(
                    "fault", error
                )
            )
        record = col("record")
        joined_df = header_lookup.join(
            lines.select("file", _strip_carriage_return(col("text")).alias("record")),
            "inner",
        )
        valid_df = joined_df.filter(
            isnull("fault") & ~_is_blank(record) & (record != col("header_text"))
        )
        parsed_df = valid_df.withColumns(
            {
                "fields": csv_text.split_fields(record, None),
                "has_quotes": record.contains('"'),
            }
        )
        # The explode blocks predicate pushdown, so fields are split once however many later filters reference them.
        records_df = parsed_df.select(
            "header", "places", "has_quotes", explode(array("fields")).alias("fields")
        )
        return cls(
            header_lookup.rows,
            records_df,
            required,
            header_lookup.figures["first_fault"],
            header_lookup.figures["most_columns"],
        )

    def field(self, name: str) -> Column:
        """Return the text of the first column with this name, or null if it is missing, or empty and unquoted."""
        if name in self.required:
            index = col("places")[self.required.index(name)]
        else:
            index = _header_index(lit(name))
        text = get("fields", index)
        return when(col("has_quotes") | (text != ""), text)


def _parse_headers(lines: DataFrame, required: list[str]) -> DataFrame:
    """Return one row per file with its header (the first non-blank line) and whether any line has an unclosed quote."""
    text = col("text")
    header_text = _strip_carriage_return(
        F.min(when(~_is_blank(text), struct("split", "line_no", "text")))["text"]
    )
    # With `collect_set`, Spark uses hash aggregation for the struct. With `bool_or` it would sort all lines first.
    opens_quote = size(collect_set(when(csv_text.has_unclosed_quote(text), True))) > 0
    files_df = lines.groupBy("file").agg(
        header_text.alias("header_text"), opens_quote.alias("opens_quote")
    )
    missing_columns = array_except(lit(required), "header")
    return (
        files_df.dropna(subset="header_text")
        .withColumn("header", csv_text.split_fields("header_text"))
        .withColumn("places", transform(lit(required), _header_index))
        .withColumn(
            "fault",
            when(
                size(missing_columns) > 0,
                concat_ws(" ", lit("lacks the columns"), missing_columns),
            ),
        )
    )


def _build_header_lookup(files_df: DataFrame) -> LookupTable:
    return LookupTable(
        files_df,
        ["file"],
        has_continued_lines=bool_or("opens_quote"),
        first_fault=F.min(concat("file", lit(" "), "fault")),
        most_columns=F.max(size("header")),
    )


def _merge_multiline_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the complete records (`file`, `text`) and a per-file `is_unclosed` flag. Unclosed files yield no records.

    The numbered lines are checkpointed because splits and line numbers may change when the cluster is resized.
    """
    text = col("text")
    is_open = col("is_open")
    is_fixed = col("is_fixed")
    open_from_outside = csv_text.has_unclosed_quote(text)
    open_from_inside = ~text.contains('"') | csv_text.has_unclosed_quote(
        concat(lit('"'), text)
    )
    # Adding the hash as a column lets all windows share one shuffle. An inline expression would cost one per window.
    hashed_df = lines.withColumn("split_hash", xxhash64(*_SPLIT_KEYS))
    split_window = _cumulative_window(["split_hash", *_SPLIT_KEYS], "line_no")
    file_window = _cumulative_window(["file"], "split")

    # Running count of completed records for both initial states of the split: outside and inside quotes.
    record_counts = {
        "ends_from_outside": count_if(~is_open).over(split_window),
        "ends_from_inside": count_if(is_open != is_fixed).over(split_window),
    }
    quote_state_df = _add_quote_state(
        hashed_df,
        open_from_outside,
        open_from_outside == open_from_inside,
        split_window,
    )
    checkpointed_df = Saved(
        quote_state_df.withColumns(record_counts).drop("split_hash"),
        PARQUET_WRITE_OPTIONS,
    ).rows

    split_summary_df = checkpointed_df.groupBy(_SPLIT_KEYS).agg(
        *(
            max_by(name, "line_no").alias(name)
            for name in ("is_open", "is_fixed", *record_counts)
        )
    )
    begins_inside = col("begins_inside")
    split_record_count = when(begins_inside, col("ends_from_inside")).otherwise(
        col("ends_from_outside")
    )
    split_lookup = LookupTable(
        _add_quote_state(split_summary_df, is_open, is_fixed, file_window)
        .withColumnRenamed("was_open", "begins_inside")
        .select(
            *_SPLIT_KEYS,
            "begins_inside",
            (F.sum(split_record_count).over(file_window) - split_record_count).alias(
                "earlier_records"
            ),
            max_by(is_open, "split")
            .over(Window.partitionBy("file"))
            .alias("is_unclosed"),
        ),
        _SPLIT_KEYS,
    )

    is_record_end = is_open == (begins_inside & ~is_fixed)
    record_no = col("earlier_records") + split_record_count - is_record_end.cast("int")
    sorted_lines = sort_array(collect_list(struct("split", "line_no", "text")))
    valid_lines_df = split_lookup.join(checkpointed_df, "inner").filter(
        ~col("is_unclosed")
    )
    is_single_line = is_record_end & (
        col("was_open") == (begins_inside & ~col("was_fixed"))
    )
    multiline_df = (
        valid_lines_df.filter(~is_single_line)
        .groupBy("file", record_no)
        .agg(array_join(sorted_lines["text"], "\n").alias("text"))
    )
    records_df = (
        valid_lines_df.filter(is_single_line)
        .select("file", "text")
        .union(multiline_df.select("file", "text"))
    )
    return records_df, split_lookup.rows.select("file", "is_unclosed").distinct()


def _add_quote_state(
    df: DataFrame, opens_quote: Column, fixes: Column, window: WindowSpec
) -> DataFrame:
    """Add the cumulative quote state for each row, where a row is a line or a split.

    `is_open` is whether a quote is open after the row, assuming the window starts outside quotes. `is_fixed` is
    whether that state is independent of the initial state. `was_open` and `was_fixed` are the values before the row.

    Args:
        opens_quote: Whether the row ends inside quotes if it starts outside.
        fixes: Whether the row resets the state, so that it ends in the same state however it starts.
    """
    flagged_df = df.withColumns({"turn": opens_quote.cast("int"), "fixes": fixes})
    counted_df = flagged_df.withColumn("turns", F.sum("turn").over(window))
    toggles_after = col("turns")
    toggles_before = col("turns") - col("turn")
    state_columns = {}
    for prefix, toggles, frame in ("is", toggles_after, window), (
        "was",
        toggles_before,
        window.rowsBetween(Window.unboundedPreceding, -1),
    ):
        reset_offset = F.max(when(col("fixes"), toggles_before)).over(frame)
        state_columns |= {
            f"{prefix}_open": (toggles - zero_if_null(reset_offset)) % 2 == 1,
            f"{prefix}_fixed": reset_offset.isNotNull(),
        }
    return counted_df.withColumns(state_columns).drop("turn", "fixes", "turns")


def _cumulative_window(keys: list[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _header_index(name: Column) -> Column:
    return array_position("header", name).cast("int") - 1


def _strip_carriage_return(text: Column) -> Column:
    return when(text.endswith("\r"), rtrim(text, lit("\r"))).otherwise(text)


def _is_blank(text: Column) -> Column:
    return (text < "!") & text.rlike(r"\A\s*+\z")
