"""Data quality and schema drift reports for files uploaded by site loggers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    bit_and,
    col,
    count,
    count_if,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from wattledger.functions import csv_text
from wattledger.functions.columns import alias_columns
from wattledger.functions.exact import zero_if_null
from wattledger.operators.joins import skew_safe_join
from wattledger.sources.feeds import READINGS
from wattledger.sources.logger_files import (
    ACCEPTED,
    EMPTY,
    HEADER,
    MALFORMED,
    Uploads,
    field,
    has_line_class,
)
from wattledger.sources.scratch import Saved


def audit_files(uploads: Uploads) -> DataFrame:
    """Count each file's lines by class, and list missing and extra header columns relative to the feed schema."""
    non_string_types = {
        name: data_type
        for name, data_type in READINGS.types.items()
        if data_type != "string"
    }
    lines = uploads.lines.withColumns({name: field(name) for name in non_string_types})
    parse_failures = [
        (col(name) != "")
        & csv_text.parse_strict(col(name), non_string_types[name]).isNull()
        for name in non_string_types
    ]
    count_aggs = {
        line_class: count_if(has_line_class(line_class))
        for line_class in (EMPTY, HEADER, MALFORMED, ACCEPTED)
    }
    count_aggs |= {
        "all": count("*"),
        "bad": count_if(has_line_class(ACCEPTED) & greatest(*parse_failures)),
    }
    counts_by_file = lines.groupBy("file_name").agg(
        struct(*alias_columns(count_aggs)).alias("lines")
    )

    # The first line is not a data line, so subtract it from the count for its class.
    line_counts = col("lines")
    is_header_empty = col("header_text") == ""
    expected_columns = lit(READINGS.columns)
    metrics = {
        "header_columns": size("header"),
        "data_lines": line_counts["all"] - 1,
        "empty_lines": line_counts[EMPTY] - is_header_empty.cast("int"),
        "header_repeats": line_counts[HEADER] - (~is_header_empty).cast("int"),
        "malformed_lines": line_counts[MALFORMED],
        "accepted_lines": line_counts[ACCEPTED],
        "lines_with_bad_values": line_counts["bad"],
        "missing_columns": array_join(
            sort_array(array_except(expected_columns, "header")), ","
        ),
        "extra_columns": array_join(
            sort_array(array_except("header", expected_columns)), ","
        ),
    }
    return skew_safe_join(uploads.files, counts_by_file, ["file_name"]).select(
        "file_name", *alias_columns(metrics)
    )


def infer_column_types(uploads: Uploads) -> DataFrame:
    """Infer the narrowest type that fits all values per file and column position, and flag type drift across files."""
    keys = ["file_name", "position"]
    accepted_fields = when(has_line_class(ACCEPTED), col("fields"))
    cells = uploads.lines.select(
        "file_name", posexplode(accepted_fields).alias("position", "field")
    )
    with_type_mask = cells.withColumn(
        "fits", csv_text.compatible_type_mask(col("field"))
    )
    column_stats = with_type_mask.groupBy(keys).agg(
        count("fits").alias("filled"), bit_and("fits").alias("all_fit")
    )

    header_columns = uploads.files.select(
        "file_name", posexplode("header").alias("position", "column_name")
    )
    inferred_types = skew_safe_join(header_columns, column_stats, keys).select(
        "file_name",
        (col("position") + 1).alias("column_no"),
        "column_name",
        zero_if_null("filled").alias("filled_values"),
        csv_text.narrowest_type(col("all_fit")).alias("inferred_type"),
    )
    materialized_types = Saved(inferred_types).rows
    type_drift = materialized_types.groupBy("column_name").agg(
        (F.min("inferred_type") != F.max("inferred_type")).alias("type_drifts")
    )
    return skew_safe_join(materialized_types, type_drift, ["column_name"])
