"""Strict parsing of individual CSV records.

Spark's CSV reader applies one column order to all files, silently repairs malformed lines and accepts
many formats for a value. Ingestion needs the opposite, so files are read as text and parsed
with these expressions. The regexes never backtrack, regardless of line length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    count,
    count_if,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

from wattledger.functions.columns import ColumnOrName, column

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_COMMA_AND_FIELD = rf',("{_INSIDE_QUOTES}[^,]*+|[^,]*+)'
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'
_UNCLOSED_LINE = rf'\A(?:(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+,)*+"{_INSIDE_QUOTES}\z'

_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"
_NUMBER_PATTERN = r"\A[+-]?[0-9]++(\.[0-9]++)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_TYPE_BITS = {"bigint": 1, "double": 2, "timestamp": 4}

# Formats the source systems use for each data type, narrowest type first.
_EXPORT_FORMATS = {
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?([0-9]{1,15}|[0-9]*+\.[0-9]++)([eE][+-]?[0-9]{1,2})?",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?",
}


def split_fields(line: ColumnOrName, empty_value: str | None = "") -> Column:
    """Split a CSV line into unquoted fields. A quote is only special at the start of a field.

    Args:
        empty_value: Replaces an unquoted empty field in a line with quotes, to distinguish it from a quoted one.
    """
    line = column(line)
    unquoted = transform(
        _split_quoted_line(line),
        lambda raw: when(raw == "", empty_value).otherwise(_unquote(raw)),
    )
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def count_fields(line: ColumnOrName) -> Column:
    """Count the fields that `split_fields` would return, skipping the split for lines without quotes."""
    line = column(line)
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    return when(line.contains('"'), size(_split_quoted_line(line))).otherwise(
        comma_count + 1
    )


def has_unclosed_quote(line: ColumnOrName) -> Column:
    """Whether the line ends inside a quoted field."""
    line = column(line)
    return line.contains('"') & line.rlike(_UNCLOSED_LINE)


def compatible_type_mask(field: Column) -> Column:
    """Return a bitmask of the types the field parses as, or null if it is empty. Aggregate with `bit_and`."""
    return (
        when(field == "", None)
        .when(
            field.rlike(_INTEGER_PATTERN), _TYPE_BITS["bigint"] | _TYPE_BITS["double"]
        )
        .when(field.rlike(_NUMBER_PATTERN), _TYPE_BITS["double"])
        .when(parse_strict(field, "timestamp_ntz").isNotNull(), _TYPE_BITS["timestamp"])
        .otherwise(0)
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the name of the narrowest type in a `compatible_type_mask` bitmask, defaulting to string."""
    candidate_types = [
        when(type_mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    ]
    return coalesce(*candidate_types, lit("string"))


def parse_strict(field: Column, data_type: str) -> Column:
    """Parse the field as `string`, `double` or `timestamp_ntz`, returning null if it is empty or malformed."""
    if data_type == "string":
        return when(field != "", field)
    pattern = {"double": _NUMBER_PATTERN, "timestamp_ntz": _TIMESTAMP_PATTERN}[
        data_type
    ]
    return when(field.rlike(pattern), field.try_cast(data_type))


def parse_lenient(field: ColumnOrName, data_type: str) -> Column:
    """Parse the field in any format Spark accepts for the type, returning null if it is empty or the cast fails."""
    field = column(field)
    return (
        when(field != "", field) if data_type == "string" else field.try_cast(data_type)
    )


def types_that_hold(field: ColumnOrName) -> Column:
    """Aggregate an export column into its compatible types, in order of preference. Empty columns prefer string."""
    value = parse_lenient(field, "string")
    candidate_types = [
        when(
            count_if(~value.rlike(rf"\A{pattern}\z")) + count(value)
            == count(value.try_cast(name)),
            name,
        )
        for name, pattern in _EXPORT_FORMATS.items()
    ]
    return array_compact(
        array(when(count(value) == 0, "string"), *candidate_types, lit("string"))
    )


def _split_quoted_line(line: Column) -> Column:
    return regexp_extract_all(concat(lit(","), line), lit(_COMMA_AND_FIELD))


def _unquote(field: Column) -> Column:
    inside_quotes = replace(
        regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"')
    )
    after_quotes = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(inside_quotes, after_quotes)).otherwise(
        field
    )
