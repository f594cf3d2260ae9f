"""Column-level cleaning functions. Nulls are preserved unless documented otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    initcap,
    lit,
    regexp_replace,
    trim,
    upper,
    when,
)

from wattledger.functions.columns import ColumnOrName, column


def trim_and_title_case(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and capitalize each space-separated word."""
    return initcap(trim(text))


def trim_and_uppercase(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and convert to uppercase."""
    return upper(trim(text))


def normalize_id(text: ColumnOrName) -> Column:
    """Keep only an ID's ASCII letters and digits and uppercase them, so mistyped variants still match."""
    return upper(regexp_replace(text, "[^A-Za-z0-9]", ""))


def default_if_blank(text: ColumnOrName, default: str) -> Column:
    """Replace null, empty or all-space strings with `default`."""
    return when(trim(text) != "", column(text)).otherwise(default)


def standardize_label(
    text: ColumnOrName, labels: Sequence[str], fallback: str
) -> Column:
    """Return the label that matches `text` case-insensitively, or `fallback` for null and unmatched values."""
    upper_text = upper(text)
    matches = [when(upper_text == label.upper(), label) for label in labels]
    return coalesce(*matches, lit(fallback))


def cap_at(value: ColumnOrName, upper_bound: ColumnOrName) -> Column:
    """Cap the value at `upper_bound`. A null bound leaves the value unchanged."""
    value = column(value)
    upper_bound = column(upper_bound)
    return when(value > upper_bound, upper_bound).otherwise(value)


def floor_at_zero(value: ColumnOrName) -> Column:
    """Replace negative values with 0."""
    value = column(value)
    return when(value < 0, 0.0).otherwise(value)


def null_if_out_of_range(value: ColumnOrName, bounds: tuple[float, float]) -> Column:
    """Replace values outside the inclusive bounds with null."""
    value = column(value)
    return when(value.between(*bounds), value)


def null_if_negative(value: ColumnOrName) -> Column:
    """Replace negative values with null."""
    value = column(value)
    return when(value >= 0, value)


def null_if_not_positive(value: ColumnOrName) -> Column:
    """Replace zero and negative values with null."""
    value = column(value)
    return when(value > 0, value)
