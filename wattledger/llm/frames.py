"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = " \t\n\x0b\x0c\r"
SPANS_TYPE = "array<struct<start: int, end: int>>"

ColumnDeriver = Callable[[Column], dict[str, Column]]
"""Maps a struct of an operator's per-row results to its output columns, keyed by name."""


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it for each array element."""
    return transform(array(value), body)[0]


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of an array of spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, expr: Column, derive: ColumnDeriver
) -> DataFrame:
    """Add the columns derived from a single expensive expression."""
    temp_name = unique_column_name(df, "found")
    return (
        df.withColumn(temp_name, expr)
        .withColumns(derive(col(temp_name)))
        .drop(temp_name)
    )


def row_key(*content_cols: Column) -> Column:
    """Build a join key that tolerates null or duplicate ids. Rows share a key only if both id and content match."""
    return struct("doc_id", xxhash64(*content_cols)).cast(
        "struct<id: long, content: long>"
    )


def join_results(
    df: DataFrame, join_key: Column, results_df: DataFrame, derive: ColumnDeriver
) -> DataFrame:
    """Left-join per-row results and add the columns derived from them. Unmatched rows pass a null struct to `derive`.

    `results_df` must be unique on its `key` column. Only the columns of `df` that are used
    downstream are shuffled, and the join does not sort them.
    """
    key_name = unique_column_name(df, "key")
    result_name = unique_column_name(df, "found")
    nested_df = results_df.select(
        col("key").alias(key_name), struct(*results_df.columns).alias(result_name)
    )
    joined_df = df.withColumn(key_name, join_key).join(
        nested_df.hint("shuffle_hash"), key_name, "left"
    )
    return joined_df.withColumns(derive(col(result_name))).drop(key_name, result_name)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most `limit` rows by hash, so the result is independent of partitioning. Rows must be distinct."""
    hash_fraction = pmod(xxhash64(*df.columns), lit(2**40)) / 2**40
    # Pre-filter to keep the final sort small, regardless of the number of partitions.
    candidates_df = df.filter(hash_fraction < (2 * limit + 100) / max(df.count(), 1))
    return candidates_df.orderBy(hash_fraction, *df.columns).limit(limit)
