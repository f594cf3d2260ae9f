"""Deduplicate to one row per key.

These functions use aggregates rather than ranking windows: each task emits one candidate per key, so a
hot key's rows are never shuffled to a single task. Columns outside the key and ordering break remaining
ties, which makes the result deterministic. An additional aggregate replaces any column of the same name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct

from wattledger.functions.columns import column, alias_columns


def lowest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return each key's row with the lowest `order` values, nulls last, plus any additional aggregates."""
    sort_exprs = [
        expr for name in order for expr in (isnull(column(name)), column(name))
    ]
    return _select_row_per_key(
        rows,
        keys,
        F.min(struct(*sort_exprs, *_remaining_columns(rows, *keys, *order, *totals))),
        totals,
    )


def highest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return each key's row with the highest `order` values, nulls last, plus any additional aggregates."""
    return _select_row_per_key(
        rows,
        keys,
        F.max(struct(*order, *_remaining_columns(rows, *keys, *order, *totals))),
        totals,
    )


def _remaining_columns(rows: DataFrame, *excluded: str) -> list[Column]:
    return [column(name) for name in rows.columns if name not in excluded]


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], row_agg: Column, totals: dict[str, Column]
) -> DataFrame:
    selected_df = (
        rows.groupBy(*keys)
        .agg(row_agg.alias("_winner"), *alias_columns(totals))
        .select("*", "_winner.*")
    )
    return selected_df.select(*map(column, dict.fromkeys([*rows.columns, *totals])))
