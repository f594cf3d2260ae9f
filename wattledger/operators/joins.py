"""Equi-joins between a possibly skewed DataFrame and a lookup table with few rows per key.

`how` is `left`, `inner`, `left_semi` or `left_anti`. The left side's columns come first in the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from wattledger.functions.columns import column
from wattledger.functions.exact import zero_if_null
from wattledger.operators.quarantine import union_by_name
from wattledger.operators.salting import SALT_COLUMN, HotKeys
from wattledger.session import BROADCAST_LIMIT_BYTES
from wattledger.sources.scratch import Saved

# Memory overhead of a broadcast row, excluding variable-width data: a hash table entry and a word per column.
_BYTES_PER_ROW, _BYTES_PER_COLUMN = 48, 8
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
# Each pass rescans the left side and adds another broadcast for the job to hold.
_MAX_PASSES = 4


class LookupTable(Saved):
    """A lookup table that is materialized and sized once, then reused across joins to raw rows.

    It is broadcast if its measured size is within the session's limit. Otherwise both sides are shuffled,
    with the left side's hot keys salted, and a sort-merge join is used only if the table's size per
    partition also exceeds the limit. The left side is never broadcast, however small its files are.

    Attributes:
        is_small: Whether the table is small enough to broadcast.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str], **metrics: Column):
        super().__init__(
            lookup_df,
            bytes=zero_if_null(F.sum(_estimate_row_bytes(lookup_df))),
            **metrics,
        )
        self._keys = list(keys)
        self._limit = BROADCAST_LIMIT_BYTES.of(lookup_df.sparkSession)
        self.is_small = self.figures["bytes"] <= self._limit

    def join(
        self, df: DataFrame, how: str = "left", where: Column | None = None
    ) -> DataFrame:
        """Join `df` to the lookup table on the join keys, and on `where` if given."""
        if self.is_small:
            return _join_on_keys(df, broadcast(self.rows), self._keys, how, where)
        hot_keys = HotKeys.find(df, self._keys)
        salted_df = hot_keys.shuffle(hot_keys.scatter(df))
        lookup_df = hot_keys.shuffle(hot_keys.replicate(self.rows))
        strategy = (
            "shuffle_hash"
            if self.figures["bytes"] / hot_keys.partitions <= self._limit
            else "merge"
        )
        return skew_safe_join(
            salted_df, lookup_df.hint(strategy), [*self._keys, SALT_COLUMN], how, where
        ).drop(SALT_COLUMN)

    def join_in_passes(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join like `join`, for a deterministic `df` that is cheaper to rescan than to shuffle.

        A table up to a few times the broadcast limit is split by key hash into broadcastable chunks, and each
        chunk is joined to the rows with matching hashes. Only larger tables fall back to a shuffle join.
        """
        if self.is_small or self.figures["bytes"] > _MAX_PASSES * self._limit:
            return self.join(df, how)
        _validate_key_types(df, self.rows, self._keys)
        num_passes = math.ceil(self.figures["bytes"] / self._limit)
        chunk_filters = [
            pmod(xxhash64(*self._keys), lit(num_passes)) == i for i in range(num_passes)
        ]
        joined_dfs = [
            _join_on_keys(
                df.filter(in_chunk),
                broadcast(self.rows.filter(in_chunk)),
                self._keys,
                how,
                None,
            )
            for in_chunk in chunk_filters
        ]
        return union_by_name(joined_dfs)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join raw rows, which may contain duplicates, to a single-use `LookupTable`."""
    return LookupTable(lookup_df, keys).join(df, how, where)


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join distinct rows, such as aggregates, relying on adaptive query execution (AQE) to handle skew.

    AQE splits a skewed partition only if both sides were shuffled for this join alone and no later step
    reuses its partitioning. Adding a hash of the keys as an extra join key guarantees both in every plan.
    """
    _validate_key_types(df, lookup_df, keys)
    left_df, right_df = (
        side.withColumn("_key_hash", xxhash64(*keys)) for side in (df, lookup_df)
    )
    return _join_on_keys(left_df, right_df, ["_key_hash", *keys], how, where).drop(
        "_key_hash"
    )


def _validate_key_types(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> None:
    for key in keys:
        if left_df.schema[key].dataType != right_df.schema[key].dataType:
            raise TypeError(
                f"{key} must have one type on both sides, since types hash differently"
            )


def _join_on_keys(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    right_aliases = {key: f"_their_{key}" for key in keys}
    conditions = [F.col(key) == F.col(right_aliases[key]) for key in keys] + (
        [] if where is None else [where]
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), conditions, how
    ).drop(*right_aliases.values())


def _estimate_row_bytes(df: DataFrame) -> Column:
    variable_width_cols = [
        column(field.name)
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    fixed_bytes = lit(_BYTES_PER_ROW + _BYTES_PER_COLUMN * len(df.columns)).cast("long")
    return sum(
        (zero_if_null(octet_length(col.cast("string"))) for col in variable_width_cols),
        fixed_bytes,
    )
