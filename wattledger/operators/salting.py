"""Detect hot keys and salt them to distribute their rows across tasks.

Adaptive query execution detects skew only in joins, and by compressed size. A million duplicates of one
row compress to almost nothing and go undetected, so raw rows are salted based on row counts instead.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from wattledger.session import MIN_HOT_KEY_ROWS, SHUFFLE_PARTITIONS

SALT_COLUMN = "_salt"

_BUCKETS_PER_PARTITION = 16
_SALTS_PER_SHARE = 4


@dataclass(frozen=True)
class HotKeys:
    """The keys that have too many rows for a single shuffle partition.

    Grouping or joining on the keys and `SALT_COLUMN` matches each row from `scatter` with exactly one
    copy of each row from `replicate` with the same key. A salt is a shuffle partition ID: a non-skewed
    key has one, and a hot key has a consecutive range of them.

    Attributes:
        bucket: The hash bucket of a row's key.
        salts: The number of salts for each hot bucket; empty if no key is hot.
    """

    partitions: int
    bucket: Column
    salts: dict[int, int]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys by counting rows per hash bucket, in one pass over the key columns.

        The number of buckets depends on the session configuration, not on the data.
        """
        num_partitions = SHUFFLE_PARTITIONS.of(df.sparkSession)
        bucket = pmod(
            xxhash64(*keys), lit(num_partitions * _BUCKETS_PER_PARTITION)
        ).cast("int")
        bucket_counts = dict(df.groupBy(bucket).count().collect())
        hot_threshold = max(
            sum(bucket_counts.values()) / num_partitions,
            MIN_HOT_KEY_ROWS.of(df.sparkSession),
        )
        skew_ratios = {
            bucket_id: count / hot_threshold
            for bucket_id, count in bucket_counts.items()
            if count > hot_threshold
        }
        salts = {
            bucket_id: min(math.ceil(ratio * _SALTS_PER_SHARE), num_partitions)
            for bucket_id, ratio in skew_ratios.items()
        }
        return cls(num_partitions, bucket, salts)

    @property
    def is_hot(self) -> Column:
        """Whether a row's key is hot, or shares a bucket with a hot key."""
        return self.bucket.isin(*self.salts)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts.

        The salt is derived from the input partition ID rather than a random value or row position, so a
        task retried after executor loss sends every row to the same partition.
        """
        return df.withColumn(
            SALT_COLUMN,
            self._salt(spark_partition_id() % self._count()) if self.salts else lit(0),
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once for every salt of its key."""
        if not self.salts:
            return df.withColumn(SALT_COLUMN, lit(0))
        replicated_df = df.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self._count() - 1))
        )
        return replicated_df.withColumn(SALT_COLUMN, self._salt(col(SALT_COLUMN)))

    def shuffle(self, salted_df: DataFrame) -> DataFrame:
        """Repartition explicitly by salt, as Spark would otherwise coalesce partitions that look small."""
        return (
            salted_df.repartitionById(self.partitions, SALT_COLUMN)
            if self.salts
            else salted_df
        )

    def _salt(self, offset: Column) -> Column:
        return (self.bucket + offset) % self.partitions

    def _count(self) -> Column:
        salt_count_by_bucket = map_from_arrays(
            lit(list(self.salts)), lit(list(self.salts.values()))
        )
        return when(self.is_hot, salt_count_by_bucket[self.bucket]).otherwise(1)
