"""Tests for lookup joins and hot-key salting: equivalence to plain joins, broadcast size limits and skew handling."""

import re

import pytest
from pyspark.sql.functions import col, count_distinct, count_if, spark_partition_id

from tests.archives import make_df
from tests.comparison import assert_same_rows, plan_of
from wattledger.operators.joins import LookupTable, lookup_join, skew_safe_join
from wattledger.operators.salting import SALT_COLUMN, HotKeys
from wattledger.session import BROADCAST_LIMIT_BYTES, MIN_HOT_KEY_ROWS


def make_skewed_df(spark, num_rows=9000):
    """Build a DataFrame where a third of the rows are identical and a tenth of the rest have a null key."""
    return spark.range(num_rows, numPartitions=16).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 > 0 THEN string(id % 500) END AS key",
        "if(id % 3 = 0, 0, id) AS value",
    )


def make_labels_df(spark):
    rows = [("hot", "first"), ("hot", "second"), (None, "nobody"), ("unused", "unused")]
    return make_df(
        spark,
        "key string, label string",
        rows + [(str(key), "plain") for key in range(400)],
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(any_scale, how):
    skewed_df = make_skewed_df(any_scale)
    lookup_df = make_labels_df(any_scale)
    assert_same_rows(
        lookup_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_extra_join_condition_preserves_unmatched_rows(any_scale):
    skewed_df = make_skewed_df(any_scale)
    lookup_df = make_labels_df(any_scale)
    is_second = col("label") == "second"
    expected_df = skewed_df.join(lookup_df.filter(is_second), "key", "left")
    assert_same_rows(
        lookup_join(skewed_df, lookup_df, ["key"], where=is_second), expected_df
    )


@pytest.mark.parametrize(
    ("width", "strategy"),
    [(9, "BroadcastHashJoin"), (2000, "ShuffledHashJoin"), (9000, "SortMergeJoin")],
)
def test_join_strategy_depends_on_size_in_memory_not_on_disk(spark, width, strategy):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_BYTES.name, "1000000")
    session.conf.set(MIN_HOT_KEY_ROWS.name, "1")
    lookup_df = session.range(1000).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", f"repeat('x', {width}) AS text"
    )
    skewed_df = make_skewed_df(session, 900)
    joined_df = LookupTable(lookup_df, ["key"]).join(skewed_df, "inner")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))
    assert set(re.findall(r"\w+Join\b", plan_of(joined_df))) == {strategy}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_multi_pass_join_matches_plain_join_without_shuffle(spark, how):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_BYTES.name, "10000")
    skewed_df = make_skewed_df(session, 900)
    lookup_df = make_labels_df(session)
    joined_df = LookupTable(lookup_df, ["key"]).join_in_passes(skewed_df, how)
    assert (
        re.findall(r"\) (\w*Exchange)", plan_of(joined_df)) == ["BroadcastExchange"] * 3
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))


def test_lookup_table_too_large_for_multi_pass_join_is_not_broadcast(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_BYTES.name, "5000")
    skewed_df = make_skewed_df(session, 900)
    lookup_df = make_labels_df(session)
    joined_df = LookupTable(lookup_df, ["key"]).join_in_passes(skewed_df)
    assert "Broadcast" not in plan_of(joined_df)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))


def test_duplicate_hot_key_rows_are_spread_across_partitions(spark_at_scale):
    joined_df = lookup_join(
        make_skewed_df(spark_at_scale), make_labels_df(spark_at_scale), ["key"]
    )
    assert plan_of(joined_df).count(") Exchange") == 2
    partition_counts = (
        joined_df.groupBy(spark_partition_id())
        .agg(count_if(col("key") == "hot").alias("hot"))
        .collect()
    )
    assert (
        max(row.hot for row in partition_counts)
        < sum(row.hot for row in partition_counts) / 7
    )


def test_only_hot_keys_are_salted(spark_at_scale):
    hot_keys = HotKeys.find(make_skewed_df(spark_at_scale), ["key"])
    salt_counts = dict(
        hot_keys.replicate(make_labels_df(spark_at_scale))
        .groupBy("key")
        .agg(count_distinct(SALT_COLUMN))
        .collect()
    )
    assert salt_counts["hot"] >= 8
    assert sum(count > 1 for count in salt_counts.values()) < 20


def test_small_input_has_no_hot_keys(spark):
    assert not HotKeys.find(make_skewed_df(spark), ["key"]).salts


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="key"):
        skew_safe_join(
            make_df(spark, "key int", []), make_df(spark, "key bigint", []), ["key"]
        )
