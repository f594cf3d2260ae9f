"""Tests for per-key row selection, quarantine, sigma clipping and connected components against Python references."""

import random
import statistics
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, count, lit

from tests.archives import make_df, to_sorted_tuples
from wattledger.operators.clipping import sigma_clip
from wattledger.operators.components import connected_components
from wattledger.operators.picking import highest_per_key, lowest_per_key
from wattledger.operators.quarantine import (
    get_valid_rows,
    union_by_name,
    get_rejected_rows,
)


def test_per_key_selection_returns_full_rows_and_orders_nulls_last(spark):
    rows = [
        ("a", None, "x"),
        ("a", 1, "y"),
        ("a", 2, "z"),
        ("b", None, "only"),
        (None, 5, "no key"),
    ]
    df = make_df(spark, "key string, rank int, text string", rows)
    unique_key_rows = (None, 5, "no key", 1), ("b", None, "only", 1)
    for select_per_key, expected_row in (
        (lowest_per_key, ("a", 1, "y", 3)),
        (highest_per_key, ("a", 2, "z", 3)),
    ):
        assert set(
            to_sorted_tuples(select_per_key(df, ["key"], ["rank"], copies=count("*")))
        ) == {expected_row, *unique_key_rows}


def test_each_row_is_valid_or_rejected_once_per_violated_rule(spark):
    df = make_df(spark, "x int", [(-3,), (-2,), (1,), (2,), (None,)])
    rejection_rules = {"negative": col("x") < 0, "odd": col("x") % 2 != 0}
    assert to_sorted_tuples(get_valid_rows(df, rejection_rules)) == [(None,), (2,)]
    assert to_sorted_tuples(
        get_rejected_rows(df, rejection_rules, "numbers", lit(0)), "x", "dq_reason"
    ) == [
        (-3, "negative"),
        (-3, "odd"),
        (-2, "negative"),
        (1, "odd"),
    ]


def test_union_by_name_handles_different_schemas(spark):
    dfs = make_df(spark, "a int, b int", [(1, 2)]), make_df(
        spark, "c int, a int", [(3, 4)]
    )
    assert to_sorted_tuples(union_by_name(dfs)) == [(1, 2, None), (4, None, 3)]


def reference_sigma_clip(values):
    remaining, iterations = [Fraction(str(value)) for value in values], 0
    while True:
        mean, variance = statistics.mean(remaining), statistics.pvariance(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            return (
                len(values),
                len(remaining),
                iterations,
                float(mean),
                float(variance) ** 0.5,
            )
        remaining, iterations = inliers, iterations + 1


def test_sigma_clip_matches_reference(spark):
    rng = random.Random(0)
    groups = {
        "single": [9000.1],
        "equal": [9000.1] * 7,
        "exactly three deviations out": [9000.1] * 9 + [9100.3],
        "both signs": [-299_999.9999] + [-0.5, 2.25] * 10,
        "peeled one by one": [9000.0] * 40
        + [9000 + 10.0**power for power in range(-2, 4)],
        "heavy tails": [round(9000 + rng.gauss(0, 6) ** 3 / 10, 2) for _ in range(150)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        (None, 1.0),
        ("single", None),
    ]
    result_df = sigma_clip(
        make_df(spark, "key string, value double", rows), "key", "value", 3
    )
    expected = {
        key: pytest.approx(reference_sigma_clip(values), rel=1e-12)
        for key, values in groups.items()
    }
    assert {row[0]: row[1:] for row in result_df.collect()} == expected


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = (
        list(zip(chain, chain[1:]))
        + [(150, spoke) for spoke in range(100, 200)]
        + [(999, 999), (5, 5)]
    )
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]

    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])

    components_df = connected_components(
        make_df(spark, "a int, b int", edges * 2), "a", "b"
    )
    assert to_sorted_tuples(components_df) == sorted(
        (node, root) for node, root in labels.items() if node != root
    )
