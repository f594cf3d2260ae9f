"""Test the time series operators against brute-force results, on data with ties, duplicates, nulls and a hot key."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from tests.archives import at, day, make_df, sort_nulls_first, to_sorted_tuples
from wattledger.operators.as_of import as_of_join, join_effective_version
from wattledger.operators.intervals import (
    compute_interval_coverage,
    join_open_intervals,
    merge_overlapping_spans,
    split_by_month,
)
from wattledger.operators.running import add_running_totals, add_trailing_totals

HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)
START = at("2024-02-27")
ROWS = "key string, time timestamp_ntz, value int"
INTERVALS = "key string, opens timestamp_ntz, closes timestamp_ntz"


def random_timestamp(rng):
    return (
        START
        + rng.randrange(120) * HOUR
        + rng.choice([0, 0, -1, 1, rng.randrange(10**9)]) * TICK
    )


def generate_series(seed, count=300, copies=150):
    rng = random.Random(seed)
    rows = [
        (rng.choice("aaaaaabcdefgh"), random_timestamp(rng), rng.randrange(-5, 50))
        for _ in range(count)
    ]
    return rows + [("a", START + 50 * HOUR, 7)] * copies


def with_null_rows(rows):
    return rows + [
        (None, START + 50 * HOUR, 1),
        ("a", None, 2),
        (None, None, None),
        ("a", START + 50 * HOUR, None),
    ]


def generate_intervals(seed):
    rng = random.Random(seed)
    intervals = [
        (key, time, time + rng.randrange(-2, 30) * HOUR)
        for key, time, _ in generate_series(seed, 50, 5)
    ]
    return intervals + [("b", START + 60 * HOUR, None), ("a", None, START + 99 * HOUR)]


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(any_scale, forward):
    rows = with_null_rows(generate_series(1))
    events = with_null_rows(generate_series(2))
    tolerance = 3 * HOUR

    def find_nearest_event(key, time):
        key_events = [
            event[1:]
            for event in events
            if None not in (key, time, event[1]) and event[0] == key
        ]
        candidates = [
            (t, value)
            for t, value in key_events
            if timedelta(0) <= (t - time if forward else time - t) <= tolerance
        ]
        return max(
            candidates,
            key=lambda e: (-abs(e[0] - time), e[1] is not None, e[1]),
            default=(None, None),
        )

    events_df = make_df(any_scale, "key string, seen timestamp_ntz, level int", events)
    joined_df = as_of_join(
        make_df(any_scale, ROWS, rows),
        events_df,
        ["key"],
        "time",
        "seen",
        tolerance,
        forward,
    )
    assert to_sorted_tuples(joined_df) == sort_nulls_first(
        (*row, *find_nearest_event(*row[:2])) for row in rows
    )


@pytest.mark.parametrize("copies", [0, 150])
def test_trailing_totals(any_scale, copies):
    rows = generate_series(3, copies=copies)
    lookback = 24 * HOUR

    def expected_totals(key, time):
        values = [
            value
            for row_key, t, value in rows
            if row_key == key and time - lookback <= t < time
        ]
        return len(values), sum(values)

    sums = {"n": lit(1), "total": col("value")}
    totals_df = add_trailing_totals(
        make_df(any_scale, ROWS, rows), ["key"], "time", lookback, sums
    )
    assert to_sorted_tuples(totals_df) == sort_nulls_first(
        (*row, *expected_totals(*row[:2])) for row in rows
    )


def test_trailing_totals_rejects_window_that_cannot_be_bucketed(spark):
    with pytest.raises(ValueError, match="milliseconds"):
        add_trailing_totals(make_df(spark, ROWS, []), ["key"], "time", TICK, {})


def test_running_totals(spark):
    rows = generate_series(4)
    expected = [
        (
            *row,
            sum(value for key, time, value in rows if key == row[0] and time <= row[1]),
        )
        for row in rows
    ]
    totals_df = add_running_totals(
        make_df(spark, ROWS, rows), ["key"], "time", to_date("time"), {"total": "value"}
    )
    assert to_sorted_tuples(totals_df) == sort_nulls_first(expected)


def test_join_open_intervals(any_scale):
    rows = with_null_rows(generate_series(5))
    intervals = generate_intervals(6)

    def count_open(key, time):
        end_times = [
            end
            for interval_key, start, end in intervals
            if time and start and interval_key == key and start <= time
        ]
        return sum(end is None or time < end for end in end_times)

    input_dfs = make_df(any_scale, ROWS, rows), make_df(any_scale, INTERVALS, intervals)
    joined_df = join_open_intervals(
        *input_dfs, ["key"], "time", ("opens", "closes"), {"open": lit(1)}
    )
    assert to_sorted_tuples(joined_df) == sort_nulls_first(
        (*row, count_open(*row[:2])) for row in rows if count_open(*row[:2])
    )


def test_interval_coverage_counts_overlaps_once(spark):
    intervals = [
        interval
        for interval in generate_intervals(7)
        if None not in interval and interval[1] < interval[2]
    ]

    def expected_coverage(key):
        key_intervals = [interval[1:] for interval in intervals if interval[0] == key]
        bounds = sorted({bound for interval in key_intervals for bound in interval})
        covered_micros = sum(
            (b - a) // TICK
            for a, b in zip(bounds, bounds[1:])
            if any(lo <= a < hi for lo, hi in key_intervals)
        )
        return (
            key,
            len(key_intervals),
            sum((hi - lo) // TICK for lo, hi in key_intervals),
            covered_micros,
        )

    coverage_df = compute_interval_coverage(
        make_df(spark, INTERVALS, intervals), ["key"], "opens", "closes"
    )
    assert to_sorted_tuples(coverage_df) == sorted(
        {expected_coverage(key) for key, _, _ in intervals}
    )


def test_splits_intervals_at_month_boundaries(spark):
    intervals = [
        ("a", at("2024-01-31 23:00"), at("2024-03-01")),
        ("empty", START, START),
        ("open", START, None),
    ]
    assert to_sorted_tuples(
        split_by_month(make_df(spark, INTERVALS, intervals), "opens", "closes")
    ) == [
        ("a", at("2024-01-31 23:00"), at("2024-02-01"), day("2024-01-01")),
        ("a", at("2024-02-01"), at("2024-03-01"), day("2024-02-01")),
    ]


def test_merges_spans_that_are_nested_or_exactly_max_gap_apart(spark):
    spans = [
        ("a", 0, 100),
        ("a", 5, 6),
        ("a", 110, 110),
        ("a", 121, 130),
        ("b", 100, 100),
    ]
    spans_df = make_df(spark, "key string, first int, last int", spans)
    merged_df = merge_overlapping_spans(
        spans_df, ["key"], "first", "last", lit(10), spans=F.count("*")
    )
    assert to_sorted_tuples(merged_df) == [
        ("a", 0, 110, 3),
        ("a", 121, 130, 1),
        ("b", 100, 100, 1),
    ]


def test_join_effective_version(any_scale):
    rng = random.Random(8)

    def random_date():
        return day("2023-12-01") + timedelta(rng.randrange(130))

    versions = [
        (rng.choice("aaabc"), random_date(), random_date(), random_date(), number)
        for number in range(60)
    ]
    versions += [(*versions[0][:4], 60)]
    versions += [
        ("a", None, random_date(), random_date(), 61),
        ("c", random_date(), None, random_date(), 62),
    ]
    rows = [(rng.choice("aaabcd"), random_date()) for _ in range(400)] + [
        ("a", day("2024-01-31"))
    ] * 200
    rows += [(None, random_date()), ("a", None)]

    def find_effective_version(key, as_of):
        candidates = [
            v
            for v in versions
            if v[0] == key and None not in (as_of, v[1], v[2]) and v[1] <= as_of <= v[2]
        ]
        return max(
            candidates,
            key=lambda v: (v[3] <= as_of, -abs(as_of - v[3]), v[4]),
            default=[None],
        )[-1]

    joined_df = join_effective_version(
        make_df(any_scale, "key string, day date", rows),
        make_df(
            any_scale,
            "key string, first date, last date, known date, number int",
            versions,
        ),
        "key",
        col("day"),
        valid=("first", "last"),
        known_from="known",
        tie_break=col("number"),
        columns=["number"],
    )
    assert to_sorted_tuples(joined_df) == sort_nulls_first(
        (*row, find_effective_version(*row)) for row in rows
    )
