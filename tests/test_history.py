"""Tests for SCD Type 2 history: individual scenarios, and equivalence of incremental merges and a full rebuild."""

import hashlib
import random

import pytest

from tests.archives import day, make_df, to_sorted_tuples
from tests.comparison import assert_same_rows
from wattledger.operators.history import (
    OPEN_END_DATE,
    VersioningConfig,
    audit_history,
    build_history,
    fingerprint,
    merge_snapshot,
)

BASIC_VERSIONING = VersioningConfig("id", ("price",), tie_break=("note",))
TERM_VERSIONING = VersioningConfig(
    "id", ("price",), tie_break=("note",), term_start="starts"
)
DDL = "id string, price double, note string, starts date"
VALIDITY_COLUMNS = ("effective_start_date", "effective_end_date", "is_current")
JANUARY = day("2024-01-01")
FEBRUARY = day("2024-02-01")
MARCH = day("2024-03-01")


def load(spark, versioning, *snapshots):
    """Merge each `(run_date, rows)` snapshot in order and return the resulting history."""
    history_df = None
    for run_date, rows in snapshots:
        merged_df = merge_snapshot(
            history_df,
            fingerprint(make_df(spark, DDL, rows), versioning),
            versioning,
            run_date,
        )
        history_df = spark.createDataFrame(merged_df.toArrow())
    return history_df


def test_tracked_change_closes_current_version_and_opens_new_version(spark):
    history_df = load(
        spark,
        BASIC_VERSIONING,
        (JANUARY, [("a", 1.0)]),
        (FEBRUARY, [("a", 2.0)]),
        (MARCH, [("a", 1.0)]),
    )
    assert to_sorted_tuples(history_df, *VALIDITY_COLUMNS, "price") == [
        (JANUARY, FEBRUARY, False, 1.0),
        (FEBRUARY, MARCH, False, 2.0),
        (MARCH, OPEN_END_DATE, True, 1.0),
    ]
    assert (
        history_df.filter("is_current").first().skey
        == hashlib.sha256(b"a||2024-03-01").hexdigest()
    )


def test_rerun_untracked_change_and_missing_key_leave_history_unchanged(spark):
    first_snapshot = (
        JANUARY,
        [("same", 1.0, "x"), ("edited", 1.0, "x"), ("missing", 1.0, "x")],
    )
    later_snapshot = (FEBRUARY, [("same", 1.0, "x"), ("edited", 1.0, "y")])
    assert_same_rows(
        load(spark, BASIC_VERSIONING, first_snapshot, first_snapshot, later_snapshot),
        load(spark, BASIC_VERSIONING, first_snapshot),
    )


def test_second_change_on_same_day_overwrites_first(spark):
    history_df = load(
        spark,
        BASIC_VERSIONING,
        (JANUARY, [("a", 1.0)]),
        (FEBRUARY, [("a", 2.0)]),
        (FEBRUARY, [("a", 3.0)]),
    )
    assert to_sorted_tuples(history_df, *VALIDITY_COLUMNS, "price") == [
        (JANUARY, FEBRUARY, False, 1.0),
        (FEBRUARY, OPEN_END_DATE, True, 3.0),
    ]


def test_past_terms_are_stored_once_and_future_terms_are_deferred(spark):
    terms = [
        ("a", 1.0, None, day("2020-01-01")),
        ("a", 2.0, None, day("2023-01-01")),
        ("a", 3.0, None, MARCH),
    ]
    late_arriving_term = ("a", 0.5, None, day("2019-01-01"))
    history_df = load(
        spark,
        TERM_VERSIONING,
        (JANUARY, terms),
        (FEBRUARY, [*terms, late_arriving_term]),
        (MARCH, terms),
    )
    assert to_sorted_tuples(history_df, "price", *VALIDITY_COLUMNS) == [
        (0.5, FEBRUARY, FEBRUARY, False),
        (1.0, day("2020-01-01"), day("2023-01-01"), False),
        (2.0, JANUARY, MARCH, False),
        (3.0, MARCH, OPEN_END_DATE, True),
    ]


@pytest.mark.parametrize(
    "versioning", [BASIC_VERSIONING, TERM_VERSIONING], ids=["plain", "with terms"]
)
def test_full_rebuild_matches_incremental_merges_and_passes_audit(spark, versioning):
    rng = random.Random(0)
    run_dates = [day(f"2024-0{month}-01") for month in range(1, 6)]
    column_values = (
        [str(key) for key in range(60)],
        [1.0, 2.0, None],
        ["x", "y", None],
        [*run_dates, day("2020-01-01"), None],
    )
    snapshots = [
        (run_date, [tuple(map(rng.choice, column_values)) for _ in range(110)])
        for run_date in run_dates
    ]

    snapshots_df = make_df(
        spark,
        f"{DDL}, night date",
        [(*row, run_date) for run_date, rows in snapshots for row in rows],
    )
    merged_df = load(spark, versioning, *snapshots)
    assert_same_rows(
        build_history(fingerprint(snapshots_df, versioning), versioning, "night"),
        merged_df,
    )
    assert (
        audit_history(merged_df, "id", allow_gaps=versioning is TERM_VERSIONING)
        .first()
        .passed
    )


def test_audit_detects_each_violation_type(spark):
    versions = [
        ("two current", "k1", JANUARY, OPEN_END_DATE, True),
        ("two current", "k1", FEBRUARY, OPEN_END_DATE, True),
        ("none current", "k2", JANUARY, FEBRUARY, False),
        ("gap", "k3", JANUARY, FEBRUARY, False),
        ("gap", "k4", MARCH, OPEN_END_DATE, True),
    ]
    ddl = "id string, skey string, effective_start_date date, effective_end_date date, is_current boolean"
    assert audit_history(make_df(spark, ddl, versions), "id").first().asDict() == {
        "keys": 3,
        "versions": 5,
        "keys_without_one_current": 2,
        "repeated_surrogate_keys": 1,
        "overlaps": 1,
        "gaps": 1,
        "passed": False,
    }
