"""Tests for physical plan properties that matter at scale: shuffles, column pruning, pushdown and ordering."""

import re

import pytest

from tests.comparison import plan_of
from wattledger.queries.catalog import QUERIES
from wattledger.queries.inputs import read
from wattledger.sources.archive import Archive
from wattledger.sources.feeds import READINGS
from wattledger.sources.tables import filter_after_watermark


def get_readings_scans(plan):
    """Return the plan section for each scan of the readings table."""
    return [
        section
        for section in plan.split("\n\n")
        if f"{READINGS.name}.parquet" in section
    ]


@pytest.mark.parametrize(
    "name",
    [
        "plant_readings",
        "equipment_alarms",
        "invoices",
        "fuel_deliveries",
        "fact_generation",
    ],
)
def test_row_level_tables_need_no_shuffle(spark, small_archive, name):
    assert "hashpartitioning" not in plan_of(*read(spark, small_archive, name))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("generation_totals", "reading_timestamp mw_output"),
        ("check_readings", "heat_rate_btu_kwh status"),
        ("load_profile_counts", "plant_id load_factor_pct"),
        ("telemetry_gaps", "plant_id reading_timestamp"),
        ("fuel_balance", "plant_id reading_timestamp fuel_consumed_mscf"),
        (
            "quarterly_availability",
            "reading_id plant_id reading_timestamp mw_output status",
        ),
    ],
)
def test_reports_scan_readings_once_with_column_pruning(
    spark_at_scale, small_archive, name, columns
):
    (scan,) = get_readings_scans(plan_of(QUERIES[name](spark_at_scale, small_archive)))
    assert re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]) == columns.split()


def test_watermark_filter_is_pushed_down_to_scan(spark, small_archive):
    incremental_df = filter_after_watermark(
        Archive(spark, small_archive).feed(READINGS),
        READINGS.time_column,
        "2024-06-01 00:00:00",
    )
    (scan,) = get_readings_scans(plan_of(incremental_df))
    assert "GreaterThan(reading_timestamp" in scan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("tariff_as_of", 0),
        ("output_over_capacity", 0),
        ("heat_rate_excursions", 1),
        ("alarm_operating_context", 1),
    ],
)
def test_temporal_joins_shuffle_readings_at_most_once(
    spark, small_archive, name, shuffles
):
    assert (
        plan_of(QUERIES[name](spark, small_archive)).count("hashpartitioning")
        == shuffles
    )


@pytest.mark.parametrize("name", ["plant_summary", "load_profile_counts"])
def test_sorted_reports_are_ordered_by_plant_id_nulls_first(
    spark, awkward_archive, name
):
    plant_ids = [
        row.plant_id for row in QUERIES[name](spark, awkward_archive).collect()
    ]
    assert plant_ids[0] is None and plant_ids == sorted(
        plant_ids, key=lambda plant_id: (plant_id is not None, plant_id)
    )
