"""Tests for reports on small synthetic inputs with hand-calculated expected results."""

import pytest

from tests.archives import at, day, make_df, to_sorted_tuples, write_archive
from wattledger.plans import checks, holdback, star
from wattledger.queries import assets, gold, operations, quality
from wattledger.queries.inputs import read
from wattledger.sources.feeds import CONTRACTS, DELIVERIES, PLANTS, READINGS

JANUARY = day("2024-01-15")
APRIL = day("2024-04-01")
JULY = day("2024-07-01")


def rows(columns, *values, **common_fields):
    return [
        {"export_date": JANUARY, "plant_id": "P1"}
        | common_fields
        | dict(zip(columns.split(), row))
        for row in values
    ]


def make_contract_terms(*values, **common_fields):
    terms = [
        (contract_id, capacity, day(start), day(end))
        for contract_id, capacity, start, end in values
    ]
    columns = "contract_id contracted_capacity_mw contract_start_date contract_end_date"
    return rows(
        columns, *terms, client_id="C1", tariff_usd_per_mwh=100.0, **common_fields
    )


@pytest.fixture
def archive(tmp_path):
    return lambda rows_by_feed: write_archive(
        tmp_path / "archive",
        {feed.name: feed_rows for feed, feed_rows in rows_by_feed.items()},
    )


def test_bills_for_invalid_deliveries_count_as_mispriced(spark, archive):
    bills = [(10.0, 4.0, 40.0), (10.0, 5.0, 60.0), (0.0, 4.0, 25.0)]
    bills += [(10.0, 4.0, -40.0), (None, 4.0, 9.0), (1.0, 4.0, 4.01)]
    deliveries = rows(
        "volume_mscf unit_cost_usd_mscf total_cost_usd",
        *bills,
        supplier=" Wells",
        delivery_date=JANUARY,
    )
    assert to_sorted_tuples(
        operations.fuel_supplier_prices(spark, archive({DELIVERIES: deliveries}))
    ) == [("WELLS", "2024-01", 6, 3, 21.0, 104.01, 104.01 / 21, 3, 35.0, 80.0)]


def test_invalid_frequencies_are_counted_separately(spark, archive):
    values = [
        (50.0, 11.0, None),
        (49.0, 13.0, None),
        (60.0, 12.0, None),
        (None, None, None),
        (0.0, 0.0, "offline"),
    ]
    readings = rows(
        "frequency_hz voltage_kv status", *values, reading_timestamp=at("2024-01-02")
    )
    assert to_sorted_tuples(
        operations.power_quality_monthly(spark, archive({READINGS: readings}))
    ) == [("P1", "2024-01", 4, 49.5, 1, 50.0, 1, 11.0, 12.0, 13.0)]


def test_arrival_delay_distribution_covers_all_timestamped_rows(spark, archive):
    timestamps = [
        [at("2024-01-14 23:59")],
        [at("2024-01-14")],
        [at("2024-01-14")],
        [at("2024-01-05")],
        [None],
    ]
    delays_df = quality.feed_arrival_delays(
        spark, archive({READINGS: rows("reading_timestamp", *timestamps)})
    )
    assert to_sorted_tuples(delays_df) == [
        (READINGS.name, 1, 3, 75.0),
        (READINGS.name, 10, 1, 100.0),
    ]


def test_contract_with_later_term_is_reported_as_renewed(spark, archive):
    contracts = make_contract_terms(
        ("renewed", 1.0, "2024-01-01", "2024-12-31"),
        ("renewed", 9.0, "2025-01-01", "2029-12-31"),
        ("ending", 2.0, "2024-01-01", "2024-10-01"),
        ("long", 4.0, "2024-01-01", "2030-01-01"),
    )
    assert to_sorted_tuples(
        assets.contract_expiry_schedule(spark, archive({CONTRACTS: contracts}))
    ) == [
        ("C1", day("2024-10-01"), 2, 3.0, 3 * 788_400, 1, 788_400, 4 * 788_400),
        ("C1", day("2030-01-01"), 1, 4.0, 4 * 788_400, 0, 0, 0),
    ]


def test_history_check_fails_on_duplicate_surrogate_keys_and_on_gaps_only_for_plants(
    spark,
):
    ddl = "plant_id string, skey string, effective_start_date date, effective_end_date date, is_current boolean"
    duplicate_key_versions = [
        ("A", "k", JANUARY, JULY, True),
        ("B", "k", JANUARY, JULY, True),
    ]
    versions_with_gap = [
        ("A", "k1", day("2023-01-01"), JANUARY, False),
        ("A", "k2", APRIL, JULY, True),
    ]

    def run_integrity_check(versions):
        history_df = make_df(spark, ddl, versions)
        audit_df = checks.check_history_integrity(
            history_df, history_df.withColumnRenamed("plant_id", "contract_id")
        )
        return to_sorted_tuples(
            audit_df, "table_name", "repeated_surrogate_keys", "gaps", "passed"
        )

    assert run_integrity_check(duplicate_key_versions) == [
        ("contracts", 1, 0, False),
        ("plant_master", 1, 0, False),
    ]
    assert run_integrity_check(versions_with_gap) == [
        ("contracts", 0, 1, True),
        ("plant_master", 0, 1, False),
    ]


def test_commitments_sum_across_contracts_and_surplus_does_not_offset_shortfall(
    spark, archive
):
    outputs = [
        (at("2024-01-05"), 50.0),
        (at("2024-01-20"), 40.0),
        (at("2024-01-20"), None),
        (at("2024-02-01"), 1.0),
    ]
    rows_by_feed = {
        PLANTS: rows("available_capacity_mw", [45.0]),
        CONTRACTS: make_contract_terms(
            ("K1", 30.0, "2024-01-01", "2024-01-31"),
            ("K2", 20.0, "2024-01-20", "2024-01-20"),
        ),
        READINGS: rows("reading_timestamp mw_output", *outputs),
    }
    compliance_df = assets.contracted_capacity_compliance(spark, archive(rows_by_feed))
    assert to_sorted_tuples(compliance_df) == [
        ("P1", "2024-01", 3, 2, 2, 0, 240.0, 270.0, 30.0)
    ]


def test_readings_are_held_until_plant_and_contract_are_known(spark, lake, archive):
    archive_dir = archive(
        {
            PLANTS: rows("export_date", [APRIL]),
            CONTRACTS: make_contract_terms(
                ("K1", 5.0, "2024-01-01", "2030-01-01"), export_date=JULY
            ),
            READINGS: rows(
                "export_date plant_id",
                (JANUARY, "P1"),
                (JULY, "P1"),
                (JULY, None),
                mw_output=2.0,
            ),
        }
    )
    for _ in range(2):
        assert to_sorted_tuples(
            gold.gold_holdback_release(spark, archive_dir, lake.root)
        ) == [
            (1, "P1", "unknown_plant", 0, 1, 0, None, 6.0),
            (2, "P1", "no_contract", 0, 1, 0, None, 6.0),
            (3, None, "unknown_plant", 0, 1, 0, None, 6.0),
            (3, "P1", "published", 2, 0, 1, 1200.0, None),
        ]
    assert to_sorted_tuples(
        holdback.held_readings_table(lake).read(), "plant_id", "hold_reason"
    ) == [(None, "unknown_plant")]


def test_monthly_performance_takes_grouping_keys_from_generation_facts(spark, archive):
    archive_dir = archive(
        {
            PLANTS: rows("client_name", ["Now"]),
            READINGS: rows("reading_timestamp", [at("2024-01-05")]),
        }
    )
    facts_df, *other_dfs = read(
        spark, archive_dir, "fact_generation", "fuel_deliveries", "invoices"
    )
    assert to_sorted_tuples(
        star.fact_monthly_performance(facts_df.replace("Now", "Then"), *other_dfs),
        "client_name",
    ) == [("Then",)]
