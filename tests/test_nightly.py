"""End-to-end tests of the nightly pipeline on a small synthetic fleet with hand-calculated results."""

from pathlib import Path

import pytest

from tests.archives import day, to_sorted_tuples, write_csv, write_exports
from tests.comparison import assert_same_rows, plan_of
from wattledger.plans.checks import QualityGateError
from wattledger.plans.lakehouse import LAYER_BY_TABLE, LAYERS, Lakehouse
from wattledger.plans.nightly import InputsNotLoadedError, run_nightly
from wattledger.plans.recovery import recover_late_rows
from wattledger.queries import finance, operations
from wattledger.reports.dashboard import compare_monthly_totals, plant_dashboard
from wattledger.rules import FleetThresholds
from wattledger.sources.feeds import (
    ALARMS,
    CONTRACTS,
    DELIVERIES,
    INVOICES,
    PLANTS,
    READINGS,
)
from wattledger.sources.tables import SchemaMismatchError

FIRST = day("2024-02-01")
SECOND = day("2024-03-01")
LOAD_TIMESTAMP_COLUMNS = {
    "bronze": "_ingestion_timestamp",
    "silver": "_silver_load_ts",
    "gold": "_gold_load_ts",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


def rows(columns, *values):
    return [{"plant_id": "P1"} | dict(zip(columns.split(), row)) for row in values]


def make_first_exports():
    return {
        PLANTS: rows(
            "plant_id installed_capacity_mw available_capacity_mw",
            ("P1", 50, 60),
            (None, 1, 1),
        ),
        CONTRACTS: make_contracts(tariff=100),
        READINGS: readings(
            ("R1", "2024-01-10 00:00:00", 40, None),
            ("R2", "2024-01-10 03:00:00", -1, "offline"),
        ),
        ALARMS: rows(
            "alarm_timestamp resolved_timestamp",
            ("2024-01-10 02:00:00", "2024-01-10 01:00:00"),
        ),
        INVOICES: rows(
            "billing_period total_invoice_usd invoice_date payment_status",
            ("2024-01", 7000, "2024-01-01", "PAID"),
            ("2024-01", 6000, "2024-01-30", "OUTSTANDING"),
        ),
        DELIVERIES: rows("delivery_date total_cost_usd", ("2024-01-09", 600)),
    }


def make_second_exports():
    exports = make_first_exports()
    exports[CONTRACTS] = make_contracts(tariff=110)
    exports[READINGS] += readings(
        ("late", "2024-01-09 00:00:00", 9, None),
        ("R3", "2024-02-10 00:00:00", 20, None),
    )
    exports[DELIVERIES] += rows("delivery_date total_cost_usd", ("2024-02-09", 90))
    return exports


def make_contracts(tariff):
    return rows(
        "contract_id tariff_usd_per_mwh contracted_capacity_mw contract_start_date contract_end_date",
        ("K1", tariff, 40, "2023-01-01", "2028-12-31"),
        ("K1", 90, 40, "2020-01-01", "2022-12-31"),
        ("K2", None, 40, "2023-01-01", "2028-12-31"),
    )


def readings(*values):
    return rows("reading_id reading_timestamp mw_output status", *values)


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    exports_by_date = {FIRST: make_first_exports(), SECOND: make_second_exports()}
    return {
        run_date: write_exports(tmp_path_factory.mktemp("exports"), exports)
        for run_date, exports in exports_by_date.items()
    }


@pytest.fixture(scope="module")
def two_nights(spark, sources, tmp_path_factory):
    """Return the lakehouse after both nightly runs, along with the metrics of each run."""
    lake = Lakehouse(spark, str(tmp_path_factory.mktemp("lake")))
    return lake, {
        run_date: run_nightly(spark, source_dir, lake.root, run_date)
        for run_date, source_dir in sources.items()
    }


def test_monthly_performance_aggregates_fuel_and_invoices_by_month(two_nights):
    monthly_df = two_nights[0].read("fact_monthly_performance")
    ratio_columns = [
        "availability_factor_pct",
        "capacity_factor_pct",
        "contracted_delivery_pct",
        "fuel_cost_per_mwh",
    ]
    billing_columns = ["estimated_revenue_usd", "total_invoice_usd", "payment_status"]
    assert to_sorted_tuples(
        monthly_df, "reading_ym", "total_energy_mwh", *ratio_columns, *billing_columns
    ) == [
        ("2024-01", 120.0, 50.0, 40.0, 50.0, 5.0, 13200.0, 13000.0, "Outstanding"),
        ("2024-02", 60.0, 100.0, 40.0, 50.0, 1.5, 6600.0, None, None),
    ]


def test_repeated_contract_id_is_versioned_without_duplicating_facts(two_nights):
    lake, _ = two_nights
    versions = to_sorted_tuples(
        lake.read("dim_contracts"), "tariff_usd_per_mwh", "contract_status"
    )
    assert versions == [(90.0, "Expired"), (100.0, "Superseded"), (110.0, "Active")]
    assert to_sorted_tuples(
        lake.read("dim_plants"), "available_capacity_mw", "utilisation_capacity_pct"
    ) == [(50.0, 80.0)]
    assert to_sorted_tuples(lake.read("fact_generation"), "reading_id") == [
        ("R1",),
        ("R2",),
        ("R3",),
    ]


def test_each_run_quarantines_rejected_rows_with_lineage(two_nights):
    rejected_rows = to_sorted_tuples(
        two_nights[0].read("dq_quarantine"),
        "dq_reason",
        "contract_id",
        "_source_system",
    )
    assert (
        rejected_rows
        == [("null_business_key", None, "SAP_ERP")] * 2
        + [("null_tariff", "K2", "SAP_ERP")] * 2
    )


def test_each_table_has_only_its_own_layer_load_timestamp(two_nights):
    for name, layer in (LAYER_BY_TABLE | {"dq_quarantine": "bronze"}).items():
        assert set(two_nights[0].table(name).schema().names) & set(
            LOAD_TIMESTAMP_COLUMNS.values()
        ) == {LOAD_TIMESTAMP_COLUMNS[layer]}


def test_run_returns_data_quality_metrics(two_nights):
    first_metrics, second_metrics = two_nights[1].values()
    assert set(first_metrics) == set(LAYER_BY_TABLE)
    assert [
        metrics["equipment_alarms"]["resolved_before_raised"]
        for metrics in (first_metrics, second_metrics)
    ] == [1, 0]
    assert [
        metrics["invoices"]["overdue"] for metrics in (first_metrics, second_metrics)
    ] == [0, 1]
    assert [
        second_metrics["plant_readings"][name]
        for name in ("rows", "total_readings", "offline_readings")
    ] == [1, 3, 1]
    assert [
        second_metrics["contracts"][name] for name in ("current", "historical")
    ] == [1, 2]


def test_builtin_queries_read_from_lakehouse(spark, two_nights):
    root = two_nights[0].root
    assert to_sorted_tuples(operations.plant_summary(spark, root)) == [
        ("P1", 75.0, 40.0, 180.0, 13000.0)
    ]
    assert to_sorted_tuples(
        finance.revenue_restatement(spark, root), "restatement_usd"
    ) == [(-1200.0,), (-600.0,)]


def test_catalog_views_expose_latest_gold_tables(spark, two_nights):
    lake, _ = two_nights
    lake.publish_gold_views("reporting")
    for name in LAYERS["gold"]:
        assert_same_rows(spark.newSession().table(f"reporting.{name}"), lake.read(name))


def test_run_resumed_after_crash_at_each_table_matches_uninterrupted_run(
    spark, lake, sources, two_nights
):
    def crash(name, metrics):
        raise SimulatedCrash(name)

    run_nightly(spark, sources[FIRST], lake.root, FIRST)
    with pytest.raises(SimulatedCrash):
        run_nightly(
            spark, sources[SECOND], lake.root, SECOND, parallel=False, on_loaded=crash
        )
    assert [
        name for name in LAYER_BY_TABLE if lake.table(name).has_batch(str(SECOND))
    ] == [READINGS.name]
    for name in list(LAYER_BY_TABLE)[1:]:
        with pytest.raises(SimulatedCrash, match=name):
            run_nightly(
                spark, sources[SECOND], lake.root, SECOND, only=[name], on_loaded=crash
            )
    run_nightly(spark, sources[SECOND], lake.root, SECOND)
    for name in LAYER_BY_TABLE:
        assert_same_rows(lake.read(name), two_nights[0].read(name))


def test_failed_stage_skips_downstream_stages(spark, lake, tmp_path):
    source_dir = write_exports(tmp_path / "exports", make_first_exports())
    write_csv(Path(source_dir, f"{ALARMS.name}.csv"), ["alarm_id"], [])
    with pytest.raises(SchemaMismatchError):
        run_nightly(spark, source_dir, lake.root, FIRST)
    assert {name for name in LAYER_BY_TABLE if lake.table(name).exists()} == set(
        LAYERS["bronze"]
    ) - {ALARMS.name}


def test_failed_quality_gate_blocks_gold_layer_only_when_enforced(
    spark, lake, tmp_path
):
    exports = make_first_exports()
    exports[READINGS] += [{"plant_id": "unknown"}]
    source_dir = write_exports(tmp_path / "exports", exports)
    with pytest.raises(QualityGateError, match="facts_have_plant_key failed on 1 rows"):
        run_nightly(spark, source_dir, lake.root, FIRST, enforce_gates=True)
    assert not any(lake.table(name).exists() for name in LAYERS["gold"])

    metrics = run_nightly(
        spark, source_dir, lake.root, FIRST, only=["gold"], partition_facts=True
    )
    assert (
        set(metrics) == set(LAYERS["gold"])
        and metrics["fact_generation"]["facts_have_plant_key"] == 1
    )
    facts_df = lake.read("fact_generation")
    assert to_sorted_tuples(facts_df, "plant_id", "reading_month") == [
        ("P1", 1),
        ("P1", 1),
        ("unknown", None),
    ]
    assert "PartitionFilters: [isnotnull(reading_month" in plan_of(
        facts_df.filter("reading_month = 1")
    )


def test_rejects_unknown_table_name(spark, lake):
    with pytest.raises(ValueError, match="platinum"):
        run_nightly(spark, "unused", lake.root, FIRST, only=["platinum"])


def test_gold_requires_loaded_inputs_and_run_refreshes_views(spark, lake, sources):
    def run_pipeline(run_date, **options):
        run_nightly(
            spark,
            sources[run_date],
            lake.root,
            run_date,
            database="live",
            rules=FleetThresholds(reading_hours=1),
            **options,
        )

    def get_dashboard_rows():
        gold_dfs = (spark.table(f"live.{name}") for name in LAYERS["gold"])
        return to_sorted_tuples(
            plant_dashboard(*gold_dfs),
            "contract_versions",
            "readings",
            "energy_mwh",
            "fuel_cost_usd",
        )

    run_pipeline(FIRST)
    with pytest.raises(InputsNotLoadedError):
        run_pipeline(SECOND, only=["gold"])
    assert get_dashboard_rows() == [(2, 2, 40.0, 600.0)]
    run_pipeline(SECOND)
    assert get_dashboard_rows() == [(3, 3, 60.0, 690.0)]
    assert to_sorted_tuples(
        operations.quarterly_availability(spark, lake.root), "total_contracted_mwh"
    ) == [(120.0,)]


def test_recovery_backfills_late_rows_to_gold_exactly_once(spark, lake, sources):
    def read_fact_tables():
        return lake.read("fact_generation"), lake.read("fact_monthly_performance")

    for run_date, source_dir in sources.items():
        run_nightly(spark, source_dir, lake.root, run_date)
    facts_before = read_fact_tables()
    contract_files = lake.read("contracts").inputFiles()
    recovery_results = [
        recover_late_rows(spark, sources[SECOND], lake.root, SECOND) for _ in range(2)
    ]
    assert [
        {name for name, count in result.items() if count} for result in recovery_results
    ] == [{READINGS.name}, set()]
    assert to_sorted_tuples(
        compare_monthly_totals(*facts_before, *read_fact_tables())
    ) == [
        ("P1", "2024-01", 3, 1, 147.0, 13000.0, 600.0, 120.0, 13000.0, 600.0),
        ("P1", "2024-02", 1, 0, 60.0, None, 90.0, 60.0, None, 90.0),
    ]
    assert lake.read("contracts").inputFiles() == contract_files
