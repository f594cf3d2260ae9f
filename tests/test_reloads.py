"""Tests for loads that are rerun, arrive out of order or fail a quality gate. All data is synthetic."""

from itertools import count
from pathlib import Path

import pytest

from tests.archives import (
    LOGGER_LINES,
    at,
    day,
    make_df,
    to_sorted_tuples,
    write_archive,
)
from tests.comparison import assert_same_rows
from wattledger.plans import checks, cleansing, late_data, silver
from wattledger.plans.lakehouse import RunContext
from wattledger.queries import gold
from wattledger.queries.catalog import QUERIES
from wattledger.sources import tables
from wattledger.sources.feeds import CONTRACTS, INVOICES, PLANTS, READINGS
from wattledger.sources.tables import StoredTable
from wattledger.sources.writing import write_measured

RUN_DATE = day("2024-04-01")


@pytest.mark.parametrize(
    "name",
    [
        "silver_plant_master",
        "silver_plant_readings",
        "dq_quarantine",
        "quarantine_readings",
        "invoice_updates_upsert",
        "readings_backfill_merge",
        "monthly_generation_refresh",
        "bronze_schema_widening",
    ],
)
def test_reloading_archive_is_idempotent(spark, lake, awkward_archive, name):
    def load():
        result_df = QUERIES[name](spark, awkward_archive, root=lake.root)
        return (
            result_df.toArrow(),
            lake.table("dq_quarantine").exists() and lake.read("dq_quarantine").count(),
        )

    (first_result, first_reject_count), (second_result, second_reject_count) = (
        load(),
        load(),
    )
    assert_same_rows(second_result, first_result)
    assert second_reject_count == first_reject_count


def test_invoice_upsert_handles_out_of_order_changes(spark, tmp_path):
    ledger = StoredTable(spark, str(tmp_path))
    invoice = {"invoice_id": "I1", "total_invoice_usd": 5.0, "export_date": RUN_DATE}
    late_data.initialize_invoice_ledger(
        ledger, make_df(spark, f"{INVOICES.ddl}, export_date date", [invoice])
    )
    for change_id, status in ((9, "paid"), (4, "OUTSTANDING"), (9, "paid")):
        change = {"change_id": change_id, "invoice_id": "I1", "payment_status": status}
        late_data.apply_invoice_updates(
            ledger, make_df(spark, f"change_id bigint, {INVOICES.ddl}", [change])
        )
    assert to_sorted_tuples(
        ledger.read(), "last_change_id", "payment_status", "total_invoice_usd"
    ) == [(9, "Paid", None)]


def test_rejects_snapshot_older_than_stored_versions(spark, lake):
    def load(location, run_date):
        snapshot_df = make_df(
            spark, PLANTS.ddl, [{"plant_id": "P1", "location": location}]
        )
        silver.load_plant_master(lake, snapshot_df, RunContext(run_date))

    load("now", RUN_DATE)
    with pytest.raises(silver.RunOutOfOrderError):
        load("then", day("2024-03-01"))
    assert to_sorted_tuples(lake.read("plant_master"), "location", "is_current") == [
        ("now", True)
    ]


def test_unknown_columns_pass_through_to_silver(spark, lake):
    silver.load_readings(
        lake,
        make_df(spark, f"{READINGS.ddl}, site string", [{"site": "north"}]),
        RunContext(RUN_DATE),
    )
    assert to_sorted_tuples(lake.read("plant_readings"), "site", "is_available") == [
        ("north", 1)
    ]


def test_capacity_gate_raises_only_when_enforced(spark):
    ddl = "plant_id string, installed_capacity_mw double, available_capacity_mw double, is_current boolean"
    history_df = make_df(spark, ddl, [("P1", 1.0, 2.0, True)])
    assert not checks.check_plant_master(history_df, history_df).first().passed
    with pytest.raises(checks.QualityGateError):
        checks.check_plant_master(history_df, history_df, enforce=True)


def write_fleet_archive(archive_dir, plant_ids):
    """Write an archive with one reading per plant and a contract for the first plant only."""
    rows = [{"plant_id": plant_id, "export_date": RUN_DATE} for plant_id in plant_ids]
    contract = rows[0] | {"contract_id": "K1", "tariff_usd_per_mwh": 1.0}
    return write_archive(
        archive_dir,
        {PLANTS.name: rows, READINGS.name: rows, CONTRACTS.name: [contract]},
    )


@pytest.mark.parametrize(
    ("publish", "writes"),
    [(gold.gold_publish_gates, 2), (gold.gold_holdback_release, 3)],
)
def test_multi_table_publish_commits_nothing_if_last_write_fails(
    spark, lake, tmp_path, monkeypatch, publish, writes
):
    def get_published_loads():
        return {
            table.path: table.published_loads()
            for table in tables.find_tables(spark, f"{lake.root}/gold")
        }

    def fail_on_last_write(df, path, *args):
        if path.startswith(f"{lake.root}/gold") and next(write_counter) == writes:
            raise OSError("the store is full")
        return write_measured(df, path, *args)

    publish(spark, write_fleet_archive(tmp_path / "first", ["P1"]), root=lake.root)
    loads_before = get_published_loads()
    write_counter = count(1)
    monkeypatch.setattr(tables, "write_measured", fail_on_last_write)
    with pytest.raises(OSError, match="the store is full"):
        publish(spark, write_fleet_archive(tmp_path / "second", ["P2"]), root=lake.root)
    assert len(loads_before) == writes and get_published_loads() == loads_before


def test_failed_quality_gates_leave_published_tables_unchanged(spark, lake, tmp_path):
    valid_archive = write_fleet_archive(tmp_path / "sound", ["P1"])
    invalid_archive = write_fleet_archive(tmp_path / "unsound", ["P1", "no contract"])
    assert (
        to_sorted_tuples(
            gold.gold_publish_gates(spark, valid_archive, lake.root), "published"
        )
        == [(True,)] * 3
    )
    assert to_sorted_tuples(
        gold.gold_publish_gates(spark, invalid_archive, lake.root),
        "gate",
        "passed",
        "published",
    ) == [
        ("capacity_within_installed", True, False),
        ("facts_have_plant_key", True, False),
        ("plants_have_contract", False, False),
    ]
    with pytest.raises(checks.QualityGateError):
        gold.gold_dim_plants(spark, invalid_archive, lake.root, enforce_gates=True)
    for name in ("dim_plants", "fact_generation"):
        assert to_sorted_tuples(lake.read(name), "plant_id") == [("P1",)]


def test_corrected_export_quarantines_only_new_rejected_rows(spark, lake):
    def load(*mw_outputs):
        readings_df = make_df(
            spark, READINGS.ddl, [{"mw_output": mw_output} for mw_output in mw_outputs]
        )
        return silver.quarantine_new(
            lake,
            cleansing.find_invalid_readings(readings_df, RunContext(RUN_DATE).stamp),
        )["rows"]

    assert [
        load(-1.0),
        load(-1.0, -2.0),
        load(-1.0, -1.0, -2.0),
        load(-1.0, -1.0, -2.0),
        load(5.0),
    ] == [1, 1, 1, 0, 0]
    assert to_sorted_tuples(lake.read("dq_quarantine"), "mw_output") == [
        (-2.0,),
        (-1.0,),
        (-1.0,),
    ]


def test_rerun_with_new_run_id_does_not_duplicate_quarantined_rows(spark, lake):
    snapshot_dfs = make_df(spark, PLANTS.ddl, [{}, {}]), make_df(
        spark, CONTRACTS.ddl, [{}]
    )
    assert [
        silver.load_quarantine(lake, *snapshot_dfs, RunContext(RUN_DATE, id=run_id))[
            "rows"
        ]
        for run_id in "ab"
    ] == [3, 0]


@pytest.mark.parametrize(
    ("name", "column", "expected"),
    [
        ("monthly_generation_refresh", "readings", [4]),
        ("bronze_schema_widening", "mw_output", [0, 1, 2, 3]),
    ],
)
def test_growing_archive_is_loaded_incrementally(
    spark, lake, tmp_path, name, column, expected
):
    readings, logger_lines = [], []
    for index, export_date in enumerate(
        map(day, ["2023-12-01", "2023-12-02", "2024-06-01", "2024-06-02"])
    ):
        readings += [
            {
                "plant_id": "P1",
                "reading_timestamp": at("2023-11-30"),
                "export_date": export_date,
            }
        ]
        logger_lines += [
            (f"{export_date}.csv", 1, "mw_output", export_date),
            (f"{export_date}.csv", 2, str(index), export_date),
        ]
        archive_dir = write_archive(
            tmp_path / str(export_date),
            {READINGS.name: readings, LOGGER_LINES: logger_lines},
        )
        result_df = QUERIES[name](spark, archive_dir, root=lake.root)
    assert [value for (value,) in to_sorted_tuples(result_df, column)] == expected


def test_readings_check_after_append_does_not_read_existing_data_files(spark, lake):
    def load(*rows):
        return silver.load_readings(
            lake, make_df(spark, READINGS.ddl, rows), RunContext(RUN_DATE)
        )

    load({"reading_timestamp": at("2024-01-01"), "status": "offline"})
    for path in Path(lake.root).rglob("*.parquet"):
        path.write_bytes(b"deliberately corrupted")
    load({"reading_timestamp": at("2024-01-02"), "heat_rate_btu_kwh": 9000.0})
    metrics = load()
    assert [
        metrics[name]
        for name in ("rows", "total_readings", "null_heat_rates", "offline_pct")
    ] == [0, 2, 1, 50.0]
