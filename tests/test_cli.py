"""Test the command-line interface."""

import json

import pytest

from tests.archives import to_sorted_tuples, write_csv, write_exports
from wattledger.cli import main
from wattledger.sources.feeds import PLANTS, READINGS
from wattledger.sources.tables import read_table


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and returns its stdout."""

    def run_command(*args):
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_command


def test_nightly_stock_sql_and_unused_commands_end_to_end(run, lake, tmp_path):
    exports_dir = write_exports(tmp_path / "exports", {PLANTS: [{"plant_id": "P1"}]})
    for run_id in ("first try", "correction"):
        report = run(
            "nightly",
            exports_dir,
            lake.root,
            "2024-04-01",
            "--run-id",
            run_id,
            "--only",
            PLANTS.name,
        )
        assert json.loads(report) == {PLANTS.name: {"rows": 1}}
    assert {
        "layer": "bronze",
        "table_name": PLANTS.name,
        "total_rows": 1,
    } in json.loads(run("stock", lake.root))
    assert "|P1" in run("sql", lake.root, f"SELECT plant_id FROM {PLANTS.name}")
    assert len(run("unused", lake.root).splitlines()) == 2


def test_query_accepts_parameters_as_options(spark, run, awkward_archive, tmp_path):
    run(
        "query",
        "receivables_ageing",
        awkward_archive,
        "--as-of",
        "2020-01-01",
        "--output",
        tmp_path / "ageing",
    )
    assert set(
        to_sorted_tuples(
            spark.read.parquet(str(tmp_path / "ageing")), "overdue_invoices"
        )
    ) == {(0,)}


def test_streaming_job_processes_available_files(spark, run, tmp_path):
    write_csv(tmp_path / "inbox" / "first.csv", READINGS.columns, [{"mw_output": 2}])
    run("stream", "clean-readings", tmp_path / "inbox", tmp_path / "clean")
    assert to_sorted_tuples(
        read_table(spark, str(tmp_path / "clean")), "energy_mwh"
    ) == [(6.0,)]


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "gold_fact_monthly_performance" in capsys.readouterr().out
