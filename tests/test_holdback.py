"""Tests for table writes in a run with holdback enabled. All rows are synthetic."""

from pathlib import Path
from threading import Barrier

import pytest

from tests.comparison import plan_of
from tests.test_reloads import write_fleet_archive
from wattledger.plans import checks
from wattledger.queries.gold import gold_holdback_release
from wattledger.sources import tables
from wattledger.sources.writing import write_measured


def test_tables_are_written_concurrently_and_fact_plan_has_one_join(
    spark, lake, tmp_path, monkeypatch
):
    write_barrier, plans = Barrier(3, timeout=60), {}

    def write_after_barrier(df, path, *options):
        plans[Path(path).parents[1].name] = plan_of(df)
        write_barrier.wait()
        return write_measured(df, path, *options)

    monkeypatch.setattr(tables, "write_measured", write_after_barrier)
    gold_holdback_release(
        spark,
        write_fleet_archive(tmp_path / "fleet", ["P1", "P2"]),
        lake.root,
        cutoffs=(),
    )
    assert plans["fact_generation"].count("Join type") == 1
    assert [row.plant_id for row in lake.read("fact_generation").collect()] == ["P1"]


def test_failed_quality_gate_leaves_no_tables_or_files(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        checks, "CONTRACT_GATE", checks.QualityGate("never_met", "true")
    )
    with pytest.raises(checks.QualityGateError, match="never_met"):
        gold_holdback_release(
            spark,
            write_fleet_archive(tmp_path / "fleet", ["P1", "P2"]),
            lake.root,
            cutoffs=(),
        )
    assert not [path for path in Path(lake.root).rglob("*") if path.is_file()]
