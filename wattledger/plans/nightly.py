"""The nightly pipeline, which loads six CSV exports into 17 lakehouse tables."""

from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattledger.plans import bronze, checks, gold, silver, star
from wattledger.plans.lakehouse import (
    LAYER_BY_TABLE,
    LAYERS,
    Lakehouse,
    RunContext,
    log_load_metrics,
)
from wattledger.rules import DEFAULT_THRESHOLDS, FleetThresholds
from wattledger.session import run_concurrently
from wattledger.sources.feeds import (
    ALARMS,
    CONTRACTS,
    DELIVERIES,
    FEEDS,
    INVOICES,
    PLANTS,
    READINGS,
    Feed,
)
from wattledger.sources.scratch import scratch_scope
from wattledger.sources.writing import Metrics

Stage = dict[str, Callable[[], Metrics]]
"""Independent load jobs, keyed by target table name."""

# The upstream tables of each silver and gold table.
_TABLE_DEPENDENCIES = {
    "dq_quarantine": (PLANTS.name, CONTRACTS.name),
    "plant_master": (PLANTS.name,),
    "contracts": (CONTRACTS.name,),
    "plant_readings": (READINGS.name,),
    "equipment_alarms": (ALARMS.name,),
    "invoices": (INVOICES.name,),
    "fuel_deliveries": (DELIVERIES.name,),
    "dim_plants": ("plant_master", "contracts"),
    "dim_contracts": ("plant_master", "contracts"),
    "fact_generation": ("plant_readings", "dim_plants"),
    "fact_monthly_performance": ("fact_generation", "fuel_deliveries", "invoices"),
}


class InputsNotLoadedError(RuntimeError):
    """Raised when a table is requested before the same run has loaded its upstream tables."""


@scratch_scope()
def run_nightly(
    spark: SparkSession,
    source_folder: str,
    root: str,
    run_date: date,
    *,
    rules: FleetThresholds = DEFAULT_THRESHOLDS,
    enforce_gates: bool = False,
    partition_facts: bool = False,
    database: str | None = None,
    run_id: str | None = None,
    only: Collection[str] = (),
    parallel: bool = True,
    on_loaded: Callable[[str, Metrics], None] = lambda name, metrics: None,
) -> dict[str, Metrics]:
    """Load the bronze, silver, dimension and fact tables in order. A failed stage stops all later stages.

    Each table is published atomically, together with the run id. To recover from any failure, rerun
    with the same arguments: completed tables are skipped, and the result matches that of an
    uninterrupted run.

    Args:
        source_folder: The folder containing `<feed name>.csv` for each of the six feeds.
        root: The lakehouse storage root, which may be empty.
        enforce_gates: If a gate fails, raise `QualityGateError` and leave all gold tables unchanged.
        partition_facts: Partition `fact_generation` by year and month.
        database: The catalog database whose views are repointed at the gold tables once all four are loaded.
        run_id: Defaults to the run date. Pass a new id to load corrected exports for the same date.
        only: The layers or tables to load, for schedulers that run them as separate tasks. Loading a table
            before its inputs raises `InputsNotLoadedError`, so it is not marked complete with stale data.
        parallel: Whether the loads within a stage run concurrently or sequentially.
        on_loaded: Callback invoked with each table's name and metrics as soon as it is loaded.

    Returns:
        The load and data quality metrics for each table.
    """
    lake = Lakehouse(spark, root)
    run = RunContext(
        run_date, rules, enforce_gates, partition_facts, run_id or run_date.isoformat()
    )
    selected_tables = _resolve_table_names(only)

    def load_table(name: str, job: Callable[[], Metrics]) -> tuple[str, Metrics]:
        if lake.table(name).has_batch(run.id):
            return name, log_load_metrics(name, {"already_loaded_by": run.id})
        missing_inputs = [
            source
            for source in _TABLE_DEPENDENCIES.get(name, ())
            if not lake.table(source).has_batch(run.id)
        ]
        if missing_inputs:
            raise InputsNotLoadedError(
                f"{name} needs {', '.join(missing_inputs)} of run {run.id}"
            )
        metrics = job()
        on_loaded(name, metrics)
        return name, metrics

    def run_stage(stage: Stage) -> dict[str, Metrics]:
        tasks = [
            partial(load_table, name, job)
            for name, job in stage.items()
            if name in selected_tables
        ]
        return dict(
            run_concurrently(spark, tasks) if parallel else (task() for task in tasks)
        )

    results = run_stage(
        {
            feed.name: partial(bronze.load_feed, lake, feed, source_folder, run)
            for feed in FEEDS
        }
    )
    results |= run_stage(_build_silver_stage(lake, run))
    if enforce_gates and any(
        LAYER_BY_TABLE[name] == "gold" for name in selected_tables
    ):
        _enforce_quality_gates(lake)
    for stage in _build_gold_stages(lake, run):
        results |= run_stage(stage)
    if database and all(lake.table(name).has_batch(run.id) for name in LAYERS["gold"]):
        lake.publish_gold_views(database)
    return results


def _resolve_table_names(names: Collection[str]) -> set[str]:
    unknown = set(names) - {*LAYER_BY_TABLE, *LAYER_BY_TABLE.values()}
    if unknown:
        raise ValueError(f"no layer or table is called {', '.join(sorted(unknown))}")
    return {
        table
        for table, layer in LAYER_BY_TABLE.items()
        if not names or table in names or layer in names
    }


def _build_silver_stage(lake: Lakehouse, run: RunContext) -> Stage:
    def read_incremental(feed: Feed, target: str) -> DataFrame:
        return lake.table(feed.name).read(after=lake.table(target).watermark())

    read_plants = partial(lake.read, PLANTS.name)
    read_contracts = partial(lake.read, CONTRACTS.name)
    return {
        "dq_quarantine": lambda: silver.load_quarantine(
            lake, read_plants(), read_contracts(), run
        ),
        "plant_master": lambda: silver.load_plant_master(lake, read_plants(), run),
        "contracts": lambda: silver.load_contracts(lake, read_contracts(), run),
        "plant_readings": lambda: silver.load_readings(
            lake, read_incremental(READINGS, "plant_readings"), run
        ),
        "equipment_alarms": lambda: silver.load_alarms(
            lake, read_incremental(ALARMS, "equipment_alarms"), run
        ),
        "invoices": lambda: silver.load_invoices(lake, lake.read(INVOICES.name), run),
        "fuel_deliveries": lambda: silver.load_deliveries(
            lake, read_incremental(DELIVERIES, "fuel_deliveries"), run
        ),
    }


def _build_gold_stages(lake: Lakehouse, run: RunContext) -> list[Stage]:
    stages = [
        {"dim_plants": gold.load_dim_plants, "dim_contracts": gold.load_dim_contracts},
        {"fact_generation": gold.load_fact_generation},
        {"fact_monthly_performance": gold.load_fact_monthly_performance},
    ]
    return [
        {name: partial(job, lake, lake, run) for name, job in stage.items()}
        for stage in stages
    ]


def _enforce_quality_gates(lake: Lakehouse) -> None:
    """Check the gates before overwriting any gold table, so a failure cannot leave stale facts with new dimensions."""
    history = lake.read("plant_master")
    checks.require_gates(
        history,
        star.dim_plants(history, lake.read("contracts")),
        lake.read("plant_readings"),
    )
