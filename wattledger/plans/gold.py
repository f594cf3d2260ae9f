"""Gold-layer loads that rebuild the star schema and publish each table subject to its quality gate.

Inputs are read from `source`, which is the lakehouse itself unless it is being rebuilt from another source.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager, ExitStack
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from wattledger.functions.measures import ACTIVE
from wattledger.plans import checks, star
from wattledger.plans.lakehouse import (
    GOLD_STAMP,
    Lakehouse,
    RunContext,
    log_load_metrics,
    replace_audit_columns,
)
from wattledger.session import run_concurrently
from wattledger.sources.scratch import Saved, scratch_scope
from wattledger.sources.writing import Metrics

_FACT_PARTITION_COLUMNS = ("reading_year", "reading_month")

StagedOverwrite = AbstractContextManager[Metrics]
"""The context manager returned by `StoredTable.replacing`: it writes the data on entry and publishes it on exit."""


class TableProvider(Protocol):
    """Interface for reading lakehouse tables by name."""

    def read(self, name: str) -> DataFrame:
        """Return the named table as a DataFrame."""


def load_dim_plants(lake: Lakehouse, source: TableProvider, run: RunContext) -> Metrics:
    """Rebuild the plant dimension. Its quality gate counts plants without a contract."""
    plants = star.dim_plants(source.read("plant_master"), source.read("contracts"))
    return _publish(lake, "dim_plants", plants, run, checks.CONTRACT_GATE)


def load_dim_contracts(
    lake: Lakehouse, source: TableProvider, run: RunContext
) -> Metrics:
    """Rebuild the contract dimension as of the run date."""
    contract_versions = star.dim_contracts(
        source.read("contracts"), source.read("plant_master"), run.date
    )
    is_active = col("contract_status") == ACTIVE
    counts = {"active": count_if(is_active), "other": count_if(~is_active)}
    return _publish(lake, "dim_contracts", contract_versions, run, **counts)


def load_fact_generation(
    lake: Lakehouse, source: TableProvider, run: RunContext
) -> Metrics:
    """Rebuild the generation fact table. Its quality gate counts readings with no matching plant."""
    facts = star.fact_generation(
        source.read("plant_readings"), source.read("dim_plants"), run.rules
    )
    return _publish(
        lake,
        "fact_generation",
        facts,
        run,
        checks.PLANT_KEY_GATE,
        **checks.generation_control_totals()
    )


def load_fact_monthly_performance(
    lake: Lakehouse, source: TableProvider, run: RunContext
) -> Metrics:
    """Rebuild the monthly performance fact table."""
    inputs = map(source.read, ("fact_generation", "fuel_deliveries", "invoices"))
    return _publish(
        lake, "fact_monthly_performance", star.fact_monthly_performance(*inputs), run
    )


@scratch_scope()
def publish_if_gates_pass(
    lake: Lakehouse, source: TableProvider, run: RunContext
) -> list[Metrics]:
    """Overwrite both `dim_plants` and `fact_generation` if all gates pass, and neither otherwise.

    Both are staged before either is published, so a failed job does not leave new facts with a stale dimension.

    Returns:
        Each gate's result, with a `published` flag indicating whether the tables were overwritten.
    """
    plants = Saved(
        star.dim_plants(source.read("plant_master"), source.read("contracts"))
    ).rows
    results_df = checks.evaluate_gates(
        source.read("plant_master"), plants, source.read("plant_readings")
    )
    gate_results = [row.asDict() for row in results_df.collect()]
    all_passed = all(result["passed"] for result in gate_results)
    if all_passed:
        facts = star.fact_generation(source.read("plant_readings"), plants, run.rules)
        overwrites = {
            "fact_generation": _stage_overwrite(
                lake,
                "fact_generation",
                facts,
                run,
                **checks.generation_control_totals()
            ),
            "dim_plants": _stage_overwrite(lake, "dim_plants", plants, run),
        }
        write_and_publish_tables(lake.spark, overwrites)
    return [result | {"published": all_passed} for result in gate_results]


def write_and_publish_tables(
    spark: SparkSession,
    overwrites: dict[str, StagedOverwrite],
    validate: Callable[[], None] = lambda: None,
) -> dict[str, Metrics]:
    """Write the tables concurrently, then publish them. If any write fails, no table is changed.

    `validate` runs concurrently with the writes and may raise to prevent publishing.
    """
    with ExitStack() as publish_stack:
        table_stacks = [publish_stack.enter_context(ExitStack()) for _ in overwrites]
        write_tasks = [
            partial(stack.enter_context, overwrite)
            for stack, overwrite in zip(table_stacks, overwrites.values())
        ]
        _, *table_metrics = run_concurrently(spark, [validate, *write_tasks])
    return {
        name: log_load_metrics(name, metrics)
        for name, metrics in zip(overwrites, table_metrics)
    }


def _publish(
    lake: Lakehouse,
    name: str,
    rows: DataFrame,
    run: RunContext,
    *gates: checks.QualityGate,
    **metric_exprs: Column
) -> Metrics:
    metric_exprs |= {gate.name: gate.violations() for gate in gates}
    with _stage_overwrite(lake, name, rows, run, **metric_exprs) as metrics:
        for gate in gates:
            gate.decide(metrics[gate.name], run.enforce_gates)
    return log_load_metrics(name, metrics)


def _stage_overwrite(
    lake: Lakehouse, name: str, rows: DataFrame, run: RunContext, **metric_exprs: Column
) -> StagedOverwrite:
    table = lake.table(
        name,
        (
            _FACT_PARTITION_COLUMNS
            if run.partition_facts and name == "fact_generation"
            else ()
        ),
    )
    return table.replacing(
        replace_audit_columns(rows, GOLD_STAMP, run), run.id, **metric_exprs
    )
