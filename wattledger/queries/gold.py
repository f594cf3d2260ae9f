"""Queries that publish a gold table and return the stored result."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattledger.operators.quarantine import union_by_name
from wattledger.plans import gold, holdback
from wattledger.plans.lakehouse import RunContext, drop_audit_columns
from wattledger.plans.rebuild import RebuiltTables
from wattledger.queries.inputs import AS_OF, CATCH_UP_DATES, open_tables, open_lakehouse
from wattledger.session import create_metrics_df
from wattledger.sources.archive import Archive


def gold_dim_plants(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    enforce_gates: bool = False,
) -> DataFrame:
    """Publish the plant dimension: each plant's current specification and contract.

    If a plant has several current contracts, the one with the latest start date is used, so fact joins
    never fan out. A plant without a contract is kept and fails the quality gate.
    """
    lake = open_lakehouse(spark, root)
    gold.load_dim_plants(
        lake, open_tables(spark, folder), RunContext(AS_OF, enforce_gates=enforce_gates)
    )
    return drop_audit_columns(lake.read("dim_plants"))


def gold_dim_contracts(
    spark: SparkSession, folder: str, root: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Publish the contract dimension for auditing: every version with its plant, status and months remaining.

    A current version stays active after its end date, with negative months remaining. Historical
    versions show the plant's current attributes.
    """
    lake = open_lakehouse(spark, root)
    gold.load_dim_contracts(lake, open_tables(spark, folder), RunContext(as_of))
    return drop_audit_columns(lake.read("dim_contracts"))


def gold_fact_generation(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    enforce_gates: bool = False,
) -> DataFrame:
    """Publish the generation fact table: every reading with its plant key, energy at capacity and estimated revenue.

    All measures use the plant's current capacity and tariff. Readings with no matching plant are kept
    with nulls and fail the quality gate.
    """
    lake = open_lakehouse(spark, root)
    gold.load_fact_generation(
        lake, open_tables(spark, folder), RunContext(AS_OF, enforce_gates=enforce_gates)
    )
    return drop_audit_columns(lake.read("fact_generation"))


def gold_fact_monthly_performance(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish the monthly fact table: each plant's availability, capacity factor, delivery, fuel cost and billing.

    Returns one row per plant and month with readings. Multiple invoices for a month are summed, and the
    highest-priority payment status is reported: outstanding, then unknown, then paid.
    """
    lake = open_lakehouse(spark, root)
    gold.load_fact_monthly_performance(
        lake, open_tables(spark, folder), RunContext(AS_OF)
    )
    return drop_audit_columns(lake.read("fact_monthly_performance"))


def gold_publish_gates(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Return the three quality gate results, publishing `dim_plants` and `fact_generation` only if all pass.

    All gates are evaluated before any table is overwritten, so after a failure the dashboards keep showing
    the last valid tables.
    """
    gate_results = gold.publish_if_gates_pass(
        open_lakehouse(spark, root), open_tables(spark, folder), RunContext(AS_OF)
    )
    schema = "gate string, rows_checked bigint, violations bigint, passed boolean, published boolean"
    return create_metrics_df(spark, gate_results, schema)


def gold_holdback_release(
    spark: SparkSession,
    archive_folder: str,
    root: str | None = None,
    cutoffs: Sequence[date] = CATCH_UP_DATES,
) -> DataFrame:
    """Summarise each plant's published, held and released readings after a run at each cutoff and a final run.

    Only plants with a contract are published, so the quality gates pass. All other readings are held in a
    separate table until their plant and contract arrive in a later run.
    """
    lake = open_lakehouse(spark, root)
    held_df = None
    summary_dfs = []
    for run_no, cutoff in enumerate([*cutoffs, None], start=1):
        run = RunContext(cutoff or AS_OF)
        holdback.publish_with_holdback(
            lake, RebuiltTables(Archive(spark, archive_folder, cutoff), run.date), run
        )
        previous_held_df = held_df
        held_df = holdback.held_readings_table(lake).read()
        summary_df = holdback.summarize_holdback(
            lake.read("fact_generation"), held_df, previous_held_df
        )
        summary_dfs.append(summary_df.select(lit(run_no).alias("run_no"), "*"))
    return union_by_name(summary_dfs)
