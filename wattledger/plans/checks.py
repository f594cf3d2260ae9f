"""Data quality checks on the lakehouse tables, and the three quality gates that can block publishing."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, lit, when

from wattledger.functions import exact, measures
from wattledger.functions.columns import alias_columns
from wattledger.operators.history import IS_CURRENT, audit_history
from wattledger.operators.quarantine import union_by_name
from wattledger.plans.cleansing import CONTRACT_VERSIONING, PLANT_VERSIONING
from wattledger.plans.lakehouse import READING_COUNT_CONDITIONS
from wattledger.sources.writing import Metrics

log = logging.getLogger(__name__)

TYPICAL_OFFLINE_PCT = (1, 5)


class QualityGateError(RuntimeError):
    """Raised when an enforced quality gate finds violations. Nothing was published."""


@dataclass(frozen=True)
class QualityGate:
    """A row-level data quality rule. `violation` is a SQL predicate; rows where it is null pass."""

    name: str
    violation: str

    def violations(self) -> Column:
        """Return an aggregate expression that counts the rows violating the rule."""
        return count_if(expr(self.violation))

    def decide(self, violation_count: int, enforce: bool) -> None:
        """Handle any violations: raise if `enforce` is set, otherwise log a warning."""
        if violation_count:
            message = f"gate {self.name} failed on {violation_count} rows"
            if enforce:
                raise QualityGateError(message)
            log.warning(message)


CAPACITY_GATE = QualityGate(
    "capacity_within_installed", "available_capacity_mw > installed_capacity_mw"
)
CONTRACT_GATE = QualityGate("plants_have_contract", "contract_id IS NULL")
PLANT_KEY_GATE = QualityGate("facts_have_plant_key", "plant_key IS NULL")


def evaluate_gates(
    plant_history: DataFrame, plants: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return one row per gate with the number of rows checked, the violation count and whether it passed.

    The fact table need not exist yet: each reading maps to one fact row, so its gate is evaluated per plant id.
    """
    reading_counts = readings.groupBy("plant_id").agg(count("*").alias("rows"))
    gate_inputs = {
        CAPACITY_GATE: plant_history.withColumn("rows", lit(1)),
        CONTRACT_GATE: plants.withColumn("rows", lit(1)),
        PLANT_KEY_GATE: reading_counts.join(plants, "plant_id", "left"),
    }
    results = union_by_name(
        df.agg(
            lit(gate.name).alias("gate"),
            exact.zero_if_null(F.sum("rows")).alias("rows_checked"),
            exact.zero_if_null(F.sum(when(expr(gate.violation), col("rows")))).alias(
                "violations"
            ),
        )
        for gate, df in gate_inputs.items()
    )
    return results.withColumn("passed", col("violations") == 0)


def require_gates(
    plant_history: DataFrame, plants: DataFrame, readings: DataFrame
) -> None:
    """Raise `QualityGateError` unless all three gates pass."""
    failed_gates = (
        evaluate_gates(plant_history, plants, readings).filter("NOT passed").collect()
    )
    if failed_gates:
        raise QualityGateError(
            "; ".join(
                f"gate {row.gate} failed on {row.violations} rows"
                for row in failed_gates
            )
        )


def check_plant_master(
    history: DataFrame, raw_plants: DataFrame, enforce: bool = False
) -> DataFrame:
    """Return one row with version counts and capacity anomaly counts before and after cleaning.

    Raises:
        QualityGateError: If `enforce` is set and the history contains an anomaly.
    """
    capacity_cols = ["available_capacity_mw", "installed_capacity_mw"]
    combined = union_by_name(
        [
            history.select(*capacity_cols, IS_CURRENT),
            raw_plants.dropna(subset="plant_id")[capacity_cols],
        ]
    )
    is_history_row = isnotnull(IS_CURRENT)
    is_anomaly = expr(CAPACITY_GATE.violation)
    counts = {
        "total_records": count_if(is_history_row),
        "current_records": count_if(IS_CURRENT),
        "capacity_anomalies": count_if(is_anomaly & is_history_row),
        "source_anomalies": count_if(is_anomaly & ~is_history_row),
    }
    result = combined.agg(*alias_columns(counts)).withColumn(
        "passed", col("capacity_anomalies") == 0
    )
    if enforce:
        CAPACITY_GATE.decide(result.first().capacity_anomalies, enforce)
    return result


def check_contract_versions(history: DataFrame, as_of: date) -> DataFrame:
    """Return one row counting contract versions by status, and current versions past their end date."""
    status = measures.contract_status(IS_CURRENT, "contract_end_date", as_of)
    counts = {
        "total_versions": count("*"),
        "active_versions": count_if(status == measures.ACTIVE),
        "historical_versions": count_if(status != measures.ACTIVE),
        "expired_versions": count_if(status == measures.EXPIRED),
        "superseded_versions": count_if(status == measures.SUPERSEDED),
        "active_past_end": count_if(
            col(IS_CURRENT) & (col("contract_end_date") < as_of)
        ),
    }
    return history.agg(*alias_columns(counts))


def check_history_integrity(
    plant_history: DataFrame, contract_history: DataFrame
) -> DataFrame:
    """Audit both SCD2 tables for one current version per key, unique surrogate keys, overlaps and gaps.

    Gaps are allowed in the contract history.
    """
    audits = {
        "plant_master": audit_history(plant_history, PLANT_VERSIONING.key),
        "contracts": audit_history(
            contract_history, CONTRACT_VERSIONING.key, allow_gaps=True
        ),
    }
    return union_by_name(
        audit.select(lit(name).alias("table_name"), "*")
        for name, audit in audits.items()
    )


def check_readings(readings: DataFrame) -> DataFrame:
    """Return one row with total, null heat rate and offline counts, and whether the offline percentage is typical."""
    counts = readings.agg(
        *alias_columns(
            {
                name: count_if(expr(condition))
                for name, condition in READING_COUNT_CONDITIONS.items()
            }
        )
    )
    offline_pct = exact.percent("offline_readings", "total_readings")
    return counts.withColumns(
        {
            "offline_pct": offline_pct,
            "offline_is_typical": offline_pct.between(*TYPICAL_OFFLINE_PCT),
        }
    )


def check_reading_counts(counts: dict[str, int]) -> Metrics:
    """Compute the same metrics as `check_readings` from the stored table's running counts."""
    if not counts["total_readings"]:
        return counts | {"offline_pct": None, "offline_is_typical": None}
    offline_pct, (min_pct, max_pct) = (
        100 * counts["offline_readings"] / counts["total_readings"],
        TYPICAL_OFFLINE_PCT,
    )
    return counts | {
        "offline_pct": offline_pct,
        "offline_is_typical": min_pct <= offline_pct <= max_pct,
    }


def resolved_before_raised() -> Column:
    """Return an aggregate counting alarms resolved before they were raised, a sign of a faulty controller clock."""
    return count_if(col("resolved_timestamp") < col("alarm_timestamp"))


def check_alarm_order(alarms: DataFrame) -> DataFrame:
    """Count each plant's alarms and how many of them were resolved before they were raised."""
    out_of_order_count = resolved_before_raised()
    counts = {
        "alarms": count("*"),
        "resolved_before_raised": out_of_order_count,
        "has_warning": out_of_order_count > 0,
    }
    return alarms.groupBy("plant_id").agg(*alias_columns(counts))


def generation_control_totals() -> dict[str, Column]:
    """Return the aggregates that must reconcile between the cleaned readings and the generation fact table."""
    return {
        "total_readings": count("*"),
        "total_energy_mwh": exact.total("energy_mwh"),
        "first_reading_date": F.min("reading_date"),
        "last_reading_date": F.max("reading_date"),
    }
