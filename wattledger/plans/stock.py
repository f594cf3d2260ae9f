"""Table statistics and column profiles, computed by scanning stored tables rather than relying on load metrics."""

import logging
from collections.abc import Iterable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from wattledger.functions import exact
from wattledger.functions.columns import column, alias_columns
from wattledger.functions.dates import to_event_time
from wattledger.plans.lakehouse import LAYER_BY_TABLE, Lakehouse
from wattledger.session import run_concurrently
from wattledger.sources.tables import StoredTable
from wattledger.sources.writing import Metrics

log = logging.getLogger(__name__)

# Maps each table to (control total name, column to sum). Totals with the same name must match across tables.
CONTROL_TOTALS = {
    "plant_readings": ("energy_mwh", "energy_mwh"),
    "fact_generation": ("energy_mwh", "energy_mwh"),
    "fact_monthly_performance": ("energy_mwh", "total_energy_mwh"),
    "equipment_alarms": ("downtime_hrs", "downtime_hrs"),
    "fuel_deliveries": ("fuel_cost_usd", "total_cost_usd"),
}
_TYPE_CATEGORIES = {"int": "integer", "bigint": "integer", "timestamp_ntz": "timestamp"}


def collect_table_stats(
    lake: Lakehouse, table_names: Iterable[str] = tuple(LAYER_BY_TABLE)
) -> list[Metrics]:
    """Return each table's `layer`, `table_name` and `total_rows`, plus any `watermark` and control total.

    An unreadable table reports an `error` instead of statistics and does not affect the other tables.
    """
    return run_concurrently(
        lake.spark, [partial(_get_table_stats, lake, name) for name in table_names]
    )


def profile_columns(table: StoredTable, column_names: Iterable[str]) -> list[Metrics]:
    """Return each column's type category, row and non-null counts, and sum (numeric) or maximum (temporal)."""
    df, column_names = table.read(), list(column_names)
    column_types = {
        name: _TYPE_CATEGORIES.get(data_type, data_type)
        for name, data_type in df.dtypes
    }

    def build_profile(name: str) -> Column:
        agg_exprs = {"total_rows": count("*"), "filled_values": count(column(name))}
        if column_types[name] in ("integer", "double"):
            agg_exprs["number_total"] = exact.total(name)
        if column_types[name] in ("date", "timestamp"):
            agg_exprs["latest_time"] = to_event_time(F.max(column(name)))
        return struct(
            lit(name).alias("column_name"),
            lit(column_types[name]).alias("stored_kind"),
            *alias_columns(agg_exprs)
        )

    return (
        [
            profile.asDict()
            for profile in df.agg(*map(build_profile, column_names)).first()
        ]
        if column_names
        else []
    )


def _get_table_stats(lake: Lakehouse, name: str) -> Metrics:
    table = lake.table(name)
    metadata = {"layer": LAYER_BY_TABLE[name], "table_name": name}
    agg_exprs = {"total_rows": count("*")}
    if table.time_column:
        agg_exprs["watermark"] = to_event_time(F.max(table.time_column))
    if name in CONTROL_TOTALS:
        total_name, source_column = CONTROL_TOTALS[name]
        agg_exprs[total_name] = exact.total(source_column)
    try:
        return metadata | table.read().agg(*alias_columns(agg_exprs)).first().asDict()
    except (OSError, ValueError, PySparkException, Py4JJavaError) as error:
        log.error("%s cannot be read: %s", name, error)
        return metadata | {"error": str(error)}
