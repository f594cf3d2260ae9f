"""Definitions of the six feeds: schema, source system and load strategy."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


@dataclass(frozen=True, eq=False)
class Feed:
    """A dataset exported by a source system.

    Attributes:
        name: The name of the export files and of the bronze table.
        source_system: The lineage tag for the feed's rows.
        types: Column names mapped to SQL types, with the ID column first.
        time_column: The event-time column of an incremental feed, or None for a full snapshot.
    """

    name: str
    source_system: str
    types: dict[str, str]
    time_column: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names in export order."""
        return list(self.types)

    @property
    def id_column(self) -> str:
        """The business key column. The source systems do not enforce it as a constraint."""
        return self.columns[0]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast columns to their declared types, such as strings to dates. Invalid values become null."""
        actual_types = dict(df.dtypes)
        casts = {
            name: col(name).try_cast(data_type)
            for name, data_type in self.types.items()
            if actual_types.get(name) != data_type
        }
        return df.withColumns(casts) if casts else df


# Lineage tags and export schemas of the source systems.
SCADA, ERP = "SCADA", "SAP_ERP"

READINGS = Feed(
    "scada_plant_hourly",
    SCADA,
    {
        "reading_id": "string",
        "plant_id": "string",
        "reading_timestamp": "timestamp_ntz",
        "mw_output": "double",
        "fuel_consumed_mscf": "double",
        "heat_rate_btu_kwh": "double",
        "load_factor_pct": "double",
        "frequency_hz": "double",
        "voltage_kv": "double",
        "status": "string",
    },
    time_column="reading_timestamp",
)

ALARMS = Feed(
    "scada_equipment_alarms",
    SCADA,
    {
        "alarm_id": "string",
        "plant_id": "string",
        "equipment_id": "string",
        "alarm_timestamp": "timestamp_ntz",
        "alarm_code": "string",
        "alarm_short_name": "string",
        "alarm_description": "string",
        "severity": "string",
        "duration_minutes": "int",
        "resolved_timestamp": "timestamp_ntz",
        "operator_id": "string",
    },
    time_column="alarm_timestamp",
)

PLANTS = Feed(
    "erp_plant_master",
    ERP,
    {
        "plant_id": "string",
        "plant_name": "string",
        "location": "string",
        "region": "string",
        "installed_capacity_mw": "double",
        "available_capacity_mw": "double",
        "fuel_type": "string",
        "client_id": "string",
        "client_name": "string",
        "commissioning_date": "date",
        "last_upgrade_date": "date",
    },
)

CONTRACTS = Feed(
    "erp_contracts",
    ERP,
    {
        "contract_id": "string",
        "client_id": "string",
        "client_name": "string",
        "plant_id": "string",
        "contract_type": "string",
        "contracted_capacity_mw": "double",
        "tariff_usd_per_mwh": "double",
        "contract_start_date": "date",
        "contract_end_date": "date",
        "billing_cycle": "string",
        "currency": "string",
    },
)

INVOICES = Feed(
    "erp_invoices",
    ERP,
    {
        "invoice_id": "string",
        "contract_id": "string",
        "client_id": "string",
        "plant_id": "string",
        "billing_period": "string",
        "energy_delivered_mwh": "double",
        "capacity_charge_usd": "double",
        "energy_charge_usd": "double",
        "total_invoice_usd": "double",
        "invoice_date": "date",
        "payment_status": "string",
        "payment_date": "date",
    },
    time_column="invoice_date",
)

DELIVERIES = Feed(
    "erp_fuel_deliveries",
    ERP,
    {
        "delivery_id": "string",
        "plant_id": "string",
        "delivery_date": "date",
        "fuel_type": "string",
        "volume_mscf": "double",
        "unit_cost_usd_mscf": "double",
        "total_cost_usd": "double",
        "supplier": "string",
        "pipeline_segment": "string",
    },
    time_column="delivery_date",
)

FEEDS = (READINGS, ALARMS, PLANTS, CONTRACTS, INVOICES, DELIVERIES)
