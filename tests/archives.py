"""Test data builders. All rows, including the deliberately corrupted text, are synthetic."""

import csv
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession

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

Rows = Sequence[Mapping[str, object]]

UPDATES = "erp_invoice_updates"
LOGGER_LINES = "scada_logger_lines"

_ARROW_TYPES = {
    "string": pyarrow.string(),
    "double": pyarrow.float64(),
    "int": pyarrow.int32(),
    "bigint": pyarrow.int64(),
    "boolean": pyarrow.bool_(),
    "date": pyarrow.date32(),
    "timestamp_ntz": pyarrow.timestamp("us"),
}
_DATASETS = {feed.name: feed.ddl for feed in FEEDS} | {
    UPDATES: f"change_id bigint, {INVOICES.ddl}",
    LOGGER_LINES: "file_name string, line_no bigint, line_text string",
}

day = date.fromisoformat
at = datetime.fromisoformat


def make_arrow_table(ddl: str, rows: Iterable[Mapping | tuple]) -> pyarrow.Table:
    """Build an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    schema = pyarrow.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(","))]
    )
    records = [
        dict(zip(schema.names, row)) if isinstance(row, tuple) else row for row in rows
    ]
    return pyarrow.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, ddl: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from rows in any format accepted by `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sort_nulls_first(tuple(row) for row in selected_df.collect())


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in ascending order, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_archive(directory: Path, datasets: Mapping[str, Rows]) -> str:
    """Write a feed archive as Parquet files. Omitted datasets are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, ddl in _DATASETS.items():
        table = make_arrow_table(f"{ddl}, export_date date", datasets.get(name, []))
        pyarrow.parquet.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def write_csv(path: Path, columns: Sequence[str], rows: Rows) -> None:
    """Write one CSV file with a header."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, columns, extrasaction="ignore", lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows(rows)


def write_exports(directory: Path, feeds: Mapping[Feed, Rows]) -> str:
    """Write the six CSV exports of one nightly batch. Omitted feeds get a header-only file."""
    for feed in FEEDS:
        write_csv(directory / f"{feed.name}.csv", feed.columns, feeds.get(feed, []))
    return str(directory)


def generate_edge_case_feeds(seed: int) -> dict[str, list[dict]]:
    """Generate feeds from small value pools so that ties, duplicate keys and boundary values are common."""
    rng = random.Random(seed)

    def generate_rows(
        count: int, export_dates: Sequence[date], null_rate: float, **pools: Sequence
    ) -> list[dict]:
        rows = [
            {
                name: None if rng.random() < null_rate else rng.choice(pool)
                for name, pool in pools.items()
            }
            for _ in range(count)
        ]
        rows_with_duplicates = [
            *rows,
            *rng.choices(rows, k=count // 8),
            dict.fromkeys(pools),
        ]
        return [
            row | {"export_date": rng.choice(export_dates)}
            for row in rows_with_duplicates
        ]

    snapshot_dates = [
        day("2023-10-01"),
        day("2024-01-15"),
        day("2024-03-01"),
        day("2024-03-10"),
        day("2024-07-01"),
    ]
    batch_dates = [
        day("2023-11-01"),
        day("2024-01-15"),
        day("2024-01-16"),
        day("2024-04-01"),
        day("2024-07-02"),
    ]
    plant_ids = ["P1", "P1", "P1", "P2", "P3", "p3", "P-4", "Pé", ""]
    referenced_plant_ids = [*plant_ids, "P4", " p1", "P9", "--"]
    client_ids = ["C1", "C2", "C3", "P1", ""]
    contract_ids = [f"K{i}" for i in range(14)] + [""]
    # Cover a year boundary, a leap day and a daylight saving time transition.
    anchors = [at("2024-01-01"), at("2024-03-01"), at("2024-03-03"), at("2024-03-10")]
    offsets = [timedelta(0)] * 3 + [
        timedelta(microseconds=1),
        timedelta(minutes=10),
        timedelta(minutes=150),
    ]
    times = [
        anchor + timedelta(hours=3 * slot) + dt
        for anchor in anchors
        for slot in range(-9, 9)
        for dt in offsets
    ]
    burst_times = [
        anchor + timedelta(minutes=5 * step)
        for anchor in anchors[:2]
        for step in range(-12, 12)
    ]
    dates = [
        *snapshot_dates,
        day("2020-02-29"),
        day("2023-12-31"),
        day("2024-01-01"),
        day("2024-03-02"),
        day("2030-01-01"),
    ]
    amounts = [0.0, 0.005, 1.005, 100.5, 100.51, -20.125, 1234.5678]
    invoice_pools = dict(
        invoice_id=[f"I{i}" for i in range(40)],
        contract_id=contract_ids,
        client_id=client_ids,
        plant_id=referenced_plant_ids,
        billing_period=[
            "2023-09",
            "2023-12",
            "2024-01",
            "2024-03",
            "2024-07",
            "2024-13",
            "2024-3",
            "2024-03\n",
            "",
        ],
        energy_delivered_mwh=[0.0, 1.0, -1.0, 33.3333],
        capacity_charge_usd=amounts,
        energy_charge_usd=amounts,
        total_invoice_usd=amounts,
        invoice_date=[
            day("2024-07-01") - timedelta(age)
            for age in (-1, 0, 30, 31, 60, 61, 90, 91)
        ],
        payment_status=[
            "PAID",
            "paid",
            "Outstanding",
            "OUTSTANDING",
            " PAID",
            "disputed",
            "",
        ],
        payment_date=dates,
    )
    updates = [
        row | {"change_id": i}
        for i, row in enumerate(
            generate_rows(50, batch_dates[-3:], 0.1, **invoice_pools)
        )
    ]
    return {
        READINGS.name: generate_rows(
            900,
            batch_dates,
            0.05,
            reading_id=[f"R{i}" for i in range(400)] + [""],
            plant_id=referenced_plant_ids,
            reading_timestamp=times,
            mw_output=[-0.5, 0.0, 0.335, 10.0, 39.55, 39.5501, 42.0, 55.125],
            fuel_consumed_mscf=amounts,
            heat_rate_btu_kwh=[
                0.0,
                6999.9999,
                7000.0,
                15000.0,
                15000.0001,
                9450.0,
                9100.5,
            ]
            + [9000.0] * 20,
            load_factor_pct=[
                -1.0,
                0.0,
                0.0001,
                69.9999,
                70.0,
                89.9999,
                90.0,
                100.0,
                100.5,
            ],
            frequency_hz=[47.9999, 48.0, 50.0, 52.0, 52.0001],
            voltage_kv=[11.0, 10.4995, 0.0, 33.0],
            status=[
                "OFFLINE",
                "offline",
                "Offline",
                "OFFLINE ",
                "FULL_LOAD",
                'said "low",\nthen',
                "",
            ],
        ),
        ALARMS.name: generate_rows(
            600,
            batch_dates,
            0.05,
            alarm_id=[f"A{i}" for i in range(300)],
            plant_id=["P1", "P1", "P1", "P2", "p3", "P9", ""],
            equipment_id=["T1", "T2", "t2", "", "G1"],
            alarm_timestamp=times + burst_times * 8,
            alarm_code=["X1", "X2", "X3", "X4", "x1", ""],
            alarm_short_name=["TRIP"],
            alarm_description=[
                'a "quoted", broken\r\nline',
                " padded ",
                "back\\slash",
                "#",
            ],
            severity=["CRITICAL", "critical", "Warning", "INFO", " CRITICAL", ""],
            duration_minutes=[-5, 0, 1, 100, 2_000_000_000],
            resolved_timestamp=times + burst_times,
            operator_id=["O1"],
        ),
        PLANTS.name: generate_rows(
            45,
            snapshot_dates,
            0.04,
            plant_id=plant_ids,
            plant_name=["  élan o'neil-mc  coy\tx ", "ÉLAN O'NEIL-MC  COY\tX"],
            location=["Bay"] * 6 + [""],
            region=["", "  ", "Ghana", " West "],
            installed_capacity_mw=[39.55] * 6 + [0.0, 1e7, 80.0],
            available_capacity_mw=[39.55, 42.0],
            fuel_type=["Gas"],
            client_id=["C1"] * 4 + ["C2"],
            client_name=["Ore, Ltd"],
            commissioning_date=dates[:2],
            last_upgrade_date=dates[:1],
        ),
        CONTRACTS.name: generate_rows(
            170,
            snapshot_dates,
            0.05,
            contract_id=contract_ids,
            client_id=client_ids,
            client_name=[" ore, ltd", 'ØRE "MILLS"'],
            plant_id=referenced_plant_ids,
            contract_type=[" ppa", "Tolling "],
            contracted_capacity_mw=[30.04] * 5 + [0.0, 42.0, 12345678.5],
            tariff_usd_per_mwh=[100.5] * 5 + [-0.01, 0.0, 1.005],
            contract_start_date=dates,
            contract_end_date=[day("9999-12-31")] * 5
            + [day("2024-03-01"), day("2024-07-01"), day("2024-06-30")],
            billing_cycle=["monthly ", "MONTHLY"],
            currency=["USD"],
        ),
        INVOICES.name: generate_rows(160, batch_dates, 0.08, **invoice_pools),
        UPDATES: updates + updates[:5],
        DELIVERIES.name: generate_rows(
            120,
            batch_dates,
            0.08,
            delivery_id=[f"F{i}" for i in range(80)],
            plant_id=referenced_plant_ids,
            delivery_date=dates,
            fuel_type=["Gas"],
            volume_mscf=amounts,
            unit_cost_usd_mscf=[4.0, 1.0, 0.0, 100.0],
            total_cost_usd=amounts,
            supplier=["WELLS, LTD", " Wells, Ltd", "Basin Gas", ""],
            pipeline_segment=["Spur"],
        ),
        LOGGER_LINES: _generate_edge_case_logger_lines(rng, batch_dates),
    }


def _generate_edge_case_logger_lines(
    rng: random.Random, export_dates: Sequence[date]
) -> list[dict]:
    numbers = [
        "12",
        "-3.5",
        "+4",
        "9400.0",
        '"7"',
        "",
        "1e3",
        ".5",
        "5.",
        " 5",
        '"12,5"',
        "NaN",
        "1234567890123456789",
    ]
    texts = ["ok", "", '""', '"a ""b"", c"', '"open', 'mid"dle', '"tail"ed', " é "]
    pools = {
        "reading_id": ["R1", "R2", "L1", "L2", "L3", "L4", '"L5"', ""],
        "plant_id": ["P1", "P2", ""],
        "reading_timestamp": ["2024-03-10 02:30:00", "2024-02-29T23:59:59"] * 3
        + [
            "2023-02-29 00:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01",
            "2024-01-01 00:00:00.5",
            "",
        ],
        "frequency_hz": ["50", "49"],
        "voltage_kv": ["11", "11.5"],
        "status": texts,
        "operator_note": texts,
    }
    headers = {
        "plain.csv": READINGS.columns,
        "a b+c%20é=.csv": [
            *reversed(READINGS.columns),
            "ambient_temp_c",
            "operator_note",
        ],
        "_twice.csv": [
            "mw_output",
            *READINGS.columns[:5],
            "Status",
            "a.b",
            "",
            "run_no",
            "a.b",
        ],
        "007": ["status"],
        "empty first line.csv": [""],
        "only header.csv": ["reading_id", "x"],
    }
    rows = []
    for file_name, header in headers.items():
        data_lines = [
            ",".join(rng.choice(pools.get(name, numbers)) for name in header)
            for _ in range(40)
        ]
        bad_lines = [
            "",
            ",".join(header),
            data_lines[0],
            data_lines[1] + ",",
            data_lines[2].rpartition(",")[0],
        ]
        lines = [
            ",".join(header),
            *([] if file_name.startswith("only") else data_lines + bad_lines),
        ]
        rows += [
            {
                "file_name": file_name,
                "line_no": 3 + 7000 * i,
                "line_text": line,
                "export_date": rng.choice(export_dates),
            }
            for i, line in enumerate(lines)
        ]
    rng.shuffle(rows)
    return rows
