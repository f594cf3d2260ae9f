"""Test bronze ingestion of CSV exports and logger uploads. All rows and malformed lines are synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id, unix_seconds

from tests.archives import at, day, make_df, to_sorted_tuples, write_csv
from wattledger.plans import bronze
from wattledger.plans.lakehouse import RunContext
from wattledger.plans.stock import collect_table_stats
from wattledger.sources.exports import MalformedExportError
from wattledger.sources.feeds import ALARMS, INVOICES, PLANTS, READINGS
from wattledger.sources.logger_files import Uploads, read_lines
from wattledger.sources.tables import SchemaMismatchError, StoredTable

FIRST = day("2024-04-01")
SECOND = day("2024-04-02")


@pytest.fixture
def load(lake, tmp_path):
    """Return a function that writes rows to a feed's CSV export and loads it into the bronze layer."""

    def export_and_load(feed, rows, run_date=FIRST, columns=None):
        write_csv(
            tmp_path / "exports" / f"{feed.name}.csv", columns or feed.columns, rows
        )
        return bronze.load_feed(
            lake, feed, str(tmp_path / "exports"), RunContext(run_date)
        )

    return export_and_load


def make_reading(reading_id, timestamp, **extra_fields):
    return {"reading_id": reading_id, "reading_timestamp": timestamp, **extra_fields}


def test_appends_only_rows_above_watermark(lake, load):
    initial_rows = [
        make_reading("first", "2024-03-01 06:00:00"),
        make_reading("untimed", None),
    ]
    incoming_rows = [
        make_reading(reading_id, f"2024-03-01 0{hour}:00:00")
        for reading_id, hour in (("late", 3), ("tied", 6), ("new", 9))
    ]
    counts = [
        load(READINGS, initial_rows)["rows"],
        *(
            load(READINGS, initial_rows + incoming_rows, SECOND)["rows"]
            for _ in range(2)
        ),
    ]
    assert counts == [2, 1, 0]
    readings_df = lake.read(READINGS.name).withColumn(
        "stamp", unix_seconds("_ingestion_timestamp")
    )
    first_run_ts, second_run_ts = (
        at(f"{run_date} 02:00+00:00").timestamp() for run_date in (FIRST, SECOND)
    )
    assert to_sorted_tuples(readings_df, "reading_id", "_source_system", "stamp") == [
        ("first", "SCADA", first_run_ts),
        ("new", "SCADA", second_run_ts),
        ("untimed", "SCADA", first_run_ts),
    ]


def test_preserves_whitespace_commas_quotes_and_newlines(lake, load):
    texts = [" padded ", 'a "quoted", broken\nline', "back\\slash\\", "Ørsted " * 2000]
    load(ALARMS, [{"alarm_description": text} for text in [*texts, ""]])
    assert {row.alarm_description for row in lake.read(ALARMS.name).collect()} == {
        *texts,
        None,
    }


def test_event_feed_allows_added_and_reordered_columns(lake, load):
    load(READINGS, [make_reading("old", "2024-03-01 00:00:00")])
    evolved_rows = [
        make_reading("new", "2024-03-02 00:00:00", mw_output="junk", site="north")
    ]
    load(READINGS, evolved_rows, SECOND, ["site", *reversed(READINGS.columns)])
    stored_rows = to_sorted_tuples(
        lake.read(READINGS.name), "reading_id", "mw_output", "site"
    )
    assert stored_rows == [("new", None, "north"), ("old", None, None)]


@pytest.mark.parametrize(
    "columns", [PLANTS.columns[:-1], [*PLANTS.columns, "owner"]], ids=["fewer", "more"]
)
def test_snapshot_overwrites_table_unless_schema_differs(lake, load, columns):
    load(PLANTS, [{"plant_id": "gone"}])
    load(PLANTS, [{"plant_id": "kept"}] * 2)
    with pytest.raises(SchemaMismatchError):
        load(PLANTS, [{"plant_id": "refused"}], SECOND, columns)
    assert to_sorted_tuples(lake.read(PLANTS.name), "plant_id") == [
        ("kept",),
        ("kept",),
    ]


def test_infers_types_only_for_undeclared_columns(lake, load):
    row = {"billing_period": "2024-03", "total_invoice_usd": "58", "reminders": "2"}
    load(INVOICES, [row], columns=[*INVOICES.columns, "reminders"])
    assert dict(lake.read(INVOICES.name).dtypes[:-2]) == INVOICES.types | {
        "reminders": "bigint"
    }


def test_export_with_unterminated_quote_leaves_table_unchanged(lake, load, tmp_path):
    load(READINGS, [make_reading("first", "2024-03-01 06:00:00")])
    with (tmp_path / "exports" / f"{READINGS.name}.csv").open("a") as export_file:
        export_file.write(
            'second,P1,2024-03-02 06:00:00\nthird,"P1,2024-03-01 09:00:00\nfourth,P1,2024-03-01 12:00:00\n'
        )
    with pytest.raises(MalformedExportError):
        bronze.load_feed(lake, READINGS, str(tmp_path / "exports"), RunContext(SECOND))
    assert to_sorted_tuples(lake.read(READINGS.name), "reading_id") == [("first",)]


def test_casts_date_strings_to_dates(spark):
    raw_df = make_df(
        spark,
        PLANTS.ddl.replace(" date", " string"),
        [{"commissioning_date": x} for x in ("2020-02-29", "?")],
    )
    assert to_sorted_tuples(PLANTS.conform(raw_df), "commissioning_date") == [
        (None,),
        (day("2020-02-29"),),
    ]


def test_table_stats_report_unreadable_tables_without_failing(lake, load, tmp_path):
    load(PLANTS, [{"plant_id": "P1"}])
    load(READINGS, [make_reading("R1", "2024-03-01 00:00:00")])
    for path in (tmp_path / "lake" / "bronze" / READINGS.name).rglob("*.parquet"):
        path.write_bytes(b"deliberately corrupted")
    table_stats = collect_table_stats(lake, [PLANTS.name, READINGS.name, ALARMS.name])
    assert [(stats.get("total_rows"), "error" in stats) for stats in table_stats] == [
        (1, False),
        (None, True),
        (None, True),
    ]


def test_logger_files_use_per_file_headers_and_quarantine_malformed_lines(
    spark, tmp_path
):
    files = {
        "a 100%.csv": [
            "reading_id,mw_output",
            "A1,-1.5",
            "",
            "reading_id,mw_output",
            '"A,2",junk',
            "A3",
            '"A4,4',
        ],
        "b+é.csv": ["mw_output,note,reading_id", "2,x,B1", "2,x,B1", "3,x,B2,too long"],
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text("\r\n".join(lines), encoding="utf-8")
    readings_table, rejects_table = (
        StoredTable(spark, str(tmp_path / name)) for name in ("readings", "rejects")
    )

    metrics = bronze.load_logger_files(
        Uploads.from_lines(read_lines(spark, str(tmp_path / "in"))),
        readings_table,
        rejects_table,
    )
    assert metrics == {"rows": 4, "rejected": 3}
    assert to_sorted_tuples(
        readings_table.read(), "file_name", "reading_id", "mw_output", "status"
    ) == [
        ("a 100%.csv", "A,2", None, None),
        ("a 100%.csv", "A1", -1.5, None),
        ("b+é.csv", "B1", 2.0, None),
        ("b+é.csv", "B1", 2.0, None),
    ]
    assert to_sorted_tuples(rejects_table.read()) == [
        ("a 100%.csv", '"A4,4'),
        ("a 100%.csv", "A3"),
        ("b+é.csv", "3,x,B2,too long"),
    ]


def test_logger_file_header_applies_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "long.csv").write_text(
        "\n".join(["mw_output,reading_id", *(f"{n},R{n}" for n in range(1000))])
    )
    readings_df = Uploads.from_lines(read_lines(session, str(tmp_path))).readings()
    assert to_sorted_tuples(readings_df, "mw_output") == [(n,) for n in range(1000)]
    assert readings_df.select(spark_partition_id()).distinct().count() > 4


def test_logger_columns_evolve_schema_and_disambiguate_conflicting_names(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path))
    for header, line in (
        ("status", "ok"),
        ("ambient_temp_c,status,Status,a.b", "31.5,low,other,dotted"),
    ):
        lines_df = make_df(
            spark,
            "file_name string, line_no bigint, line_text string",
            [("f", 1, header), ("f", 2, line)],
        )
        bronze.append_logger_columns(table, Uploads.from_lines(lines_df))
    assert [name[:7] for name in table.schema().names] == [
        "file_na",
        "status",
        "Status_",
        "a.b",
        "ambient",
    ]
    assert to_sorted_tuples(table.read()) == [
        ("f", "low", "other", "dotted", 31.5),
        ("f", "ok", None, None, None),
    ]


def test_same_named_logger_files_use_own_headers_and_hidden_files_are_logged(
    spark, tmp_path, caplog
):
    files = {
        "a/march.csv": "mw_output,voltage_kv\n40,11",
        "b c/march.csv": "voltage_kv,mw_output\n12,41",
        "b c/file_name=big%25.csv/part-0": "mw_output\n1",
        "b c/file_name=big%25.csv/part-1": "mw_output\n2",
    }
    hidden_files = ["_x.csv", "a/.y.csv", "b c/z._COPYING_"]
    for name, text in (
        files | dict.fromkeys([*hidden_files, "_SUCCESS"], "mw_output\n0")
    ).items():
        (tmp_path / "in box" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in box" / name).write_text(text)
    readings_df = Uploads.from_lines(
        read_lines(spark, f"{tmp_path}/in box/")
    ).readings()
    assert to_sorted_tuples(readings_df, "file_name", "mw_output", "voltage_kv") == [
        ("a/march.csv", 40, 11),
        ("b c/big%.csv", 1, None),
        ("b c/big%.csv", 2, None),
        ("b c/march.csv", 41, 12),
    ]
    assert (
        sorted(
            record.args[0] for record in caplog.records if "not read" in record.message
        )
        == hidden_files
    )


def test_headerless_logger_file_adds_no_columns(spark):
    lines = [("sound", 1, "status,site"), ("sound", 2, "ok,north")]
    lines += [("headless", 1, "R1,P1,40"), ("headless", 2, "R2,P1,41")]
    uploads = Uploads.from_lines(
        make_df(spark, "file_name string, line_no bigint, line_text string", lines)
    )
    assert uploads.column_names() == ["site", "status"]
