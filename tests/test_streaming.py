"""Tests for the streaming jobs on synthetic files, covering late data, duplicates and crash recovery."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.archives import at, day, make_df, to_sorted_tuples, write_csv
from wattledger.sources.feeds import ALARMS, READINGS
from wattledger.sources.tables import StoredTable, StreamBatch
from wattledger.streaming import alarms, files, telemetry


def make_reading(name, time, mw_output=10.0, status="FULL_LOAD", plant="P1"):
    return {
        "reading_id": name,
        "plant_id": plant,
        "reading_timestamp": time,
        "mw_output": mw_output,
        "status": status,
    }


def make_alarm(time, name=None, severity="critical", plant="P1"):
    return {
        "alarm_id": name,
        "plant_id": plant,
        "alarm_timestamp": time,
        "severity": severity,
    }


ON_TIME_READINGS = [
    make_reading("R1", at("2024-02-29 21:00")),
    make_reading("R2", at("2024-03-01"), -1.0, "offline"),
    make_reading("R0", None),
]
LATE_READINGS = [ON_TIME_READINGS[0], make_reading("R3", at("2024-02-29 03:00"), 20.0)]
NEXT_READINGS = [make_reading("R4", at("2024-03-02"), None, None, "P2")]
TELEMETRY_BATCHES = [
    {READINGS: rows} for rows in (ON_TIME_READINGS, LATE_READINGS, NEXT_READINGS)
]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a streaming job after each batch of input files and reads its target table.

    The job crashes after writing the second micro-batch but before Spark commits it, so that batch is replayed.
    """
    target_path = str(tmp_path / "target")
    crash_batch_numbers = [1]

    def start_crashing_query(stream_df, path, write_batch, trigger_interval):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id.number in crash_batch_numbers:
                raise RuntimeError(f"crash after batch {crash_batch_numbers.pop()}")

        return files.start_job(stream_df, path, write_and_crash, trigger_interval)

    def run_batches(job, batches, *extra_inputs):
        def run_job():
            stream_dfs = [
                files.read_feed_stream(spark, str(tmp_path / feed.name), feed)
                for feed in batches[0]
            ]
            job(*stream_dfs, *extra_inputs, target_path).awaitTermination()

        for batch_number, batch in enumerate(batches):
            for feed, rows in batch.items():
                write_csv(
                    tmp_path / feed.name / f"{batch_number}.csv", feed.columns, rows
                )
            if batch_number in crash_batch_numbers:
                with pytest.raises(
                    StreamingQueryException, match="crash after batch 1"
                ):
                    run_job()
            run_job()
        return StoredTable(spark, target_path).read()

    for module in (telemetry, alarms):
        monkeypatch.setattr(module, "start_job", start_crashing_query)
    return run_batches


def test_each_input_row_is_cleaned_and_written_exactly_once(run):
    stored_rows = to_sorted_tuples(
        run(telemetry.append_clean_readings, TELEMETRY_BATCHES),
        "reading_id",
        "energy_mwh",
    )
    assert stored_rows == [
        ("R0", 30.0),
        ("R1", 30.0),
        ("R1", 30.0),
        ("R2", 0.0),
        ("R3", 60.0),
        ("R4", None),
    ]


def test_drops_exact_duplicates_but_keeps_changed_readings(run):
    changed_batch = {
        READINGS: [ON_TIME_READINGS[0] | {"mw_output": 11.0}, ON_TIME_READINGS[1]]
    }
    stored_rows = to_sorted_tuples(
        run(
            telemetry.append_distinct_readings, [*TELEMETRY_BATCHES[:2], changed_batch]
        ),
        "reading_id",
        "mw_output",
    )
    assert stored_rows == [("R1", 10.0), ("R1", 11.0), ("R2", -1.0), ("R3", 20.0)]


def test_late_rows_update_daily_aggregates(run):
    clock_reset_batch = {
        READINGS: [*NEXT_READINGS, make_reading("R5", at("0001-01-01"))]
    }
    assert to_sorted_tuples(
        run(
            telemetry.maintain_daily_generation,
            [*TELEMETRY_BATCHES[:2], clock_reset_batch],
        ).drop("month")
    ) == [
        ("P1", day("0001-01-01"), 1, 1, 30.0, 10.0),
        ("P1", day("2024-02-29"), 3, 3, 120.0, 20.0),
        ("P1", day("2024-03-01"), 1, 0, 0.0, 0.0),
        ("P2", day("2024-03-02"), 1, 1, None, None),
    ]


def test_late_reading_does_not_overwrite_newer_status(run):
    assert to_sorted_tuples(
        run(telemetry.maintain_status_board, TELEMETRY_BATCHES)
    ) == [
        ("P1", "R2", at("2024-03-01"), -1.0, "offline", 0, at("2024-02-29 21:00")),
        ("P2", "R4", at("2024-03-02"), None, None, 1, at("2024-03-02")),
    ]


def test_revenue_is_aggregated_by_client_and_month(spark, run):
    plants_df = make_df(
        spark,
        "plant_id string, client_id string, tariff_usd_per_mwh double",
        [("P1", "C1", 0.0335)],
    )
    assert to_sorted_tuples(
        run(telemetry.maintain_client_revenue, TELEMETRY_BATCHES, plants_df)
    ) == [
        (None, "2024-03", 1, 1, None, None),
        ("C1", "2024-02", 3, 0, 120.0, 4.03),
        ("C1", "2024-03", 1, 0, 0.0, 0.0),
    ]


def test_late_alarm_merges_two_bursts_across_month_boundary(run):
    def make_alarms(*minute_offsets, **kwargs):
        return [
            make_alarm(at("2024-03-01") + timedelta(minutes=offset), **kwargs)
            for offset in minute_offsets
        ]

    separate_bursts = make_alarms(-40, -30, -20, -10, 10, 20, 30, 30, severity="INFO")
    burst_beyond_max_gap = make_alarms(40.01, *range(41, 49))
    batches = [
        separate_bursts + burst_beyond_max_gap,
        make_alarms(0),
        make_alarms(-50) + make_alarms(*range(9), plant="P2"),
    ]
    floods_df = run(alarms.detect_floods, [{ALARMS: rows} for rows in batches])
    assert to_sorted_tuples(floods_df.drop("month")) == [
        ("P1", at("2024-02-29 23:10"), at("2024-03-01 00:30"), 10, 2)
    ]


def test_trip_is_confirmed_regardless_of_arrival_order(run):
    def make_offline_reading(time):
        return make_reading(None, at(time), 0.0, "OFFLINE")

    early_alarm = make_alarm(at("2024-02-29 23:00"), "early")
    late_alarm = make_alarm(at("2024-01-05 09:00"), "late")
    unconfirmed_alarms = [
        make_alarm(at("2024-01-05 08:59:59"), "too soon"),
        make_alarm(at("2024-01-05 11:00"), "minor", "INFO"),
    ]
    batches = [
        {
            ALARMS: [early_alarm],
            READINGS: [
                make_offline_reading("2024-01-05 12:00"),
                make_offline_reading("2024-03-01 02:00"),
            ],
        },
        {ALARMS: [late_alarm, late_alarm, *unconfirmed_alarms], READINGS: []},
        {ALARMS: [], READINGS: [make_offline_reading("2024-03-01 00:00:00.9")]},
    ]
    trips_df = run(alarms.confirm_trips, batches)
    assert to_sorted_tuples(trips_df, "alarm_id", "delay_seconds") == [
        ("early", 3600),
        ("late", 10800),
    ]


def test_batch_rewrites_only_affected_flood_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "floods"))
    input_dir = tmp_path / "inbox"

    def run_batch(name, *timestamps):
        write_csv(
            input_dir / f"{name}.csv",
            ALARMS.columns,
            [make_alarm(at(time)) for time in timestamps],
        )
        alarms.detect_floods(
            files.read_feed_stream(spark, str(input_dir), ALARMS),
            table.path,
            min_alarms=2,
        ).awaitTermination()
        return {path for path in table.read().inputFiles() if "month=2024-01" in path}

    january_files = run_batch(
        "first", "2024-01-10", "2024-01-10", "2024-03-31 23:50", "2024-03-31 23:55"
    )
    assert january_files and run_batch("second", "2024-04-01 00:05") == january_files
    assert to_sorted_tuples(table.read(), "month", "alarms") == [
        (day("2024-01-01"), 2),
        (day("2024-04-01"), 3),
    ]


def test_flood_across_month_boundary_preserves_other_floods_in_earlier_month(run):
    cross_month_alarms = [make_alarm(at("2024-02-29 23:55"))] * 5 + [
        make_alarm(at("2024-03-01"))
    ] * 5
    batches = [
        [make_alarm(at("2024-02-10"))] * 11 + cross_month_alarms,
        [make_alarm(at("2024-03-20"))],
    ]
    assert to_sorted_tuples(
        run(alarms.detect_floods, [{ALARMS: rows} for rows in batches]), "alarms"
    ) == [(10,), (11,)]


def test_populated_table_rejects_stream_with_new_checkpoint(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "clean"))
    table.append(
        make_df(spark, READINGS.ddl, NEXT_READINGS), StreamBatch("lost checkpoint", 0)
    )
    write_csv(tmp_path / "inbox" / "first.csv", READINGS.columns, ON_TIME_READINGS)
    stream_df = files.read_feed_stream(spark, str(tmp_path / "inbox"), READINGS)
    with pytest.raises(
        StreamingQueryException, match="filled by stream lost checkpoint"
    ):
        telemetry.append_clean_readings(stream_df, table.path).awaitTermination()


def test_accepts_extra_columns_and_quarantines_malformed_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    target_path = str(tmp_path / "clean")
    write_csv(
        input_dir / "wider.csv",
        ["site", *reversed(READINGS.columns)],
        [make_reading("wide", None, status="two\nlines")],
    )
    write_csv(input_dir / "narrow.csv", ["reading_id"], [make_reading("narrow", None)])
    (input_dir / "cut.csv").write_text(",".join(READINGS.columns) + '\ncut,"P1')
    telemetry.append_clean_readings(
        files.read_feed_stream(spark, str(input_dir), READINGS), target_path
    ).awaitTermination()
    assert to_sorted_tuples(
        StoredTable(spark, target_path).read(), "reading_id", "status"
    ) == [("wide", "two\nlines")]
    rejected_files = StoredTable(spark, f"{target_path}/refused_files").read().collect()
    assert sorted(row.file.rpartition("/")[2] for row in rejected_files) == [
        "cut.csv",
        "narrow.csv",
    ]
