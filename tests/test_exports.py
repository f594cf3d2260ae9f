"""Tests for reading CSV exports at different split sizes. All rows and malformed files are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.archives import at, day, sort_nulls_first, to_sorted_tuples
from tests.comparison import plan_of
from wattledger.sources import csv_records
from wattledger.sources.exports import MalformedExportError, read_export
from wattledger.sources.feeds import Feed
from wattledger.sources.scratch import Saved
from wattledger.sources.tables import SchemaMismatchError

NOTES = Feed("notes", "TEST", {"id": "int", "note": "string"})


@pytest.fixture(params=["128m", "40"], ids=["one split", "many splits"])
def read(spark, tmp_path, request):
    """Return a function that writes each string as a CSV part file and reads the resulting export."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", request.param)

    def write_and_read(*parts, **options):
        for index, text in enumerate(parts):
            (tmp_path / f"{index}.csv").write_bytes(text.encode())
        return read_export(session, str(tmp_path), NOTES, **options)

    return write_and_read


def test_handles_mixed_line_endings_blank_lines_and_repeated_headers(read):
    mixed_csv = "\ufeffid,note\r\n1,OFFLINE\n2,OFFLINE\r\n   \n\nid,note\n3,\r\n"
    export_df = read(mixed_csv, "\nnote,id\n#x,4\r\nshort\nlong,5,6", "")
    assert to_sorted_tuples(export_df) == [
        (None, "short"),
        (1, "OFFLINE"),
        (2, "OFFLINE"),
        (3, None),
        (4, "#x"),
        (5, "long"),
    ]


def test_preserves_line_breaks_in_quoted_fields(read):
    notes = [
        "a\r\nb",
        "a\nb",
        "a\rb",
        "\n\n",
        "x\nid,note\n7,y\n" * 9,
        '"\n"',
        "ends with\r",
    ]
    body = "".join(
        '{},"{}"\r\n'.format(index, note.replace('"', '""'))
        for index, note in enumerate(notes)
    )
    assert to_sorted_tuples(read(f'id,note\r\n{body}99,5" pipe\r\n')) == [
        *enumerate(notes),
        (99, '5" pipe'),
    ]


def test_random_quotes_commas_and_line_breaks_match_stdlib_csv(read):
    rng = random.Random(0)
    bodies = [
        "".join(rng.choices(['"', '"', ",", "\n", "\n1,", "a"], k=250))
        for _ in range(4)
    ]
    # This suffix terminates the last field whether or not a quote is open.
    bodies = [body + 'a"\n' for body in bodies]
    records = [
        [*fields, ""]
        for body in bodies
        for fields in csv.reader(io.StringIO(body))
        if fields
    ]
    export_df = read(*(f"id,note\n{body}" for body in bodies))
    assert to_sorted_tuples(export_df, "note") == sort_nulls_first(
        (fields[1] or None,) for fields in records
    )


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        ('id,note\n1,a\n2,"open\n' + "3,c\n" * 30, "inside a quoted field"),
        ("id\n1\n", "lacks the columns note"),
    ],
)
def test_rejects_file_with_unclosed_quote_or_missing_columns(read, text, reason):
    with pytest.raises(MalformedExportError, match=f"1.csv.*{reason}"):
        read("id,note\n0,sound\n", text)


def test_rejects_export_without_header(read):
    with pytest.raises(MalformedExportError, match="no header"):
        read("\n")


def test_single_file_with_multiline_records_is_split_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    (tmp_path / "notes.csv").write_text(
        "id,note\n" + "".join(f'{index},"two\nlines"\n' for index in range(600))
    )
    export_df = read_export(session, str(tmp_path / "notes.csv"), NOTES)
    assert to_sorted_tuples(export_df) == [
        (index, "two\nlines") for index in range(600)
    ]
    assert (
        max(
            row["count"]
            for row in export_df.groupBy(spark_partition_id()).count().collect()
        )
        < 150
    )


def test_multiline_record_detection_uses_one_shuffle(read, monkeypatch):
    plans = []

    def capture_plan_and_save(df, *options):
        plans.append(plan_of(df))
        return Saved(df, *options)

    monkeypatch.setattr(csv_records, "Saved", capture_plan_and_save)
    assert to_sorted_tuples(read('id,note\n1,"two\nlines"\n')) == [(1, "two\nlines")]
    assert [plan.count(") Exchange") for plan in plans] == [1]


def test_infers_narrowest_lossless_type_for_new_columns(read):
    columns = {
        "whole": ("bigint", "7,-12345678901", [7, -12345678901]),
        "ratio": ("double", "7,1.0E-4", [7.0, 0.0001]),
        "day": ("date", "2024-02-29,", [day("2024-02-29"), None]),
        "time": (
            "timestamp_ntz",
            "2024-03-10,2024-03-10 02:30:00.5",
            [at("2024-03-10"), at("2024-03-10 02:30:00.5")],
        ),
        "no_day": ("string", "2024-02-29,2023-02-29", ["2024-02-29", "2023-02-29"]),
        "huge": ("string", "1,12345678901234567890", ["1", "12345678901234567890"]),
        "un.filled": ("string", ',""', [None, None]),
    }
    rows = zip(*(raw_values.split(",") for _, raw_values, _ in columns.values()))
    lines = [
        ["id", "note", *columns],
        *([str(index), "5", *row] for index, row in enumerate(rows)),
    ]
    export_df = read("\n".join(map(",".join, lines)))
    assert dict(export_df.dtypes) == NOTES.types | {
        name: dtype for name, (dtype, *_) in columns.items()
    }
    assert [row[2:] for row in to_sorted_tuples(export_df)] == list(
        zip(*(values for *_, values in columns.values()))
    )


def test_enforces_stored_types_and_rejects_lossy_casts(read):
    assert to_sorted_tuples(
        read("id,note,a,b\n1,x,2,\n", stored_types={"a": "double", "b": "date"})
    ) == [(1, "x", 2.0, None)]
    with pytest.raises(SchemaMismatchError, match="a is stored as bigint"):
        read("id,note,a\n1,x,2.5\n", stored_types={"a": "bigint"})
