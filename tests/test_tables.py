"""Tests for stored tables, merge operations and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.archives import at, make_df, to_sorted_tuples
from wattledger.operators import merging
from wattledger.operators.merging import (
    upsert_aggregates,
    append_missing_copies,
    append_unseen,
    insert_missing,
)
from wattledger.session import run_concurrently
from wattledger.sources.files import StoragePath
from wattledger.sources.scratch import Saved, scratch_scope, get_checkpoint_root
from wattledger.sources.tables import (
    StreamMismatchError,
    SchemaMismatchError,
    StoredTable,
    StreamBatch,
    read_table,
)

EVENTS_SCHEMA = "id string, time timestamp_ntz, month string"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table"))


def list_table_files(table):
    return {path for path in Path(table.path).rglob("*") if path.is_file()}


def test_first_load_creates_table_even_when_empty(spark, table):
    assert not table.exists() and table.watermark() is None
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(make_df(spark, "a int", []))
    assert table.read().dtypes == [("a", "int")] and table.read().isEmpty()


def test_append_evolves_schema_without_rewriting_existing_files(spark, table):
    table.append(make_df(spark, "a int, b string", [(1, "x")]))
    files_before = list_table_files(table)
    table.append(make_df(spark, "c double, a int", [(0.5, 2)]))
    assert to_sorted_tuples(table.read()) == [(1, "x", None), (2, None, 0.5)]
    assert files_before < list_table_files(table)


def test_column_type_change_is_rejected_on_append_but_allowed_on_replace(spark, table):
    table.append(make_df(spark, "a int", [(1,)]))
    with pytest.raises(SchemaMismatchError):
        table.append(make_df(spark, "A string", [("x",)]))
    table.replace(make_df(spark, "a string", [("x",)]))
    assert to_sorted_tuples(table.read()) == [("x",)]


def test_empty_append_writes_no_files(spark, table):
    table.append(spark.range(3))
    files_before = list_table_files(table)
    assert table.append(spark.range(3).filter("id > 5")) == {"rows": 0}
    assert list_table_files(table) == files_before


def test_failed_write_is_not_visible_to_readers(spark, table):
    table.replace(spark.range(2))
    failing_df = spark.range(100, numPartitions=10).selectExpr(
        "if(id < 95, id, raise_error('lost')) AS id"
    )
    for write in (table.append, table.replace):
        with pytest.raises(PySparkException):
            write(failing_df, "night")
    assert to_sorted_tuples(table.read()) == [(0,), (1,)] and not table.has_batch(
        "night"
    )


def test_write_that_fails_validation_is_rolled_back(spark, table):
    def reject(metrics):
        raise ValueError(metrics["highest"])

    table.replace(spark.range(1))
    files_before = list_table_files(table)
    with pytest.raises(ValueError, match="8"):
        table.replace(spark.range(9), approve=reject, highest=F.max("id"))
    assert list_table_files(table) == files_before


def test_conflicting_write_fails_instead_of_overwriting_concurrent_commit(spark, table):
    with pytest.raises(FileExistsError):
        table.replace(
            spark.range(1), approve=lambda metrics: table.replace(spark.range(5, 6))
        )
    assert to_sorted_tuples(table.read()) == [(5,)]


def test_replacing_table_from_itself_keeps_previous_snapshot_readable(spark, table):
    table.replace(spark.range(1))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 1 AS id"))
    assert (to_sorted_tuples(snapshot_df), to_sorted_tuples(table.read())) == (
        [(0,)],
        [(1,)],
    )

    manifest_name, load_dir_name = sorted(
        Path(path).name for path in table.unused_paths()
    )
    assert (
        load_dir_name in snapshot_df.inputFiles()[0]
        and manifest_name == "0000000001.json"
    )


def test_incremental_read_skips_files_at_or_below_watermark(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "time")
    table.append(
        make_df(
            spark,
            EVENTS_SCHEMA,
            [("old", at("2024-01-01 00:00:00.5")), ("untimed", None)],
        )
    )
    watermark = table.watermark()
    old_files = set(table.read().inputFiles())
    table.append(
        make_df(
            spark,
            EVENTS_SCHEMA,
            [
                ("tied", at("2024-01-01 00:00:00.5")),
                ("new", at("2024-01-01 00:00:00.51")),
            ],
        )
    )
    assert table.watermark() == "2024-01-01 00:00:00.51"
    assert to_sorted_tuples(table.read(after=watermark), "id") == [("new",)]
    assert not old_files & set(table.read(after=watermark).inputFiles())


def test_committed_batches_are_tracked_by_name_or_highest_stream_batch_number(
    spark, table
):
    first, second, third = (StreamBatch("stream", number) for number in range(3))
    for batch_id in (first, "night", second):
        table.append(spark.range(1), batch_id)
    assert list(
        filter(table.has_batch, (first, second, third, "night", "day", None))
    ) == [first, second, "night"]
    with pytest.raises(StreamMismatchError):
        table.has_batch(StreamBatch("another", 0))


def test_manifests_are_listed_only_after_another_writer_commits(
    spark, table, monkeypatch
):
    table.append(spark.range(1))
    with monkeypatch.context() as patch:
        patch.delattr(StoragePath, "last_match")
        table.append(spark.range(1))
        assert table.exists() and table.read().count() == 2
    StoredTable(spark, table.path).append(spark.range(1))
    assert table.read().count() == 3


def test_counts_are_recomputed_after_load_without_counters(spark, table):
    table_with_counters = StoredTable(spark, table.path, tallies={"odd": "id % 2 = 1"})
    for writer in (table, table_with_counters, table, table_with_counters):
        writer.append(spark.range(4))
    assert table_with_counters.counts() == {"odd": 8}


def test_read_table_accepts_name_or_path(spark, table, tmp_path):
    spark.range(1).createOrReplaceTempView("named_table")
    spark.range(2).write.orc(str(tmp_path / "plain"))
    table.replace(spark.range(3))
    sources = ["named_table", str(tmp_path / "plain"), table.path]
    assert [read_table(spark, source, "orc").count() for source in sources] == [1, 2, 3]


def test_upsert_aggregates_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), partition_by=["month"])
    ddl = "id string, month string, n bigint"

    def upsert(batch_id, *rows):
        upsert_aggregates(
            table,
            make_df(spark, ddl, rows),
            ["id", "month"],
            {"n": F.sum("n")},
            batch_id,
        )

    upsert("first", ("a", "01", 1), ("a", "02", 1), (None, "02", 1))
    january_files = {path for path in table.read().inputFiles() if "month=01" in path}
    upsert("second", (None, "02", 5), ("a", "03", 2))
    upsert("second", (None, "02", 5), ("a", "03", 2))
    assert to_sorted_tuples(table.read()) == [
        (None, "02", 6),
        ("a", "01", 1),
        ("a", "02", 1),
        ("a", "03", 2),
    ]
    assert january_files and january_files < set(table.read().inputFiles())


def test_insert_missing_leaves_existing_rows_unchanged(any_scale, tmp_path):
    table = StoredTable(any_scale, str(tmp_path))
    ddl = "id string, n int"
    table.append(make_df(any_scale, ddl, [("a", 1), ("a", 1), (None, 1)]))
    incoming_df = make_df(any_scale, ddl, [("a", 2), ("b", 2)])
    assert [insert_missing(table, incoming_df, ["id"])["rows"] for _ in range(2)] == [
        1,
        0,
    ]
    assert to_sorted_tuples(table.read()) == [(None, 1), ("a", 1), ("a", 1), ("b", 2)]


def test_append_unseen_deduplicates_and_keeps_late_rows(any_scale, tmp_path):
    table = StoredTable(any_scale, str(tmp_path), "time", ["month"])
    old_row = (None, at("2024-01-05"), "01")
    recent_row = ("a", at("2024-03-05"), "03")
    late_row = ("late", at("2024-01-05"), "01")
    new_row = ("a", at("2024-04-05"), "04")
    append_unseen(
        table, make_df(any_scale, EVENTS_SCHEMA, [old_row, old_row, recent_row])
    )
    append_unseen(
        table,
        make_df(
            any_scale, EVENTS_SCHEMA, [old_row, recent_row, late_row, new_row, new_row]
        ),
    )
    assert to_sorted_tuples(table.read()) == [old_row, recent_row, new_row, late_row]


def test_late_rows_are_compared_only_with_existing_rows_from_same_day(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(spark, str(tmp_path), "time", ["month"])
    compared_ids = []
    append_unseen(
        table,
        make_df(
            spark,
            EVENTS_SCHEMA,
            [(digit, at(f"2024-01-0{digit}"), "01") for digit in "12345678"],
        ),
    )
    monkeypatch.setattr(
        merging,
        "_narrowed",
        lambda existing_df, _: compared_ids.append(to_sorted_tuples(existing_df, "id"))
        or existing_df,
    )
    append_unseen(
        table, make_df(spark, EVENTS_SCHEMA, [("late", at("2024-01-05"), "01")])
    )
    append_unseen(
        table,
        make_df(
            spark,
            EVENTS_SCHEMA,
            [("late", at("2024-01-02"), "01"), ("late", at("2024-01-07"), "01")],
        ),
    )
    assert compared_ids == [[("5",)], [("2",), ("7",)]]


def test_append_missing_copies_handles_large_duplicate_counts(spark, table):
    table.append(
        make_df(
            spark, "id string, stamp int", [("a", 1), ("a", 1), (None, 1), ("gone", 1)]
        )
    )
    incoming_df = spark.range(250_003).selectExpr(
        "CASE WHEN id = 0 THEN 'a' WHEN id = 1 THEN 'b' END AS id", "2 AS stamp"
    )
    assert [
        append_missing_copies(table, incoming_df, ignoring=["stamp"])["rows"]
        for _ in range(2)
    ] == [250_001, 0]
    assert to_sorted_tuples(table.read().groupBy("id").count()) == [
        (None, 250_001),
        ("a", 2),
        ("b", 1),
        ("gone", 1),
    ]


def test_scratch_scope_deletes_only_data_saved_within_it(spark):
    def exists_on_disk(saved):
        return Path(saved.rows.inputFiles()[0].removeprefix("file:")).exists()

    saved_outside_scope = Saved(spark.range(1))
    with scratch_scope():
        saved_in_scope = [
            Saved(spark.range(1)),
            *run_concurrently(spark, [lambda: Saved(spark.range(1))]),
        ]
        assert all(map(exists_on_disk, saved_in_scope))
    assert exists_on_disk(saved_outside_scope) and not any(
        map(exists_on_disk, saved_in_scope)
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_root(
            SimpleNamespace(
                sparkContext=spark_context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))
