"""Tests for detecting and appending rows that are missing from an event table. All rows are synthetic."""

from tests.archives import at, make_df, sort_nulls_first, to_sorted_tuples
from tests.effort import spy_row_counts
from wattledger.operators.merging import append_missing_copies
from wattledger.sources.tables import StoredTable


def test_appending_few_missing_rows_avoids_full_table_shuffle(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(spark, str(tmp_path), "day")
    source_df = spark.range(100_000, numPartitions=2).selectExpr(
        "id", "date_from_unix_date(int(id / 25000)) AS day"
    )
    table.append(source_df.filter("id % 10000 > 0"))
    compared_row_counts = spy_row_counts(
        monkeypatch,
        source_df,
        "groupBy",
        lambda df: df.columns == ["id", "day", "_copies"],
    )
    assert append_missing_copies(table, source_df)["rows"] == 10
    assert 0 < sum(compared_row_counts) < 2_000
    assert to_sorted_tuples(
        table.read().selectExpr("count(*)", "count(DISTINCT id)")
    ) == [(100_000, 100_000)]


def test_detects_missing_rows_when_row_counts_match(any_scale, tmp_path):
    table = StoredTable(any_scale, str(tmp_path), "time")
    ddl = "time timestamp_ntz, a string, b string"
    first_day = at("2024-01-05")
    second_day = at("2024-01-06")
    existing_rows = [
        (first_day, "x", None),
        (second_day, "a", "a"),
        (second_day, "a", "a"),
        (None, "ab", "c"),
    ]
    missing_rows = [
        (first_day, None, "x"),
        (second_day, "b", "b"),
        (second_day, "b", "b"),
        (None, "a", "bc"),
    ]
    table.append(make_df(any_scale, ddl, existing_rows))
    assert [
        append_missing_copies(table, make_df(any_scale, ddl, missing_rows))["rows"]
        for _ in range(2)
    ] == [4, 0]
    assert to_sorted_tuples(table.read()) == sort_nulls_first(
        existing_rows + missing_rows
    )
