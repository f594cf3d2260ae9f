"""Tests for inserting rows by key when the target table is much larger than the incoming batch."""

from tests.archives import to_sorted_tuples
from tests.effort import spy_row_counts
from wattledger.operators.merging import insert_missing
from wattledger.sources.tables import StoredTable


def test_existing_keys_are_pruned_to_incoming_keys_even_above_broadcast_limit(
    spark_at_scale, tmp_path, monkeypatch
):
    table = StoredTable(spark_at_scale, str(tmp_path))
    incoming_df = spark_at_scale.range(4_990, 5_005)
    table.append(spark_at_scale.range(5_000))
    key_counts = spy_row_counts(
        monkeypatch, incoming_df, "distinct", lambda df: df.columns == ["id"]
    )
    assert insert_missing(table, incoming_df, ["id"])["rows"] == 5
    assert key_counts == [10]
    assert to_sorted_tuples(
        table.read().selectExpr("count(*)", "count(DISTINCT id)")
    ) == [(5_005, 5_005)]
