"""Tests for the on-disk size of stored tables."""

from wattledger.sources.tables import StoredTable


def test_ids_with_common_prefix_compress_well(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    df = spark.range(50_000, numPartitions=1).selectExpr(
        "format_string('RDG%010d', id) AS reading_id"
    )
    table.append(df)
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 50_000
    assert table.read().toArrow()["reading_id"] == df.toArrow()["reading_id"]
