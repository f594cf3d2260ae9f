"""Tests for the storage size and join plan of a large fleet's generation facts. All keys are synthetic."""

from pathlib import Path

from pyspark.sql.functions import col, nullifzero

from tests.comparison import assert_same_rows, plan_of
from wattledger.plans.cleansing import clean_readings
from wattledger.plans.star import fact_generation
from wattledger.session import BROADCAST_LIMIT_BYTES
from wattledger.sources.feeds import READINGS


def make_fleet_facts(spark):
    """Build generation facts for 1,000 plants, including readings with unknown or null plant IDs."""
    id_col = col("id")
    string_cols = dict.fromkeys(
        ["plant_id", "plant_key", "contract_id", "client_name"], id_col.cast("string")
    )
    numeric_cols = dict.fromkeys(
        ["tariff_usd_per_mwh", "installed_capacity_mw", "contracted_capacity_mw"],
        id_col / 4,
    )
    reading_cols = dict.fromkeys(READINGS.columns, id_col.cast("string")) | {
        "plant_id": nullifzero(id_col % 1100)
    }
    readings_df = clean_readings(spark.range(3000).withColumns(reading_cols))
    return fact_generation(
        readings_df, spark.range(1000).withColumns(string_cols | numeric_cols)
    )


def test_high_cardinality_plant_keys_are_stored_compactly(spark, lake):
    facts_df = spark.range(400_000, numPartitions=1).selectExpr(
        "sha2(string(id % 50000), 256) AS plant_key"
    )
    lake.table("fact_generation").replace(facts_df)
    assert (
        sum(path.stat().st_size for path in Path(lake.root).rglob("*.parquet"))
        < 10 * 400_000
    )
    assert (
        lake.read("fact_generation").toArrow()["plant_key"]
        == facts_df.toArrow()["plant_key"]
    )


def test_readings_are_not_shuffled_when_dimension_exceeds_broadcast_limit(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_BYTES.name, "70000")
    facts_df = make_fleet_facts(session)
    assert ") Exchange" not in plan_of(facts_df)
    assert_same_rows(facts_df, make_fleet_facts(spark))
