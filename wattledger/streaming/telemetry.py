"""Streaming jobs over raw readings. Each writes the table at `target`; see `start_job` for `every`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions import exact, measures
from wattledger.functions.columns import alias_columns
from wattledger.functions.dates import month_start, year_month
from wattledger.operators.joins import LookupTable
from wattledger.operators.merging import upsert_aggregates, append_unseen, merge_into
from wattledger.operators.picking import highest_per_key
from wattledger.plans.cleansing import clean_readings
from wattledger.plans.lakehouse import SILVER_STAMP
from wattledger.reports.generation import filter_with_plant_and_time
from wattledger.rules import DEFAULT_THRESHOLDS, FleetThresholds
from wattledger.sources.feeds import READINGS
from wattledger.sources.tables import StoredTable, StreamBatch
from wattledger.streaming.files import Arrivals, start_job


def append_clean_readings(
    readings: Arrivals,
    target: str,
    every: str | None = None,
    rules: FleetThresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Clean readings with the same logic as the nightly run and append each incoming row exactly once."""
    table = StoredTable(readings.spark, target, READINGS.time_column)

    def process_batch(batch_df: DataFrame, batch_id: StreamBatch) -> None:
        if not table.has_batch(batch_id):
            table.append(batch_df, batch_id)

    cleaned_readings = readings.transform(
        lambda raw_df: clean_readings(raw_df, rules).withColumn(
            SILVER_STAMP, current_timestamp()
        )
    )
    return start_job(cleaned_readings, target, process_batch, every)


def append_distinct_readings(
    readings: Arrivals, target: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate raw readings that have a timestamp and append them, partitioned by `month`.

    The target table serves as the deduplication state, so duplicates are detected however late they arrive.
    """
    table = StoredTable(
        readings.spark, target, READINGS.time_column, partition_by=["month"]
    )
    timestamped_readings = readings.transform(_add_month_column)
    return start_job(
        timestamped_readings,
        target,
        lambda batch_df, batch_id: append_unseen(table, batch_df, batch_id),
        every,
    )


def maintain_daily_generation(
    readings: Arrivals,
    target: str,
    every: str | None = None,
    rules: FleetThresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Upsert daily reading counts, energy and peak output per plant, partitioned by `month`. Late rows update their day."""
    table = StoredTable(readings.spark, target, partition_by=["month"])
    keys = ["plant_id", "reading_date", "month"]
    aggregations = {
        "readings": F.sum("readings"),
        "available_readings": F.sum("available_readings"),
        "energy_mwh": exact.total("energy_mwh"),
        "peak_mw": F.max("peak_mw"),
    }

    def select_aggregation_inputs(raw_df: DataFrame) -> DataFrame:
        row_metrics = {
            "readings": lit(1),
            "available_readings": col("is_available"),
            "peak_mw": col("mw_output"),
        }
        return (
            _add_month_column(filter_with_plant_and_time(clean_readings(raw_df, rules)))
            .withColumns(row_metrics)
            .select(*keys, *aggregations)
        )

    def process_batch(batch_df: DataFrame, batch_id: StreamBatch) -> None:
        upsert_aggregates(
            table,
            batch_df.groupBy(keys).agg(*alias_columns(aggregations)),
            keys,
            aggregations,
            batch_id,
        )

    return start_job(
        readings.transform(select_aggregation_inputs), target, process_batch, every
    )


def maintain_client_revenue(
    readings: Arrivals,
    plants: DataFrame,
    target: str,
    every: str | None = None,
    rules: FleetThresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Upsert monthly energy and estimated revenue per client, using tariffs from the plant dimension.

    The dimension is joined to each micro-batch because Spark cannot split a skewed plant key in a streaming join.
    """
    table = StoredTable(readings.spark, target, partition_by=["reading_ym"])
    tariff_lookup = LookupTable(
        plants.select("plant_id", "client_id", "tariff_usd_per_mwh"), ["plant_id"]
    )
    aggregations = {name: F.sum(name) for name in ("readings", "unpriced_readings")}
    aggregations |= {
        name: exact.total(name) for name in ("energy_mwh", "estimated_revenue_usd")
    }

    def process_batch(batch_df: DataFrame, batch_id: StreamBatch) -> None:
        revenue = measures.energy_value("energy_mwh", "tariff_usd_per_mwh")
        priced_df = tariff_lookup.join(batch_df).withColumn(
            "estimated_revenue_usd", revenue
        )
        metrics_df = priced_df.withColumns(
            {
                "readings": lit(1),
                "unpriced_readings": isnull("estimated_revenue_usd").cast("int"),
            }
        )
        monthly_df = metrics_df.groupBy("client_id", "month").agg(
            year_month("month").alias("reading_ym"), *alias_columns(aggregations)
        )
        upsert_aggregates(
            table,
            monthly_df.drop("month"),
            ["client_id", "reading_ym"],
            aggregations,
            batch_id,
        )

    def select_energy(raw_df: DataFrame) -> DataFrame:
        return _add_month_column(clean_readings(raw_df, rules)).select(
            "plant_id", "energy_mwh", "month"
        )

    return start_job(readings.transform(select_energy), target, process_batch, every)


def maintain_status_board(
    readings: Arrivals, target: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each plant's latest raw reading by event time, so a late row never overwrites a newer one."""
    table = StoredTable(readings.spark, target)
    order_by = ["reading_timestamp", "reading_id", "mw_output", "status"]

    def keep_latest_status(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        last_available = F.max("last_available_timestamp")
        return highest_per_key(
            existing_df.union(batch_df),
            ["plant_id"],
            order_by,
            last_available_timestamp=last_available,
        )

    status_updates = readings.transform(_build_status_board_entries)
    return start_job(
        status_updates,
        target,
        lambda batch_df, batch_id: merge_into(
            table, batch_df, keep_latest_status, batch_id
        ),
        every,
    )


def _add_month_column(readings: DataFrame) -> DataFrame:
    return readings.filter(isnotnull("reading_timestamp")).withColumn(
        "month", month_start("reading_timestamp")
    )


def _build_status_board_entries(readings: DataFrame) -> DataFrame:
    return filter_with_plant_and_time(readings).select(
        "plant_id",
        "reading_id",
        "reading_timestamp",
        "mw_output",
        "status",
        measures.availability_flag().alias("is_available"),
        when(~measures.is_offline(), col("reading_timestamp")).alias(
            "last_available_timestamp"
        ),
    )
