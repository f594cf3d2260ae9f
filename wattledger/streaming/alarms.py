"""Streaming jobs over raw alarms. Each writes the table at `target`; see `start_job` for `every`."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions.dates import (
    MICROS_PER_SECOND,
    to_positive_micros,
    distinct_periods,
    duration_to_micros,
    micros_between,
    month_start,
)
from wattledger.functions.exact import integer_divide
from wattledger.functions.measures import is_critical, is_offline
from wattledger.operators.as_of import as_of_join
from wattledger.operators.intervals import merge_overlapping_spans
from wattledger.operators.joins import LookupTable
from wattledger.operators.merging import merge_into
from wattledger.operators.picking import lowest_per_key
from wattledger.operators.quarantine import union_by_name
from wattledger.sources.scratch import Saved
from wattledger.sources.tables import StoredTable, StreamBatch
from wattledger.streaming.files import Arrivals, start_job


def detect_floods(
    alarms: Arrivals,
    target: str,
    every: str | None = None,
    gap: timedelta = timedelta(minutes=10),
    min_alarms: int = 10,
) -> StreamingQuery:
    """Detect alarm floods: bursts of at least `min_alarms` alarms at one plant, at most `gap` apart.

    A late alarm can merge two bursts of any size, so all bursts are persisted in `<target>/bursts`, as
    counts split at month boundaries. Each batch merges only the months it affects. Floods that overlap
    those months are then rebuilt from the burst segments that meet the threshold or lie near a month
    boundary. Each flood is stored in the `month` partition in which it ends.
    """
    spark, max_gap = alarms.spark, lit(gap)
    bursts_table = StoredTable(
        spark, f"{target}/bursts", partition_by=["month", "may_flood"]
    )
    floods_table = StoredTable(spark, target, partition_by=["month"])
    is_flood = col("alarms") >= min_alarms
    near_month_boundary = month_start(col("first_alarm") - max_gap) != month_start(
        col("last_alarm") + max_gap
    )

    def merge_segments(segments_df: DataFrame, *keys: str) -> DataFrame:
        aggregations = {name: F.sum(name) for name in ("alarms", "critical_alarms")}
        return merge_overlapping_spans(
            segments_df, keys, "first_alarm", "last_alarm", max_gap, **aggregations
        )

    def update_bursts(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return merge_segments(
            union_by_name([existing_df, new_df]), "plant_id", "month"
        ).withColumn("may_flood", is_flood | near_month_boundary)

    def process_batch(batch_df: DataFrame, batch_id: StreamBatch) -> None:
        if floods_table.has_batch(batch_id):
            return
        buckets_df = Saved(_count_by_time_bucket(batch_df, gap)).rows
        merge_into(bursts_table, buckets_df, update_bursts, batch_id)
        # A burst still below the flood threshold ends within this margin of any alarm that extends it.
        affected_months = _collect_distinct_months(
            buckets_df, _months_spanned(gap * min_alarms)
        )
        is_affected = arrays_overlap(
            _months_spanned(), lit(affected_months).cast("array<date>")
        )
        existing_df = (
            floods_table.read() if floods_table.exists() else buckets_df.limit(0)
        )
        affected_df = existing_df.filter(
            (col("month") >= min(affected_months, default=None)) & is_affected
        )
        months = [
            *affected_months,
            *_collect_distinct_months(affected_df, _months_spanned()),
        ]
        segments_df = bursts_table.read().filter(
            col("may_flood") & col("month").isin(months)
        )
        rebuilt_df = (
            merge_segments(segments_df, "plant_id")
            .filter(is_flood & is_affected)
            .withColumn("month", month_start("last_alarm"))
        )
        unchanged_df = existing_df.filter(col("month").isin(months) & ~is_affected)
        floods_table.replace_periods(
            rebuilt_df.unionByName(unchanged_df), batch_id, months
        )

    def select_valid_alarms(raw_df: DataFrame) -> DataFrame:
        return raw_df.select(
            "plant_id", "alarm_timestamp", is_critical().alias("is_critical")
        ).dropna()

    return start_job(
        alarms.transform(select_valid_alarms), target, process_batch, every
    )


def confirm_trips(
    alarms: Arrivals,
    readings: Arrivals,
    target: str,
    every: str | None = None,
    within: timedelta = timedelta(hours=3),
) -> StreamingQuery:
    """Record critical alarms that are followed, at most `within` later, by an offline reading at the same plant.

    Either side may arrive first and arbitrarily late, so both are persisted in `<target>/events`. Each
    batch rematches only the events for the plants and days it affects. A match can only move earlier, so
    new matches are merged with the existing ones in their `month` partition.
    """
    spark = alarms.spark
    events_table = StoredTable(spark, f"{target}/events", partition_by=["month"])
    trips_table = StoredTable(spark, target, partition_by=["month"])

    def keep_earliest_match(existing_df: DataFrame, matches_df: DataFrame) -> DataFrame:
        alarm_keys = ["alarm_id", "plant_id", "alarm_timestamp"]
        return lowest_per_key(
            existing_df.unionByName(matches_df), alarm_keys, ["first_offline_timestamp"]
        )

    def process_batch(batch_df: DataFrame, batch_id: StreamBatch) -> None:
        new_events_df = Saved(
            batch_df.dropna(subset=["plant_id", "time"])
            .distinct()
            .withColumn("month", month_start("time"))
        ).rows
        if not events_table.has_batch(batch_id):
            events_table.append(new_events_df, batch_id)
        affected_days = sequence(
            to_date(col("time") - lit(within)), to_date(col("time") + lit(within))
        )
        plant_days_df = new_events_df.select(
            "plant_id", explode(affected_days).alias("day")
        ).distinct()
        plant_day_lookup = LookupTable(
            plant_days_df,
            plant_days_df.columns,
            months=distinct_periods(month_start("day")),
        )
        events_df = events_table.read().filter(
            col("month").isin(plant_day_lookup.figures["months"])
        )
        affected_df = plant_day_lookup.join(
            events_df.withColumn("day", to_date("time")), "left_semi"
        )
        merge_into(
            trips_table,
            _match_confirmed_alarms(
                affected_df.filter("is_alarm"),
                affected_df.filter("NOT is_alarm"),
                within,
            ),
            keep_earliest_match,
            batch_id,
        )

    def select_critical_alarms(raw_df: DataFrame) -> DataFrame:
        critical_df = raw_df.filter(is_critical())
        return critical_df.selectExpr(
            "plant_id", "alarm_timestamp AS time", "true AS is_alarm", "alarm_id"
        )

    def select_offline_readings(raw_df: DataFrame) -> DataFrame:
        return raw_df.filter(is_offline()).selectExpr(
            "plant_id", "reading_timestamp AS time", "false AS is_alarm"
        )

    return start_job(
        alarms.transform(select_critical_alarms).union(
            readings.transform(select_offline_readings)
        ),
        target,
        process_batch,
        every,
    )


def _months_spanned(margin: timedelta = timedelta(0)) -> Column:
    start = col("first_alarm") - lit(margin)
    end = col("last_alarm") + lit(margin)
    return sequence(month_start(start), month_start(end), expr("INTERVAL 1 MONTH"))


def _collect_distinct_months(rows: DataFrame, months: Column) -> list[str]:
    return (
        rows.select(explode(months).alias("month"))
        .agg(distinct_periods("month"))
        .first()[0]
    )


def _count_by_time_bucket(alarms: DataFrame, bucket_width: timedelta) -> DataFrame:
    """Count alarms per plant in time buckets narrow enough that each bucket's alarms belong to one burst."""
    month = month_start("alarm_timestamp")
    bucket = integer_divide(
        to_positive_micros("alarm_timestamp"), duration_to_micros(bucket_width)
    )
    buckets_df = alarms.groupBy(
        "plant_id", month.alias("month"), bucket.alias("cell")
    ).agg(
        F.min("alarm_timestamp").alias("first_alarm"),
        F.max("alarm_timestamp").alias("last_alarm"),
        count("*").alias("alarms"),
        count_if("is_critical").alias("critical_alarms"),
    )
    return buckets_df.drop("cell")


def _match_confirmed_alarms(
    alarm_events_df: DataFrame, offline_events_df: DataFrame, within: timedelta
) -> DataFrame:
    alarms_df = alarm_events_df.selectExpr(
        "alarm_id", "plant_id", "time AS alarm_timestamp", "month"
    ).distinct()
    offline_df = offline_events_df.selectExpr(
        "plant_id", "time AS first_offline_timestamp"
    )
    time_columns = ("alarm_timestamp", "first_offline_timestamp")
    matched_df = as_of_join(
        alarms_df, offline_df, ["plant_id"], *time_columns, within, forward=True
    )
    delay_seconds = integer_divide(micros_between(*time_columns), MICROS_PER_SECOND)
    return matched_df.dropna(subset=time_columns).withColumn(
        "delay_seconds", delay_seconds
    )
