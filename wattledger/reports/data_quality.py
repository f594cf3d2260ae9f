"""Data quality reports for the raw feeds. All inputs are archived rows, with `export_date` as the arrival date."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from wattledger.functions import exact
from wattledger.functions.cleaning import normalize_id
from wattledger.functions.columns import alias_columns
from wattledger.functions.dates import load_date, to_event_time
from wattledger.functions.hashing import rows_differ
from wattledger.operators.joins import skew_safe_join
from wattledger.operators.picking import lowest_per_key
from wattledger.operators.quarantine import union_by_name
from wattledger.sources.archive import EXPORT_DATE
from wattledger.sources.feeds import READINGS, Feed


def deduplicate_readings(raw_readings: DataFrame) -> DataFrame:
    """Keep the first row to arrive for each reading id, adding a copy count and a conflict flag."""
    value_columns = READINGS.columns[1:]
    return lowest_per_key(
        raw_readings.filter(isnotnull("reading_id")),
        ["reading_id"],
        [EXPORT_DATE, *value_columns],
        copies=count("*"),
        has_conflict=rows_differ(value_columns),
    )


def check_feed_keys(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count null, duplicate and conflicting keys per feed. Snapshot feed keys are unique per export."""
    return union_by_name(_compute_key_metrics(feed, df) for feed, df in feeds.items())


def unmatched_plant_ids(
    feeds: Mapping[Feed, DataFrame], register: DataFrame
) -> DataFrame:
    """Return each feed's plant ids that never appear in the register, suggesting a match by normalized id."""
    feed_ids = union_by_name(
        df.select(lit(feed.name).alias("table_name"), "plant_id")
        for feed, df in feeds.items()
    )
    id_counts = (
        feed_ids.filter(isnotnull("plant_id"))
        .groupBy(feed_ids.columns)
        .agg(count("*").alias("row_count"))
    )
    known_ids = (
        register.filter(isnotnull("plant_id"))
        .groupBy("plant_id")
        .agg(count("*").alias("entries"))
    )
    # Use a left join: Spark would push an anti-join below the aggregation and shuffle every row.
    unmatched_ids = id_counts.join(known_ids, "plant_id", "left").filter(
        isnull("entries")
    )
    suggestions = known_ids.groupBy(normalize_id("plant_id").alias("bare")).agg(
        F.min("plant_id").alias("suggested_plant_id")
    )
    with_suggestions = skew_safe_join(
        unmatched_ids.withColumn("bare", normalize_id("plant_id")),
        suggestions,
        ["bare"],
    )
    return with_suggestions.select(*id_counts.columns, "suggested_plant_id")


def watermark_loss_audit(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count the rows that a strict high watermark would load or drop, per event feed and export date."""
    export_keys = ["table_name", EXPORT_DATE]
    events = _union_event_times(feeds)
    prior_exports_window = (
        Window.partitionBy("table_name")
        .orderBy(EXPORT_DATE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks = events.groupBy(export_keys).agg(
        F.max(F.max("time")).over(prior_exports_window).alias("watermark_before")
    )
    event_time = col("time")
    watermark = col("watermark_before")
    counts = {
        "arrived_rows": count("*"),
        "loaded_rows": count_if(watermark.isNull() | (event_time > watermark)),
        "tied_rows": count_if(event_time == watermark),
        "late_rows": count_if(event_time < watermark),
        "null_time_rows": count_if(watermark.isNotNull() & event_time.isNull()),
    }
    # Safe to broadcast: one row per feed and export date, regardless of feed size.
    with_watermarks = events.join(broadcast(watermarks), export_keys)
    return with_watermarks.groupBy(*export_keys, watermark).agg(*alias_columns(counts))


def feed_arrival_delays(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count each event feed's timestamped rows by arrival delay in days, with a cumulative percentage."""
    delay_days = datediff(EXPORT_DATE, to_date("time")).alias("delay_days")
    events = _union_event_times(feeds).filter(isnotnull("time"))
    delay_counts = events.groupBy("table_name", delay_days).agg(
        count("*").alias("arrived_rows")
    )
    feed_window = Window.partitionBy("table_name")
    row_total = F.sum("arrived_rows")
    return delay_counts.withColumn(
        "arrived_pct",
        exact.percent(
            row_total.over(feed_window.orderBy("delay_days")),
            row_total.over(feed_window),
        ),
    )


def quarantine_trend(
    rejects: DataFrame, arrivals: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rejected rows per day, source and reason, with the daily rejection rate and a running total.

    Args:
        rejects: Quarantined rows.
        arrivals: All feed rows, keyed by `dq_source`.
    """
    all_arrivals = union_by_name(
        df.select(col(EXPORT_DATE).alias("dq_date"), lit(source).alias("dq_source"))
        for source, df in arrivals.items()
    )
    join_keys = all_arrivals.columns
    dated_rejects = rejects.withColumn("dq_date", load_date("dq_timestamp"))
    reject_counts = dated_rejects.groupBy(*join_keys, "dq_reason").agg(
        count("*").alias("rejected_rows")
    )
    daily_counts = reject_counts.join(
        all_arrivals.groupBy(join_keys).agg(count("*").alias("arrived_rows")),
        join_keys,
        "left",
    )
    cumulative_window = Window.partitionBy("dq_source", "dq_reason").orderBy("dq_date")
    return daily_counts.withColumns(
        {
            "rejected_pct": exact.percent("rejected_rows", "arrived_rows"),
            "rejected_to_date": F.sum("rejected_rows").over(cumulative_window),
        }
    )


def _union_event_times(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    return union_by_name(
        df.select(
            lit(feed.name).alias("table_name"),
            EXPORT_DATE,
            to_event_time(feed.time_column).alias("time"),
        )
        for feed, df in feeds.items()
    )


def _compute_key_metrics(feed: Feed, df: DataFrame) -> DataFrame:
    key_columns = (
        [feed.id_column] if feed.time_column else [feed.id_column, EXPORT_DATE]
    )
    key_stats = df.groupBy(key_columns).agg(
        count("*").alias("copies"), rows_differ(feed.columns[1:]).alias("conflicts")
    )
    has_id = isnotnull(feed.id_column)
    rows_per_key = col("copies")
    metrics = {
        "table_name": lit(feed.name),
        "total_rows": exact.zero_if_null(F.sum(rows_per_key)),
        "null_key_rows": exact.zero_if_null(F.sum(when(~has_id, rows_per_key))),
        "distinct_keys": count_if(has_id),
        "repeated_keys": count_if(has_id & (rows_per_key > 1)),
        "conflicting_keys": count_if(has_id & col("conflicts")),
        "max_rows_per_key": exact.zero_if_null(F.max(when(has_id, rows_per_key))),
    }
    return key_stats.agg(*alias_columns(metrics))
