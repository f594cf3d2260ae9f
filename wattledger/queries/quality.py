"""Data quality queries for the feeds and the tables derived from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.dates import scheduled_load_timestamp
from wattledger.operators.quarantine import union_by_name
from wattledger.plans import checks, cleansing
from wattledger.queries.inputs import AS_OF, open_tables, read
from wattledger.reports import data_quality
from wattledger.sources.archive import EXPORT_DATE, Archive
from wattledger.sources.feeds import CONTRACTS, FEEDS, PLANTS, READINGS


def check_plant_master(
    spark: SparkSession, folder: str, enforce_gates: bool = False
) -> DataFrame:
    """Count plant versions and those whose available capacity exceeds installed capacity.

    Cleaning caps available capacity, so the history should have no anomalies. `source_anomalies` is the
    number of raw rows that needed capping.
    """
    return checks.check_plant_master(
        *read(spark, folder, "plant_master", PLANTS.name), enforce_gates
    )


def check_contract_versions(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Count active, expired and superseded contract versions.

    `active_past_end` counts contracts that are still current after their end date, and so are due to be
    renewed or closed.
    """
    return checks.check_contract_versions(*read(spark, folder, "contracts"), as_of)


def check_history_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the plant and contract histories have one current version per key, unique keys and no overlaps.

    Any violation would duplicate or drop rows in every join to a history table, so run this after a
    manual repair.
    """
    return checks.check_history_integrity(
        *read(spark, folder, "plant_master", "contracts")
    )


def check_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reading count, the anomalous heat rate count and the offline percentage.

    Between 1 and 5 percent offline is normal. A value outside that range is more likely a problem with
    the feed than with the fleet.
    """
    return checks.check_readings(*read(spark, folder, "plant_readings"))


def check_alarm_order(spark: SparkSession, folder: str) -> DataFrame:
    """Count each plant's alarms whose resolution time precedes their start time.

    These indicate a faulty controller clock. The check only warns; no alarms are dropped.
    """
    return checks.check_alarm_order(*read(spark, folder, "equipment_alarms"))


def check_feed_keys(spark: SparkSession, archive_folder: str) -> DataFrame:
    """Count null, duplicate and conflicting business keys in each of the six feeds.

    The source systems enforce no key constraints, and duplicates inflate joins and totals. A key
    conflicts if its rows differ in any column other than the export date.
    """
    archive = Archive(spark, archive_folder)
    return data_quality.check_feed_keys({feed: archive.feed(feed) for feed in FEEDS})


def unmatched_plant_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return plant ids in the feeds that are missing from the plant register, with a suggested match.

    Unmatched rows get no plant key and no revenue. The suggestion is the registered id that matches when
    case and punctuation are ignored. In a lakehouse, the latest snapshot of the register is used.
    """
    tables = open_tables(spark, folder)
    feeds = {feed: tables.read(feed.name) for feed in FEEDS if feed is not PLANTS}
    return data_quality.unmatched_plant_ids(feeds, tables.read(PLANTS.name))


def watermark_loss_audit(spark: SparkSession, archive_folder: str) -> DataFrame:
    """Count the rows that high-watermark filtering drops in each nightly load.

    A row is dropped unless its event time is later than the maximum of all earlier loads. Late rows,
    rows equal to the watermark and rows with a null event time are counted separately.
    """
    archive = Archive(spark, archive_folder)
    return data_quality.watermark_loss_audit(
        {feed: archive.feed(feed) for feed in FEEDS if feed.time_column}
    )


def feed_arrival_delays(spark: SparkSession, archive_folder: str) -> DataFrame:
    """Return the distribution of arrival delays in days, to determine how long a month must stay open.

    `arrived_pct` is the cumulative percentage of a feed's timestamped rows that arrived within each delay.
    """
    archive = Archive(spark, archive_folder)
    return data_quality.feed_arrival_delays(
        {feed: archive.feed(feed) for feed in FEEDS if feed.time_column}
    )


def readings_deduplicate(spark: SparkSession, archive_folder: str) -> DataFrame:
    """Deduplicate raw readings by id, adding the number of copies and a conflict flag.

    Readings are immutable, so the first copy to arrive is kept. Conflicting duplicates mean that the
    source changed a reading or reused an id.
    """
    return data_quality.deduplicate_readings(
        Archive(spark, archive_folder).feed(READINGS)
    )


def quarantine_trend(spark: SparkSession, archive_folder: str) -> DataFrame:
    """Count rejected plant, contract and reading rows per day and reason.

    A rising daily rejection rate reveals an upstream problem before it shows on a dashboard.
    """
    plants, contracts, readings = map(
        Archive(spark, archive_folder).feed, (PLANTS, CONTRACTS, READINGS)
    )
    load_timestamp = scheduled_load_timestamp(EXPORT_DATE)
    rejected_dfs = [
        cleansing.rejected_plants(plants, load_timestamp),
        cleansing.rejected_contracts(contracts, load_timestamp),
        cleansing.find_invalid_readings(readings, load_timestamp),
    ]
    raw_dfs_by_source = {
        cleansing.PLANT_SOURCE: plants,
        cleansing.CONTRACT_SOURCE: contracts,
        cleansing.READING_SOURCE: readings,
    }
    return data_quality.quarantine_trend(union_by_name(rejected_dfs), raw_dfs_by_source)
