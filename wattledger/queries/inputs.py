"""Helpers that resolve input tables and output locations for the built-in queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattledger.plans.gold import TableProvider
from wattledger.plans.lakehouse import Lakehouse
from wattledger.plans.rebuild import RebuiltTables
from wattledger.sources.archive import Archive, get_export_dates, filter_exported_on
from wattledger.sources.feeds import Feed
from wattledger.sources.files import StoragePath
from wattledger.sources.scratch import create_scratch_folder

# The reporting calendar: the default as-of date, and the two catch-up loads before it.
AS_OF = date(2024, 7, 1)
CATCH_UP_DATES = (date(2024, 1, 15), date(2024, 4, 1))


def open_tables(spark: SparkSession, folder: str, as_of: date = AS_OF) -> TableProvider:
    """Return the stored tables if `folder` is a lakehouse; otherwise treat it as an archive and rebuild them."""
    if StoragePath(spark, f"{folder}/silver").exists():
        return Lakehouse(spark, folder)
    return RebuiltTables(Archive(spark, folder), as_of)


def read(spark: SparkSession, folder: str, *table_names: str) -> list[DataFrame]:
    """Read the named tables from an archive or a lakehouse, in the order given."""
    return list(map(open_tables(spark, folder).read, table_names))


def read_latest_snapshot(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read the raw rows of a snapshot feed's latest export, the only export that a lakehouse retains."""
    tables = open_tables(spark, folder)
    if isinstance(tables, Lakehouse):
        return tables.read(feed.name)
    feed_df = Archive(spark, folder).feed(feed)
    return filter_exported_on(feed_df, max(get_export_dates(feed_df), default=AS_OF))


def open_lakehouse(spark: SparkSession, root: str | None) -> Lakehouse:
    """Open the lakehouse at `root`, or an empty temporary one that lasts for the application's lifetime."""
    return Lakehouse(spark, root or create_scratch_folder(spark).path)
