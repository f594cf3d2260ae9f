"""Queries about plants, contracts and their change history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattledger.plans.cleansing import clean_contracts, clean_plants
from wattledger.queries.inputs import AS_OF, read_latest_snapshot, open_tables, read
from wattledger.reports import commitments, contracts, plants
from wattledger.sources.archive import Archive, get_export_dates
from wattledger.sources.feeds import CONTRACTS, PLANTS, READINGS


def plant_snapshot_changes(spark: SparkSession, archive_folder: str) -> DataFrame:
    """Return the plants added, removed or changed in each export.

    Use this to find deletes and updates to untracked columns, which the SCD Type 2 history ignores. Each
    cleaned export is compared with the previous one; unchanged plants are omitted.
    """
    snapshots_df = Archive(spark, archive_folder).feed(PLANTS)
    return plants.plant_snapshot_changes(
        clean_plants(snapshots_df), get_export_dates(snapshots_df)
    )


def plant_capacity_by_month(spark: SparkSession, archive_folder: str) -> DataFrame:
    """Return each plant's rated capacity by month, up to the latest plant master export.

    A plant that is de-rated mid-month gets day-weighted averages, which is the rating to use when
    checking that month's invoice.
    """
    last_export_date = max(
        get_export_dates(Archive(spark, archive_folder).feed(PLANTS)), default=None
    )
    return plants.plant_capacity_by_month(
        *read(spark, archive_folder, "plant_master"), last_export_date
    )


def output_over_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw readings that exceed their plant's installed capacity as of the reading time.

    These indicate a faulty meter or stale plant master data. Readings with no matching plant cannot
    be checked and are excluded.
    """
    return plants.output_over_capacity(
        *read(spark, folder, READINGS.name, "plant_master")
    )


def contract_renegotiations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each change to a contract's tariff or capacity, with its effect on annual revenue.

    Each version is compared with the previously effective one. Versions that changed only other
    terms, such as the end date, are omitted.
    """
    return contracts.contract_renegotiations(*read(spark, folder, "contracts"))


def contract_audit_listing(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the first page of contract versions, ordered by ID, for auditing.

    The page has 20 numbered rows, with each contract's closed versions before its current one.
    """
    return contracts.contract_audit_listing(
        open_tables(spark, folder, as_of).read("dim_contracts")
    )


def contract_over_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Return current contracts whose contracted capacity exceeds their plant's installed capacity.

    Each contract is checked independently, regardless of its business dates or the plant's other contracts.
    """
    return contracts.contract_over_capacity(
        *read(spark, folder, "contracts", "plant_master")
    )


def contract_expiry_schedule(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the capacity and annual revenue due for renewal by client and quarter.

    Only current contracts that have not ended by `as_of` are included. Remaining revenue is the
    client's annual revenue if nothing expiring up to that quarter is renewed. Contracts that already
    have a later term in the latest export are reported as renewed.
    """
    latest_contracts_df = clean_contracts(
        read_latest_snapshot(spark, folder, CONTRACTS)
    )
    return contracts.contract_expiry_schedule(
        *read(spark, folder, "contracts"), latest_contracts_df, as_of
    )


def contracted_capacity_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Check each plant's rated capacity and output against its total contracted capacity at the time.

    Results are monthly, for resolving supply disputes. A reading's commitment is the sum over the contracts
    in effect on its date. A surplus in one reading never offsets a shortfall in another.
    """
    input_dfs = read(spark, folder, "plant_readings", "plant_master", "contracts")
    return commitments.contracted_capacity_compliance(*input_dfs)


def client_exposure_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group clients into connected components by shared plants, to show who a supply dispute could affect.

    Every contract row is an edge between its client and plant, regardless of dates or tariff. Each
    group is identified by its lowest client ID.
    """
    return contracts.client_exposure_groups(*read(spark, folder, CONTRACTS.name))
