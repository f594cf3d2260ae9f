"""Rebuild the lakehouse tables directly from a feed archive instead of through incremental nightly loads."""

from datetime import date

from pyspark.sql import DataFrame

from wattledger.operators.history import build_history
from wattledger.plans import cleansing, star
from wattledger.rules import DEFAULT_THRESHOLDS, FleetThresholds
from wattledger.sources.archive import EXPORT_DATE, Archive
from wattledger.sources.feeds import (
    ALARMS,
    CONTRACTS,
    DELIVERIES,
    FEEDS,
    INVOICES,
    PLANTS,
    READINGS,
)

_FEED_BY_NAME = {feed.name: feed for feed in FEEDS}


class RebuiltTables:
    """Tables derived from all archived rows, including late-arriving rows that a watermark would skip."""

    def __init__(
        self, archive: Archive, as_of: date, rules: FleetThresholds = DEFAULT_THRESHOLDS
    ):
        self._archive = archive
        self._as_of = as_of
        self._rules = rules
        self._frames: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        """Return a feed, or any silver or gold table except the quarantine, without audit columns."""
        if name not in self._frames:
            self._frames[name] = self._derive(name)
        return self._frames[name]

    def _derive(self, name: str) -> DataFrame:
        match name:
            case "plant_master":
                plants = cleansing.clean_plants(self._archive.feed(PLANTS), self._rules)
                return build_history(plants, cleansing.PLANT_VERSIONING, EXPORT_DATE)
            case "contracts":
                contracts = cleansing.clean_contracts(
                    self._archive.feed(CONTRACTS), self._rules
                )
                return build_history(
                    contracts, cleansing.CONTRACT_VERSIONING, EXPORT_DATE
                )
            case "plant_readings":
                return cleansing.clean_readings(self.read(READINGS.name), self._rules)
            case "equipment_alarms":
                return cleansing.clean_alarms(self.read(ALARMS.name))
            case "invoices":
                return cleansing.clean_invoices(
                    self.read(INVOICES.name), self._as_of, self._rules
                )
            case "fuel_deliveries":
                return cleansing.clean_deliveries(self.read(DELIVERIES.name))
            case "dim_plants":
                return star.dim_plants(
                    self.read("plant_master"), self.read("contracts")
                )
            case "dim_contracts":
                return star.dim_contracts(
                    self.read("contracts"), self.read("plant_master"), self._as_of
                )
            case "fact_generation":
                return star.fact_generation(
                    self.read("plant_readings"), self.read("dim_plants"), self._rules
                )
            case "fact_monthly_performance":
                inputs = map(
                    self.read, ("fact_generation", "fuel_deliveries", "invoices")
                )
                return star.fact_monthly_performance(*inputs)
            case _:
                return self._archive.feed(_FEED_BY_NAME[name]).drop(EXPORT_DATE)
