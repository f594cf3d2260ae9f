"""Business rule constants used to clean feeds and derive measures."""

from dataclasses import dataclass


@dataclass(frozen=True)
class FleetThresholds:
    """Thresholds that can be configured per fleet.

    Attributes:
        reading_hours: Hours covered by one telemetry reading.
        heat_rate_range: Inclusive range of valid heat rates in BTU/kWh.
        frequency_range: Inclusive range of valid grid frequencies in Hz.
        peak_load_pct: Minimum load factor for a reading to be classified as peak load.
        mid_load_pct: Minimum load factor for a reading to be classified as mid load.
        contracted_availability: Fraction of the year that a contract is expected to deliver.
        payment_term_days: Days after which an outstanding invoice is overdue.
        default_region: Region used when a plant's register entry has none.
    """

    reading_hours: float = 3.0
    heat_rate_range: tuple[float, float] = (7000.0, 15000.0)
    frequency_range: tuple[float, float] = (48.0, 52.0)
    peak_load_pct: float = 90.0
    mid_load_pct: float = 70.0
    contracted_availability: float = 0.90
    payment_term_days: int = 30
    default_region: str = "Ghana"


DEFAULT_THRESHOLDS = FleetThresholds()
