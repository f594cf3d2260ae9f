"""A PySpark lakehouse for a power producer's telemetry, contracts and billing."""

__version__ = "0.1.0"
