"""Building telemetry on Spark: digital twins, daily datasets and cascades of regression models."""

__version__ = "0.1.0"
