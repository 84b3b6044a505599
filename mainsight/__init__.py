"""Sensor analytics for water distribution networks, on Apache Spark."""

__version__ = "0.1.0"
