"""Monitoring, loading and analysis of electricity-grid sensor data on Apache Spark."""

__version__ = "0.1.0"
