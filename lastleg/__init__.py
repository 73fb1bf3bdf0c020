"""Shipment tracking on plain Spark: ingestion, current state, monitors and reports."""

__version__ = "0.1.0"
