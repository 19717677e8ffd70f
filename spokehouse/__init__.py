"""Layered ingestion, validation and analysis of product and order data on Apache Spark."""

__version__ = "0.1.0"
