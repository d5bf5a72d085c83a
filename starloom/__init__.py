"""Spark jobs that turn review deliveries and shop feeds into a warehouse, reports and models."""

__version__ = "0.1.0"
