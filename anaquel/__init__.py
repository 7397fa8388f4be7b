"""Retail analytics on Spark: from raw store and online data to a star schema and its reports."""

__version__ = "0.1.0"
