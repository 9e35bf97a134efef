"""Farelake: Spark pipelines from monthly taxi trip CSV files to a data lake, warehouse, marts and reports."""

__version__ = "0.1.0"
