"""Ingest downloaded CSV files into the data lake or a database."""
