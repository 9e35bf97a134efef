"""Storage I/O for CSV downloads, Parquet tables, the data lake, the catalog and databases."""
