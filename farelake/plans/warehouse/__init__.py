"""The warehouse: external and partitioned tables, staging views and marts."""
