"""Data quality checks for loaded trips: tests, profiling and audits of keys, zones and amounts."""
