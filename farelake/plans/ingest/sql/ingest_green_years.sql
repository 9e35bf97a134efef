SELECT * EXCLUDE (period) FROM {{ valid_green_records }} WHERE source_year IN (2019, 2020)
