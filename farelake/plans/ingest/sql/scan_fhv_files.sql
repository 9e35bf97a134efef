SELECT * EXCLUDE (source_year, source_month) FROM {{ valid_fhv_records }}
