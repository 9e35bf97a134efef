SELECT * EXCLUDE (index, period) FROM {{ indexed_yellow_records }}
