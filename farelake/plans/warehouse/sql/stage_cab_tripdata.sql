SELECT * EXCLUDE (file_month) FROM {{ staged_trips }}
