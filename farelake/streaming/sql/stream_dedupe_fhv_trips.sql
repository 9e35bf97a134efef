SELECT DISTINCT * EXCLUDE (file_month) FROM fhv_trips
