SELECT year(file_month)::INT AS source_year, month(file_month)::INT AS source_month, * EXCLUDE (file_month)
FROM green_trips
