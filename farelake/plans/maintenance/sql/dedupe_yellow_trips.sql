SELECT * EXCLUDE (file_month), min(file_month) AS first_file_month, count(*) AS copies FROM yellow_trips GROUP BY ALL
