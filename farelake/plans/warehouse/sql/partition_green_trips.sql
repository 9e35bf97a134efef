SELECT * EXCLUDE (file_month), lpep_pickup_datetime::DATE AS pickup_date FROM green_trips
