SELECT count(*) FILTER (tpep_pickup_datetime::DATE = '2021-01-15') AS trips FROM yellow_trips
