SELECT * FROM yellow_trips WHERE tpep_pickup_datetime::DATE = '2021-01-15'
