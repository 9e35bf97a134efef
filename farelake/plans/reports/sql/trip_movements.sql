SELECT service, pickup_datetime, dropoff_datetime, pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid
FROM {{ all_trips }}
