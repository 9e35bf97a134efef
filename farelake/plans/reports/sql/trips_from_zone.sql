SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid, total_amount, zone AS pickup_zone
FROM yellow_trips JOIN taxi_zones ON locationid = pulocationid
WHERE zone ILIKE 'central park'
