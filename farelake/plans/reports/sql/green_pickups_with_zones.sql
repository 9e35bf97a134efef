SELECT lpep_pickup_datetime AS pickup_datetime, pulocationid AS pickup_locationid, trip_type, borough AS pickup_borough,
       zone AS pickup_zone, service_zone AS pickup_service_zone
FROM green_trips JOIN taxi_zones ON locationid = pulocationid
