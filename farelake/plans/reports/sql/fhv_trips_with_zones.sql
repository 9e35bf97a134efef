SELECT t.*, p.borough AS pickup_borough, p.zone AS pickup_zone, d.borough AS dropoff_borough, d.zone AS dropoff_zone
FROM {{ staged_fhv_trips }} t
JOIN taxi_zones p ON p.locationid = pickup_locationid
JOIN taxi_zones d ON d.locationid = dropoff_locationid
